from logtally.functions.timecols import local_date, window_start

BAN = "applog.19.ban_log"
ERR = "applog.10008.svc_error"


def ban_values():
    h = '"headers":{"app_id":19,"log_name":"ban_log"}'
    return [
        f'{{{h},"logs":{{"ban_key":"c","mtime":1639756799}}}}',
        f'{{{h},"logs":{{"ban_key":"b","mtime":1639756800}}}}',
        f'{{{h},"logs":{{"ban_key":"a","mtime":1639789200}}}}',
        f'{{{h},"logs":{{"role_name":"测试","mtime":1639789589}}}}',
        f'{{{h},"logs":{{"ban_key":"","mtime":1639790999}}}}',
        f'{{{h},"logs":{{"ban_key":null,"mtime":1639791000}}}}',
    ]


def empty_ban(spark):
    return spark.createDataFrame([], "count_ban_key bigint, mdate string, mtime int")


def error_values():
    base = '"headers":{"app_id":10008,"log_name":"svc_error"}'
    k = '"related_app_id":0,"child_app":"svc","summary":"cfg"'
    return [
        f'{{{base},"logs":{{{k},"level":2,"ip":"192.0.2.1","detail":"x","mtime":1640073540}}}}',
        f'{{{base},"logs":{{{k},"level":3,"ip":"192.0.2.1","mtime":1640073550}}}}',
        f'{{{base},"logs":{{{k},"level":2,"detail":"z","mtime":1640073550}}}}',
        f'{{{base},"logs":{{{k},"level":2,"ip":"192.0.2.1","detail":"","mdate":"2021-12-08","mtime":1640073599}}}}',
        f'{{{base},"logs":{{{k},"level":2,"ip":"192.0.2.1","detail":"y","mtime":1640073600}}}}',
    ]


ERR_SCHEMA = "related_app_id int, child_app string, summary string, level int, ip string, cnt string, mdate string, mtime int"


def test_time_helpers(spark):
    df = spark.createDataFrame([(1639756799,), (1639756800,), (-1,), (0,)], "t int")
    rows = df.select(local_date("t").alias("d"), window_start("t", 1800).alias("w"), window_start("t", 86400, "+08:00").alias("day")).collect()
    assert [r.d for r in rows] == ["2021-12-17", "2021-12-18", "1970-01-01", "1970-01-01"]
    assert rows[2].w == -1800
    assert rows[1].day == 1639756800
