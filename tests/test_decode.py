import pytest
from pyspark.sql import functions as F

from logtally.functions.decode import decode_records, fields, with_decoded, STATUS

AB = fields("logs.a:int", "logs.b")


def decode_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    return {r.i: r for r in with_decoded(df, AB).collect()}


def test_declared_fields_and_types(spark):
    rows = decode_all(
        spark,
        [
            '{"logs":{"b":"x"}}',
            '{"logs":{"b":12}}',
            '{"logs":{"A":1}}',
            '{"logs":{"a":"2"}}',
            '{"logs":{"a":" -7 "}}',
            '{"logs":{"a":2.7}}',
            '{"logs":{"a":1468896115125391381}}',
            '{"logs":',
            "",
            "[]",
            '{"headers":"x","logs":{"a":1}}',
            '{"logs":{"a":1,"b":{"k":[1,2]},"extra":true}}',
            '{"logs":{"b":"caf\\u00e9 \\u4e2d"}}',
            '{"logs":{"a":null,"b":null}}',
        ],
    )
    assert (rows[0].a, rows[0].b, rows[0][STATUS]) == (None, "x", None)
    assert rows[1].b == "12"
    assert (rows[2].a, rows[2][STATUS]) == (None, None)
    assert rows[3].a == 2 and rows[3][STATUS] is None
    assert rows[4].a == -7
    assert rows[5][STATUS] == "bad_type"
    assert rows[6][STATUS] == "bad_type"
    assert rows[7][STATUS] == "malformed"
    assert rows[8][STATUS] == "empty"
    assert rows[9][STATUS] == "malformed"
    assert rows[10][STATUS] == "malformed"
    assert rows[11].a == 1 and rows[11].b == '{"k":[1,2]}'
    assert rows[12].b == "café 中"
    assert (rows[13].a, rows[13].b, rows[13][STATUS]) == (None, None, None)


def test_skip_or_fail_on_undecodable(spark):
    df = spark.createDataFrame([('{"logs":{"a":1}}',), ('{"logs":',), ("",)], "value string")
    assert decode_records(df, AB).count() == 1
    with pytest.raises(Exception, match="undecodable"):
        decode_records(df, AB, ignore_parse_errors=False).collect()
    blank_only = spark.createDataFrame([('{"logs":{"a":1}}',), ("  ",), (None,)], "value string")
    assert decode_records(blank_only, AB, ignore_parse_errors=False).count() == 1


def test_field_spec_errors():
    with pytest.raises(ValueError):
        fields("body.x:int")
    with pytest.raises(ValueError):
        fields("logs.x:float")


def test_single_parse_per_record(spark):
    df = spark.createDataFrame([('{"logs":{"a":1}}',)], "value string")
    plan = decode_records(df, AB)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert F is not None


def test_only_one_json_object_counts(spark):
    good = '{"logs":{"a":1}}'
    rows = decode_all(spark, [good, f" {good}\n", f"{good} junk", f"{good}}}", f"{good},{good}", "{'logs':{'a':1}}", "  ", None])
    assert [rows[i][STATUS] for i in range(8)] == [None, None, *["malformed"] * 4, "empty", "empty"]


def test_times_near_the_integer_limits(spark):
    from logtally.functions.timecols import window_start

    df = spark.createDataFrame([(-(2**31),), (2**31 - 1,), (0,)], "t int").select("t", window_start("t", 1800).alias("w"))
    assert {r.t: r.w for r in df.collect()} == {-(2**31): -(2**31), 2**31 - 1: 2**31 - 1 - (2**31 - 1) % 1800, 0: 0}
