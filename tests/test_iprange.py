import pytest

from logtally.operators.iprange import enrich, register_ip2location, validate_ranges

RANGES = [
    (3221225984, 3221226111, "A", "North", "Alpha"),
    (3221226112, 3221226239, "A", "North", ""),
    (3325256704, 3405804031, "B", "", ""),
]
SCHEMA = "lo bigint, hi bigint, country string, region string, city string"
CASES = {
    "192.0.2.0": "A,North,Alpha",
    "192.0.2.127": "A,North,Alpha",
    "192.0.2.128": "A,North,",
    "198.51.100.0": "B,,",
    "203.0.113.255": "B,,",
    "10.0.0.1": None,
    "192.0.2.256": None,
    "": None,
    "::1": None,
    "1.2.3": None,
    None: None,
}


def test_join_lookup_keeps_every_row(spark):
    ranges = spark.createDataFrame(RANGES, SCHEMA)
    ips = spark.createDataFrame([(k,) for k in CASES], "ip string")
    got = {r.ip: r.location for r in enrich(ips, "ip", ranges).collect()}
    assert got == CASES


def test_plan_is_not_a_nested_loop(spark):
    ranges = spark.createDataFrame(RANGES, SCHEMA)
    ips = spark.createDataFrame([(k,) for k in CASES], "ip string")
    plan = enrich(ips, "ip", ranges)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_sql_function(spark):
    ranges = spark.createDataFrame(RANGES, SCHEMA)
    register_ip2location(spark, ranges)
    ips = spark.createDataFrame([(k,) for k in CASES], "ip string")
    ips.createOrReplaceTempView("ips_for_test")
    got = {r.ip: r.loc for r in spark.sql("SELECT ip, ip2location(ip) AS loc FROM ips_for_test").collect()}
    assert got == CASES


def test_validation(spark):
    with pytest.raises(ValueError, match="overlapping"):
        validate_ranges(spark.createDataFrame([(1, 10, "a", "", ""), (5, 20, "b", "", "")], SCHEMA))
    with pytest.raises(ValueError, match="lo > hi"):
        validate_ranges(spark.createDataFrame([(10, 1, "a", "", "")], SCHEMA))
