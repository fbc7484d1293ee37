import json
import os

from logtally.plans.rules import counted_rows, executor_table, flatten_catalog, rejected_executors, rule_counts, target_rows
from logtally.sources.logbus import read_record_stream
from logtally.streaming.rules import drain_rule_streams

from .conftest import records_df


def test_rule_validation(spark, data_dir):
    rules = spark.read.parquet(os.path.join(data_dir, "sf0.001", "alarm_rules.parquet"))
    reasons = {r.executor_id: r.reason for r in executor_table(rules).collect()}
    rejected = {r.executor_id: r.reason for r in rejected_executors(rules).collect()}
    assert all(v.startswith("unsupported type") for v in rejected.values())
    assert "sum" in " ".join(rejected.values())
    assert all(v != "disabled" for v in rejected.values())
    assert "disabled" in reasons.values()
    flat = flatten_catalog(rules).collect()
    assert {r.rule_id for r in flat} == {r.rule_id for r in rules.collect()}
    assert all((r.position is None) == (r.group_field is None) for r in flat)


def rule(rule_id, executors, app_ids=(1,)):
    return rule_id, json.dumps({"app_ids": app_ids, "log_name": "svc_error", "enabled": True, "executors": executors}), None


def executor(number, group_field=("child_app",), minutes=1, table="t"):
    return {
        "id": number, "cycle_type": ["minute", minutes], "type": "count", "group_field": group_field, "calculate_field": "detail",
        "result_field_name": "cnt", "store": {"target_db_module": "m", "target_db_name": "db", "target_table_name": table},
    }


def rule_frame(spark, *rules):
    return spark.createDataFrame(rules, "rule_id bigint, rule_json string, updated_at timestamp")


def error(child_app, mtime):
    return "applog.1.svc_error", json.dumps({"logs": {"child_app": child_app, "detail": "d", "mtime": mtime}})


RECORDS = [error("a", 10), error("a", 70), error("a", 80), error("b", 20), error(None, 30)]


def test_a_repeated_app_counts_once(spark):
    counts = rule_counts(rule_frame(spark, rule(1, [executor(1)], [1, 1])), records_df(spark, RECORDS)).collect()
    assert sorted((r.group_values[0] or "", r.mtime, r.result) for r in counts) == [("", 0, 1), ("a", 0, 1), ("a", 60, 2), ("b", 0, 1)]


def test_executors_that_share_a_target(spark, scratch):
    both = rule(1, [executor(1), executor(2, (), 60)])
    records_df(spark, RECORDS).write.parquet(f"{scratch}/in")
    stream = read_record_stream(spark, f"{scratch}/in")

    def rows(frame):
        return sorted((r.target, tuple(r.group_values), r.mtime, r.result) for r in frame.collect())

    expected = [("db.t", (), 0, 5), ("db.t", ("a",), 60, 2), ("db.t", ("b",), 0, 1)]
    rules = rule_frame(spark, both)
    assert rows(target_rows(counted_rows(rules, records_df(spark, RECORDS)))) == expected
    assert rows(drain_rule_streams(spark, rules, stream, f"{scratch}/out")) == expected
    # A changed executor reads again from the start, the other one goes on, and the target keeps its rows.
    records_df(spark, [error("c", 90)]).write.mode("append").parquet(f"{scratch}/in")
    changed = rule_frame(spark, rule(1, [executor(1), executor(2, (), 120)]))
    assert rows(drain_rule_streams(spark, changed, stream, f"{scratch}/out")) == sorted(
        [("db.t", (), 0, 6), *expected[1:], ("db.t", ("c",), 60, 1)]
    )


def test_executors_that_cannot_run_stop_no_other(spark, scratch, data_dir):
    """Cycles of odd lengths are rejected; fields that differ in case only and event time itself can be groups."""
    odd = [executor(2) | {"cycle_type": c} for c in (["minute"], [], None, ["minute", "1"], ["week", 1], ["minute", 0])]
    rules = rule_frame(spark, rule(1, [executor(1, ("mtime", "MTime")), *odd, executor(3, (), table="u") | {"calculate_field": None}]))
    records = records_df(spark, [error("a", 10), ("applog.1.svc_error", '{"logs":{"detail":1,"mtime":70,"MTime":"x"}}')])
    counts = sorted((r.executor_id, str(r.group_values), r.result) for r in rule_counts(rules, records).collect())
    assert counts == [(1, "['10', None]", 1), (1, "['70', 'x']", 1), (3, "[]", 0), (3, "[]", 0)]
    records.write.parquet(f"{scratch}/in")
    streamed = drain_rule_streams(spark, rules, read_record_stream(spark, f"{scratch}/in"), f"{scratch}/out").collect()
    assert sorted((r.target, str(r.group_values), r.result) for r in streamed) == [("db.t", "['70', 'x']", 1), ("db.u", "[]", 0), ("db.u", "[]", 0)]
    following = spark.read.parquet(f"{data_dir}/sf0.001/alarm_rules_next.parquet")
    assert rule_counts(following, spark.read.parquet(f"{data_dir}/sf0.001/log_messages.parquet")).count() > 0
