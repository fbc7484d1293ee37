"""Declarative counting rules.

A rule names apps and a log name and holds executors; each executor counts one
``logs`` field per group fields and cycle window and names its target table.
Rules are configuration (a handful of rows), so they are parsed with
``from_json``, validated, and the accepted executors are collected to build one
shared decode; the counting itself is a single distributed aggregate over all
executors at once: records join the executor list on topic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decode import CORRUPT, JSON_OPTIONS, int_from_text, one_value
from ..functions.timecols import DEFAULT_ZONE, INT_MIN, UNIT_SECONDS, local_date, zone_offset_seconds
from ..operators.upsert import keep_latest
from ..sources.logbus import read_records, read_table

RULE_SCHEMA = (
    "app_ids array<int>, log_name string, enabled boolean, executors array<struct<"
    "id int, cycle_type array<string>, type string, group_field array<string>, calculate_field string, "
    "mdate_field_name string, mtime_field_name string, result_field_name string, "
    "store struct<target_db_module string, target_db_name string, target_table_name string>>>"
)
CYCLE_UNITS = ("minute", "hour", "day")


def parsed_rules(rules: DataFrame) -> DataFrame:
    return rules.select("rule_id", "updated_at", F.from_json("rule_json", RULE_SCHEMA).alias("r"))


def flatten_catalog(rules: DataFrame) -> DataFrame:
    """One row per (rule, app, executor, group field), values as stored."""
    r = parsed_rules(rules)
    per_app = r.select("rule_id", "r", F.explode("r.app_ids").alias("app_id"))
    per_exec = per_app.select("rule_id", "app_id", "r", F.explode("r.executors").alias("e"))
    per_field = per_exec.select(
        "rule_id", "app_id", "r", "e", F.posexplode_outer("e.group_field").alias("_pos", "group_field")
    )
    return per_field.select(
        "rule_id",
        F.col("app_id").cast("int"),
        F.col("e.id").cast("int").alias("executor_id"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        "group_field",
        F.col("r.log_name").alias("log_name"),
        F.col("r.enabled").alias("enabled"),
        F.get("e.cycle_type", 0).alias("cycle_unit"),
        F.get("e.cycle_type", 1).try_cast("int").alias("cycle_n"),
        F.col("e.type").alias("type"),
        F.col("e.store.target_table_name").alias("target_table"),
    )


def rule_catalog_flatten(spark: SparkSession, base: str) -> DataFrame:
    return flatten_catalog(read_table(spark, base, "alarm_rules"))


def checked_executors(rules: DataFrame) -> DataFrame:
    """``rule_id, rule, e, reason``: every executor as a JSON value; ``reason`` is NULL if it can run.

    JSON kinds count: a quoted number is no cycle length and the text "true" enables nothing.
    """
    rule = rules.select("rule_id", F.expr("try_parse_json(rule_json)").alias("rule"))
    each = rule.select("rule_id", "rule", F.explode(F.expr("try_variant_get(rule, '$.executors', 'array<variant>')")).alias("e"))

    def checked(document: str, path: str, kind: str, sql_type: str) -> str:
        """SQL for the member's value if it is of the JSON kind, else NULL."""
        member = f"try_variant_get({document}, '{path}', 'variant')"
        return f"IF(schema_of_variant({member}) = '{kind}', try_variant_get({document}, '{path}', '{sql_type}'), NULL)"

    units = ", ".join(f"'{unit}'" for unit in CYCLE_UNITS)
    cycle = (
        "size(try_variant_get(e, '$.cycle_type', 'array<variant>')) = 2 "
        f"AND {checked('e', '$.cycle_type[0]', 'STRING', 'string')} IN ({units}) "
        f"AND {checked('e', '$.cycle_type[1]', 'BIGINT', 'bigint')} > 0"
    )
    reason = f"""CASE WHEN NOT coalesce({checked('rule', '$.enabled', 'BOOLEAN', 'boolean')}, false) THEN 'disabled'
        WHEN NOT coalesce({checked('e', '$.type', 'STRING', 'string')} = 'count', false) THEN 'unsupported_type'
        WHEN NOT coalesce({cycle}, false) THEN 'bad_cycle' END"""
    return each.withColumn("reason", F.expr(reason))


def executor_table(rules: DataFrame) -> DataFrame:
    """One row per executor of every rule with its validation status (``reason`` NULL when accepted).

    ``settings`` holds what the executor depends on as a JSON text.
    """

    def member(document: str, path: str, sql_type: str = "string") -> F.Column:
        return F.expr(f"try_variant_get({document}, '$.{path}', '{sql_type}')")

    unit = F.create_map(*[F.lit(x) for u in CYCLE_UNITS for x in (u, UNIT_SECONDS[u])])
    # Cycles beyond the range of INT times all hold the same records.
    size = F.least(F.least(member("e", "cycle_type[1]", "bigint"), F.lit(2**33)) * unit[member("e", "cycle_type[0]")], F.lit(2**33))
    reason = F.when(
        F.col("reason") == "unsupported_type", F.concat(F.lit("unsupported type: "), F.coalesce(member("e", "type"), F.lit("NULL")))
    ).otherwise(F.translate("reason", "_", " "))
    return checked_executors(rules).select(
        "rule_id",
        member("e", "id", "int").alias("executor_id"),
        member("rule", "app_ids", "array<int>").alias("app_ids"),
        member("rule", "log_name").alias("log_name"),
        F.coalesce(member("e", "group_field", "array<string>"), F.array().cast("array<string>")).alias("group_field"),
        member("e", "calculate_field").alias("calculate_field"),
        F.when(F.col("reason").isNull(), size).alias("size"),
        member("e", "result_field_name").alias("result_name"),
        member("e", "store.target_db_name").alias("target_db"),
        member("e", "store.target_table_name").alias("target_table"),
        F.to_json(F.struct("e", member("rule", "app_ids", "variant").alias("app_ids"), member("rule", "log_name", "variant").alias("log_name"))).alias("settings"),
        reason.alias("reason"),
    )


def rejected_executors(rules: DataFrame) -> DataFrame:
    """Executors of enabled rules that cannot run, with the reason."""
    return executor_table(rules).filter(F.col("reason").isNotNull() & (F.col("reason") != "disabled")).select(
        "rule_id", "executor_id", "reason"
    )


def executor_problems(rules: DataFrame) -> DataFrame:
    """``rule_id, executor_id, target_table, reason`` of each executor that cannot run."""
    return checked_executors(rules).filter("reason IS NOT NULL").select(
        "rule_id",
        F.expr("try_variant_get(e, '$.id', 'int')").alias("executor_id"),
        F.expr("try_variant_get(e, '$.store.target_table_name', 'string')").alias("target_table"),
        "reason",
    )


def rejected_rule_executors(spark: SparkSession, base: str) -> DataFrame:
    """Executors that cannot run, in the running rule set and in the next one."""
    sets = {"current": "alarm_rules", "next": "alarm_rules_next"}
    parts = [executor_problems(read_table(spark, base, t)).select(F.lit(s).alias("rule_set"), "*") for s, t in sets.items()]
    return parts[0].unionByName(parts[1])


@dataclass(frozen=True)
class Plan:
    executors: DataFrame
    topics: list[str]
    field_names: list[str]


def accepted_plan(rules: DataFrame) -> Plan:
    ex = executor_table(rules).filter(F.col("reason").isNull())
    rows = ex.select("app_ids", "log_name", "group_field", "calculate_field").collect()
    topics = sorted({f"applog.{a}.{r['log_name']}" for r in rows for a in (r["app_ids"] or []) if a is not None})
    names = sorted({f for r in rows for f in (r["group_field"] or []) if f is not None} | {r["calculate_field"] for r in rows} - {None})
    per_topic = ex.select("*", F.explode(F.array_distinct("app_ids")).alias("_app")).select(
        F.concat(F.lit("applog."), F.col("_app").cast("string"), F.lit("."), F.col("log_name")).alias("topic"),
        "rule_id", "executor_id", "group_field", "calculate_field", "size", "result_name", "target_db", "target_table",
    )
    return Plan(per_topic, topics, names)


def rule_records(records: DataFrame, topics: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``topic, ingest_ts, mtime, logs`` of the topics' usable records; ``logs`` maps the given names to texts.

    Names are looked up exactly, so a rule may use fields that differ in case only.
    """
    env = F.from_json(one_value(F.col("value")), f"logs map<string,string>, {CORRUPT} string", JSON_OPTIONS)
    parsed = records.filter(F.col("topic").isin(*topics)).select("topic", "ingest_ts", F.inline(F.array(F.struct(env.alias("p")))))
    mtime = int_from_text(F.try_element_at("p.logs", F.lit("mtime")))
    return parsed.filter(F.col(f"p.{CORRUPT}").isNull() & F.col("p.logs").isNotNull()).select(
        "topic", "ingest_ts", mtime.alias("mtime"), F.map_filter("p.logs", lambda name, _: name.isin(*names)).alias("logs")
    ).filter("mtime IS NOT NULL")


def counted_rows(rules: DataFrame, records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per executor, group values and cycle window: records whose calculate field is present and not null."""
    plan = accepted_plan(rules)
    timed = rule_records(records, plan.topics, plan.field_names)
    joined = timed.join(plan.executors, "topic")
    off = zone_offset_seconds(zone)
    t = F.col("mtime").cast("bigint")
    w = F.greatest(t - F.pmod(t + F.lit(off), F.col("size")), F.lit(INT_MIN)).cast("int")
    rows = joined.select(
        "rule_id", "executor_id", "target_db", "target_table", "result_name",
        F.transform("group_field", lambda g: F.try_element_at("logs", g)).alias("group_values"),
        F.try_element_at("logs", F.col("calculate_field")).alias("_calc"),
        w.alias("w"),
    )
    counts = rows.groupBy("rule_id", "executor_id", "target_db", "target_table", "result_name", "group_values", "w").agg(
        F.count("_calc").alias("result")
    )
    return counts.select(
        "rule_id", F.col("executor_id").cast("int"), "target_db", "target_table", "result_name", "group_values",
        local_date("w", zone).alias("mdate"), F.col("w").alias("mtime"), F.col("result").cast("bigint"),
    )


def rule_counts(rules: DataFrame, records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return counted_rows(rules, records, zone).select(
        "rule_id", "executor_id", "target_table", "group_values", "mdate", "mtime", "result"
    )


def rule_count(spark: SparkSession, base: str) -> DataFrame:
    return rule_counts(read_table(spark, base, "alarm_rules"), read_records(spark, base))


def target_rows(counted: DataFrame) -> DataFrame:
    """Rows as each target table keeps them: NULL group values dropped, newest window per group."""
    rows = counted.select(
        F.concat_ws(".", "target_db", "target_table").alias("target"),
        "executor_id", "group_values", "result_name", "result", "mdate", "mtime",
    ).filter(~F.exists("group_values", lambda v: v.isNull()))
    grouped = rows.filter(F.size("group_values") > 0)
    groupless = rows.filter(F.size("group_values") == 0)
    latest = keep_latest(grouped, ["target", "group_values"], [F.col("mtime"), F.col("executor_id")])
    flat = keep_latest(groupless, ["target", "mtime"], [F.col("executor_id")])
    cols = ["target", "group_values", "result_name", "result", "mdate", "mtime"]
    return latest.select(*cols).unionByName(flat.select(*cols))


def rule_multi_sink(spark: SparkSession, base: str) -> DataFrame:
    return target_rows(counted_rows(read_table(spark, base, "alarm_rules"), read_records(spark, base)))
