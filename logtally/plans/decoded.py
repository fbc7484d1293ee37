"""Decoded views of the record table and checks on the input itself.

* ``log_decode``: typed error records with event time and local date,
  registered as a named view for later SQL statements.
* ``log_quarantine``: every record an event-time job cannot use, with the
  first reason that applies, so bad input is set aside instead of stopping a
  job or silently shrinking counts.
* ``strict_missing_field_check``: what a strict missing-field policy would
  reject, per topic and declared field.
* ``log_field_inventory``: field names and JSON value kinds seen in payloads,
  to catch schema drift before a declared field silently turns NULL.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root
from ..functions.decode import (
    CORRUPT,
    ENVELOPE,
    JSON_OPTIONS,
    bad_leaf,
    decode_records,
    fields,
    is_json,
    one_value,
    parse_envelope,
)
from ..functions.timecols import DEFAULT_ZONE, event_time, local_date
from ..sources.logbus import BAN_LOG, SVC_ERROR, log_name_of, of_log_name, read_records

RECORD_KEYS = ["topic", "kafka_partition", "kafka_offset", "ingest_ts"]

SVC_ERROR_FIELDS = fields(
    "headers.app_id:int",
    "logs.related_app_id:int",
    "logs.child_app",
    "logs.summary",
    "logs.level:int",
    "logs.ip",
    "logs.detail",
    "logs.mtime:int",
)

DECODED_ERROR_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "ingest_ts", "app_id", "related_app_id", "child_app",
    "summary", "level", "ip", "detail", "mtime", "etime", "mdate",
]


def decoded(records: DataFrame, log_name: str, *specs: str, ignore_parse_errors: bool = True) -> DataFrame:
    """Decodable records of one log name with the given declared fields."""
    return decode_records(of_log_name(records, log_name), fields(*specs), ignore_parse_errors=ignore_parse_errors)


def decode_errors(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed error records: one row per decodable ``svc_error`` record, repeats included."""
    rows = decode_records(of_log_name(records, SVC_ERROR), SVC_ERROR_FIELDS)
    return rows.select(
        *RECORD_KEYS[:3],
        "ingest_ts",
        "app_id",
        "related_app_id",
        "child_app",
        "summary",
        "level",
        "ip",
        "detail",
        "mtime",
        event_time("mtime").alias("etime"),
        local_date("mtime", zone).alias("mdate"),
    ).select(*DECODED_ERROR_COLUMNS)


def register_error_view(df: DataFrame, name: str = "svc_error_decoded") -> DataFrame:
    """Register decoded error rows as a temp view for later ``spark.sql`` statements."""
    df.createOrReplaceTempView(name)
    return df


def log_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded error records, also registered as the view ``svc_error_decoded``."""
    register_error_view(decode_errors(read_records(spark, base)))
    return spark.table("svc_error_decoded")


QUARANTINE_FIELDS = fields(
    "headers.app_id:int",
    "headers.log_name",
    "logs.mtime:int",
    "logs.level:int",
    "logs.related_app_id:int",
)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot feed an event-time job, with the first failing reason."""
    by_name = {f.name: f for f in QUARANTINE_FIELDS}
    parsed = records.select(
        *records.columns,
        F.inline(F.array(F.struct(parse_envelope(F.col("value"), QUARANTINE_FIELDS).alias(ENVELOPE)))),
    )
    env = F.col(ENVELOPE)
    is_error_topic = log_name_of("topic") == SVC_ERROR
    bad = (
        bad_leaf(env, by_name["app_id"])
        | bad_leaf(env, by_name["mtime"])
        | (is_error_topic & (bad_leaf(env, by_name["level"]) | bad_leaf(env, by_name["related_app_id"])))
    )
    reason = (
        F.when(env.isNull(), F.lit("empty"))
        .when(env[CORRUPT].isNotNull(), F.when(is_json(F.col("value")), F.lit("not_object")).otherwise(F.lit("not_json")))
        .when(bad, F.lit("bad_type"))
        .when(env["logs"]["mtime"].isNull(), F.lit("no_mtime"))
    )
    return (
        parsed.select(*RECORD_KEYS[:3], "ingest_ts", "value", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantined records to a table of their own and read it back."""
    path = f"{checkpoint_root(spark)}/quarantine/{uuid.uuid4().hex}"
    rows = quarantine_records(read_records(spark, base))
    rows.write.partitionBy("reason").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


STRICT_FIELDS = {
    BAN_LOG: [("headers", "app_id"), ("headers", "log_name"), ("logs", "ban_key"), ("logs", "mtime")],
    SVC_ERROR: [("headers", "app_id"), ("headers", "log_name")]
    + [("logs", n) for n in ("related_app_id", "child_app", "summary", "level", "ip", "detail", "mtime")],
}


def missing_field_counts(records: DataFrame) -> DataFrame:
    """Per topic and declared field: records examined and records lacking the field by name."""
    objects = "headers map<string,string>, logs map<string,string>, _corrupt_record string"
    raw = F.from_json(one_value(F.col("value")), objects, JSON_OPTIONS)
    parts = records.select(
        "topic",
        log_name_of("topic").alias("log_name"),
        F.inline(F.array(F.struct(raw.alias("p")))),
    )
    # Records that are not examined have no names but keep their topic in the result.
    whole = F.col(f"p.{CORRUPT}").isNull() & F.col("p.headers").isNotNull() & F.col("p.logs").isNotNull()
    keyed = parts.filter(F.col("log_name").isin(*STRICT_FIELDS)).select(
        "topic",
        "log_name",
        F.when(whole, F.map_keys("p.headers")).alias("hk"),
        F.when(whole, F.map_keys("p.logs")).alias("lk"),
    )
    per_name = []
    for log_name, declared in STRICT_FIELDS.items():
        checks = F.array(
            *[
                F.struct(
                    F.lit(f"{part}.{name}").alias("field"),
                    (~F.array_contains(F.col("hk" if part == "headers" else "lk"), name)).alias("missing"),
                )
                for part, name in declared
            ]
        )
        per_name.append(F.when(F.col("log_name") == log_name, checks))
    exploded = keyed.select("topic", F.inline(F.coalesce(*per_name)))
    return exploded.groupBy("topic", "field").agg(
        F.count("missing").alias("examined"),
        F.count_if(F.col("missing")).alias("missing"),
    ).select("topic", "field", F.col("examined").cast("bigint"), F.col("missing").cast("bigint"))


def strict_missing_field_check(spark: SparkSession, base: str) -> DataFrame:
    return missing_field_counts(read_records(spark, base))


_KIND = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("kind", T.StringType())]))


def _kind_of(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "other"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    return "other"


@F.pandas_udf(_KIND)
def _logs_field_kinds(values: pd.Series) -> pd.Series:
    """Top-level names of each record's ``logs`` object and the JSON kind of each value (last duplicate wins)."""

    def one(text):
        if text is None:
            return None
        try:
            obj = json.loads(text)
        except ValueError:
            return None
        logs = obj.get("logs") if isinstance(obj, dict) else None
        return [{"field": k, "kind": _kind_of(v)} for k, v in logs.items()] if isinstance(logs, dict) else None

    return values.map(one)


def field_inventory(records: DataFrame) -> DataFrame:
    """Per topic and field name inside ``logs``: records having it, by JSON value kind."""
    kinds = records.select("topic", F.inline(_logs_field_kinds(F.col("value"))))
    k = F.col("kind")
    return kinds.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(k == "null").alias("nulls"),
        F.count_if(k == "string").alias("strings"),
        F.count_if(k == "number").alias("numbers"),
        F.count_if(k == "other").alias("others"),
    )


def log_field_inventory(spark: SparkSession, base: str) -> DataFrame:
    return field_inventory(read_records(spark, base))


# Reference SQL (DuckDB) restating ``log_decode``, used by the tests.
from .sqlref import decoded_cte as _cte, local_date_sql as _ld

LOG_DECODE_SQL = "WITH " + _cte(
    "svc_error",
    [
        ("$.headers.app_id", "app_id", "int"),
        ("$.logs.related_app_id", "related_app_id", "int"),
        ("$.logs.child_app", "child_app", "string"),
        ("$.logs.summary", "summary", "string"),
        ("$.logs.level", "level", "int"),
        ("$.logs.ip", "ip", "string"),
        ("$.logs.detail", "detail", "string"),
        ("$.logs.mtime", "mtime", "int"),
    ],
) + f"""
SELECT topic, kafka_partition, kafka_offset, ingest_ts, app_id, related_app_id, child_app, summary, level, ip, detail,
       mtime, make_timestamp(CAST(mtime AS BIGINT) * 1000000) AS etime, {_ld('mtime')} AS mdate
FROM dec
"""
