"""Reports on the log bus itself: volume, duplicates, lateness and delivery delay.

These read every record, decodable or not, and tell operators how far
at-least-once delivery inflates counts and how late records arrive, which is
what a watermark delay must be chosen against.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_root
from ..functions.decode import STATUS, fields, int_from_text, with_decoded
from ..functions.timecols import DEFAULT_ZONE, floor_instant, local_date, window_start
from ..operators.prefix import max_before
from ..sources.logbus import RECORD_COLUMNS, log_name_of, read_records

MTIME_ONLY = fields("logs.mtime:int")
MTIME_AND_APP_TEXT = fields("headers.app_id", "logs.mtime:int")


def timed_records(records: DataFrame) -> DataFrame:
    """Records whose value is an object and whose ``logs.mtime`` decodes as a non-NULL INT."""
    dec = with_decoded(records, MTIME_ONLY)
    return dec.filter(F.col(STATUS).isNull() & F.col("mtime").isNotNull()).drop(STATUS)


def throughput(records: DataFrame) -> DataFrame:
    """Rows, payload bytes, distinct keys and NULL values per topic and arrival minute."""
    return records.groupBy("topic", floor_instant("ingest_ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("msg_key").alias("keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def topic_throughput(spark: SparkSession, base: str) -> DataFrame:
    return throughput(read_records(spark, base))


def payload_digest() -> F.Column:
    """SHA-256 of a record's value: equal payloads without carrying them as a grouping key."""
    return F.sha2("value", 256)


def duplicate_report(records: DataFrame) -> DataFrame:
    """Per topic: rows, exact repeated rows, and producer resends (same key and payload)."""
    digests = records.withColumn("value", payload_digest())
    rows = digests.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("m"))
    payloads = rows.groupBy("topic", "msg_key", "value").agg(
        F.count(F.lit(1)).alias("c"), F.sum("m").alias("m")
    )
    has_value = F.col("value").isNotNull()
    return payloads.groupBy("topic").agg(
        F.sum("m").cast("bigint").alias("records"),
        (F.sum("m") - F.sum("c")).cast("bigint").alias("repeated_rows"),
        (F.sum(F.when(has_value, F.col("c")).otherwise(0)) - F.count_if(has_value)).cast("bigint").alias("resent"),
    )


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_report(read_records(spark, base))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per (topic, msg_key, value): the earliest delivery by (ingest_ts, partition, offset)."""
    best = records.filter(F.col("value").isNotNull()).groupBy("topic", "msg_key", payload_digest().alias("_digest")).agg(
        F.min(F.struct("ingest_ts", "kafka_partition", "kafka_offset")).alias("first"), F.first("value").alias("value")
    )
    return best.select(
        "topic", "first.kafka_partition", "first.kafka_offset", "msg_key", "value", "first.ingest_ts"
    )


def dedupe_log_messages(spark: SparkSession, base: str) -> DataFrame:
    return first_deliveries(read_records(spark, base))


def with_lateness(records: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Timed records with ``prev_max``: greatest mtime of the topic strictly earlier in arrival order."""
    timed = timed_records(records).withColumn("_arrival", F.unix_micros("ingest_ts"))
    return max_before(timed, ["topic"], "_arrival", "mtime", bucket_seconds * 1_000_000)


def lateness_report(records: DataFrame) -> DataFrame:
    """Per topic and arrival hour: how many records arrive behind the topic's event time, and by how much."""
    late = with_lateness(records).withColumn(
        "lateness", F.greatest(F.col("prev_max").cast("bigint") - F.col("mtime"), F.lit(0)).cast("bigint")
    )
    lat = F.coalesce(F.col("lateness"), F.lit(0))
    return late.groupBy("topic", floor_instant("ingest_ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lat > 0).alias("late"),
        F.count_if(lat >= 60).alias("late_1m"),
        F.count_if(lat >= 1800).alias("late_30m"),
        F.max(lat).cast("bigint").alias("max_lateness"),
    )


def late_message_report(spark: SparkSession, base: str) -> DataFrame:
    return lateness_report(read_records(spark, base))


WATERMARK_DELAYS = (0, 60, 300, 1800)


def watermark_loss(records: DataFrame, delays=WATERMARK_DELAYS, window_seconds: int = 60) -> DataFrame:
    """Per topic and delay: records a tumbling-window job with that watermark delay would drop."""
    late = with_lateness(records).withColumn(
        "_end", window_start("mtime", window_seconds).cast("bigint") + window_seconds
    )
    per_delay = late.select(
        "topic",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("delay"),
                        (F.col("prev_max").cast("bigint") - F.lit(d) >= F.col("_end")).alias("dropped"),
                    )
                    for d in delays
                ]
            )
        ),
    )
    return per_delay.groupBy("topic", "delay").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(F.col("dropped"), F.lit(False))).alias("dropped"),
    ).select("topic", F.col("delay").cast("int"), "records", "dropped")


def watermark_loss_report(spark: SparkSession, base: str) -> DataFrame:
    return watermark_loss(read_records(spark, base))


def delay_stats(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Delivery delay (arrival minus event time, seconds) per topic and local day of the event."""
    timed = timed_records(records)
    delay = (F.unix_micros("ingest_ts") - F.col("mtime").cast("bigint") * 1_000_000) / F.lit(1e6)
    return timed.select("topic", local_date("mtime", zone).alias("mdate"), delay.alias("delay")).groupBy(
        "topic", "mdate"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > 60).alias("over_60s"),
        F.count_if(F.col("delay") < 0).alias("negative"),
    )


def ingest_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    return delay_stats(read_records(spark, base))


def archive_by_day(
    records: DataFrame, path: str, file_format: str = "parquet", zone: str = DEFAULT_ZONE
) -> None:
    """Write decodable records into ``log_name=/mdate=`` folders, replacing only the folders written."""
    dec = with_decoded(records, MTIME_AND_APP_TEXT)
    rows = dec.filter(F.col(STATUS).isNull() & F.col("mtime").isNotNull()).select(
        *RECORD_COLUMNS,
        int_from_text(F.col("app_id")).alias("app_id"),
        "mtime",
        log_name_of("topic").alias("log_name"),
        local_date("mtime", zone).alias("mdate"),
    )
    # Rows of a folder come together and large folders are spread, so each gets few files of even size.
    rows = rows.hint("rebalance", "log_name", "mdate")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_name", "mdate")
    if file_format == "csv":
        writer = writer.option("header", "true")
    writer.format(file_format).save(path)


def archived_folders(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """The archive as read back: records per (log_name, mdate) folder."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true")
    df = reader.load(path)
    return df.groupBy(F.col("log_name").cast("string").alias("log_name"), F.col("mdate").cast("string").alias("mdate")).agg(
        F.count(F.lit(1)).alias("records")
    )


def output_folder(spark: SparkSession, kind: str, source: str) -> str:
    """A folder under the shared checkpoint root, distinct per source table folder."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/logtally/{kind}/{tag}"


def archive_logs_by_day(spark: SparkSession, base: str) -> DataFrame:
    path = output_folder(spark, "archive", base)
    archive_by_day(read_records(spark, base), path)
    return archived_folders(spark, path)


# Reference SQL (DuckDB) restating the results above, used by the tests.
TOPIC_THROUGHPUT_SQL = """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, ingest_ts) AS minute, count(*) AS records,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes, count(DISTINCT msg_key) AS keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM log_messages GROUP BY 1, 2
"""

DUPLICATE_DELIVERY_SQL = """
WITH d AS (SELECT DISTINCT * FROM log_messages)
SELECT t.topic, t.records, t.records - d1.n AS repeated_rows, d1.nv - d2.pairs AS resent
FROM (SELECT topic, count(*) AS records FROM log_messages GROUP BY topic) t
JOIN (SELECT topic, count(*) AS n, count(*) FILTER (WHERE value IS NOT NULL) AS nv FROM d GROUP BY topic) d1 USING (topic)
LEFT JOIN (SELECT topic, count(*) AS pairs FROM (SELECT DISTINCT topic, msg_key, value FROM d WHERE value IS NOT NULL)
           GROUP BY topic) d2 USING (topic)
"""

DEDUPE_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_key, value, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_key, value ORDER BY ingest_ts, kafka_partition, kafka_offset) AS rn
  FROM log_messages WHERE value IS NOT NULL) WHERE rn = 1
"""
