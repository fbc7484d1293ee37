"""Record-level streams: dropping redelivered payloads, and login sessions closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_root
from ..functions.decode import decode_records, fields
from ..plans.bus import payload_digest
from ..sources.logbus import LOGIN_LOG, RECORD_COLUMNS, of_log_name, read_record_stream, table_path
from .alarms import file_glob, source_tag


def without_resends(stream: DataFrame, memory_seconds: int = 600) -> DataFrame:
    """Keep one copy per (topic, msg_key, value) among copies arriving within ``memory_seconds``.

    The state holds a digest of each payload and drops it once the arrival-time
    watermark passes it.
    """
    return (
        stream.filter(F.col("value").isNotNull())
        .withWatermark("ingest_ts", f"{memory_seconds} seconds")
        .withColumn("_digest", payload_digest())
        .dropDuplicatesWithinWatermark(["topic", "msg_key", "_digest"])
        .select(*RECORD_COLUMNS)
    )


def run_to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def error_dedupe_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = f"{checkpoint_root(spark)}/dedupe/{source_tag(base)}"
    stream = read_record_stream(spark, file_glob(table_path(base, "log_messages")))
    q = run_to_files(without_resends(stream), f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out").select(*RECORD_COLUMNS)


LOGIN_FIELDS = fields("headers.app_id:int", "logs.role_id:bigint", "logs.server_id:int", "logs.mtime:int")


def closed_sessions(stream: DataFrame, gap_seconds: int = 1800, delay_seconds: int = 600) -> DataFrame:
    """Login sessions per role, emitted (append mode) once the watermark passes the session's end."""
    lg = decode_records(of_log_name(stream, LOGIN_LOG), LOGIN_FIELDS).filter(
        F.col("role_id").isNotNull() & F.col("mtime").isNotNull()
    )
    timed = lg.withColumn("etime", F.timestamp_seconds("mtime")).withWatermark("etime", f"{delay_seconds} seconds")
    sess = timed.groupBy("role_id", F.session_window("etime", f"{gap_seconds} seconds").alias("s")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.min("mtime").alias("session_start"),
        F.max("mtime").alias("last_login"),
        F.approx_count_distinct("server_id").alias("servers"),
    )
    return sess.select(
        "role_id", "session_start", (F.col("last_login") + gap_seconds).cast("int").alias("session_end"),
        "logins", F.col("servers").cast("bigint"),
    )


def login_session_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = f"{checkpoint_root(spark)}/sessions/{source_tag(base)}"
    stream = read_record_stream(spark, file_glob(table_path(base, "log_messages")))
    q = run_to_files(closed_sessions(stream), f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


KEY5 = ["related_app_id", "child_app", "summary", "level", "ip"]


def idle_reset_periods(decoded_errors: DataFrame, ttl: int = 3600, delay_seconds: int = 0) -> DataFrame:
    """Streaming error counts per group whose state is dropped after ``ttl`` idle seconds.

    A period ends when the next record is more than ``ttl`` seconds later, which
    is a session window with gap ``ttl + 1`` on whole seconds; once the
    watermark passes a period's end its state is dropped and the row emitted.
    """
    timed = decoded_errors.filter(F.col("mtime").isNotNull()).withColumn("etime", F.timestamp_seconds("mtime"))
    timed = timed.withWatermark("etime", f"{delay_seconds} seconds")
    periods = timed.groupBy(*KEY5, F.session_window("etime", f"{ttl + 1} seconds").alias("s")).agg(
        F.min("mtime").alias("first_mtime"),
        F.max("mtime").alias("last_mtime"),
        F.count(F.lit(1)).alias("records"),
        F.count("detail").alias("cnt"),
    )
    return periods.drop("s")
