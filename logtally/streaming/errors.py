"""Error records on the live stream: hours rolled up from minutes, and totals with the app's current owner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_root
from ..functions.timecols import event_time
from ..operators.upsert import upsert
from ..plans.decoded import decode_errors
from ..plans.errors import read_registry
from ..sources.logbus import read_record_stream, table_path
from .alarms import file_glob, source_tag
from .keyed_table import KeyedTable
from .records import run_to_files

OWNER_SCHEMA = "app_id int, app_name string, owner_team string, records bigint, last_mtime int"


def closed_hours(stream: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Hour rows per child app, made of minute windows; each is emitted once, when the watermark passes its end."""
    rows = decode_errors(stream).filter("mtime IS NOT NULL").withColumn("etime", event_time("mtime"))
    timed = rows.withWatermark("etime", f"{delay_seconds} seconds")
    minutes = timed.groupBy("child_app", F.window("etime", "1 minute").alias("minute")).agg(F.count("*").alias("n"))
    minutes = minutes.withColumn("ends", F.window_time("minute"))
    start = F.unix_seconds("minute.start")
    hours = minutes.groupBy("child_app", F.window("ends", "1 hour").alias("h")).agg(
        F.sum("n").alias("records"), F.count("*").alias("active_minutes"), F.max(F.struct("n", (-start).alias("back"))).alias("best")
    )
    return hours.select(
        "child_app", F.unix_seconds("h.start").cast("int").alias("hour"), "records", "active_minutes",
        F.col("best.n").alias("peak"), (-F.col("best.back")).cast("int").alias("peak_mtime"),
    )


def error_hours_stream(spark: SparkSession, base: str) -> DataFrame:
    """The hours that have closed by the end of the record table."""
    folder = f"{checkpoint_root(spark)}/error_hours/{source_tag(base)}"
    stream = closed_hours(read_record_stream(spark, file_glob(table_path(base, "log_messages"))))
    run_to_files(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/out")


class OwnerTotals:
    """Running error totals per app; each micro-batch reads the registry anew, so changed owners show at once."""

    def __init__(self, spark: SparkSession, path: str, registry: Callable[[], DataFrame]):
        self.registry = registry
        self.table = KeyedTable(spark, path, OWNER_SCHEMA, lambda old, new: upsert(old, new, ["app_id"]), ["app_id"])

    def totals(self, stream: DataFrame) -> DataFrame:
        return decode_errors(stream).groupBy("app_id").agg(F.count("*").alias("records"), F.max("mtime").alias("last_mtime"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        apps = self.registry().select("app_id", "app_name", "owner_team")
        self.table.upsert(batch.join(apps, "app_id", "left"))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False):
        writer = self.totals(stream).writeStream.outputMode("update").foreachBatch(self).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def error_by_app_owner(spark: SparkSession, base: str) -> DataFrame:
    """Error totals per app with its owner, kept by the live job over the whole record table."""
    folder = f"{checkpoint_root(spark)}/error_owners/{source_tag(base)}"
    job = OwnerTotals(spark, f"{folder}/table", lambda: read_registry(spark, base))
    stream = read_record_stream(spark, file_glob(table_path(base, "log_messages")))
    job.start(stream, f"{folder}/checkpoint", available_now=True).awaitTermination()
    return job.table.read()
