"""How many records a running alarm drops as late, counted record by record.

The alarm's state operators see rows that are partly counted together already.  This job
reads the same source beside the alarm and keeps one row per micro-batch: its records,
those whose window had ended before the batch began, and the greatest event time so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AlarmJob
from ..functions.timecols import window_bounds
from ..operators.upsert import upsert
from ..plans.alarms import job_records
from .keyed_table import KeyedTable

BATCH_SCHEMA = "job_name string, batch_id bigint, records bigint, dropped bigint, watermark int, newest int"


class LateRecords:
    """``foreachBatch`` handler over an alarm's decoded records."""

    def __init__(self, spark: SparkSession, job: AlarmJob, path: str):
        self.job = job
        self.table = KeyedTable(spark, path, BATCH_SCHEMA, lambda old, new: upsert(old, new, ["batch_id"]), ["batch_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.table.read().filter(F.col("batch_id") < batch_id)
        watermark = earlier.agg(F.max("newest")).first()[0]
        _, end = window_bounds("mtime", self.job.window_seconds, self.job.zone)
        limit = F.lit(watermark).cast("int")
        late = F.count_if(end <= limit - self.job.watermark_delay_seconds)
        counts = batch.agg(F.count("*").alias("records"), late.alias("dropped"), F.max("mtime").alias("newest"))
        self.table.upsert(counts.select(
            F.lit(self.job.name).alias("job_name"), F.lit(batch_id).cast("bigint").alias("batch_id"), "records", "dropped",
            limit.alias("watermark"), F.greatest("newest", limit).alias("newest"),
        ))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False):
        writer = job_records(stream, self.job).select("mtime").writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{self.job.trigger_seconds} seconds"}
        return writer.trigger(**trigger).start()

    def read(self) -> DataFrame:
        """``job_name, batch_id, records, dropped, watermark`` of every micro-batch so far."""
        return self.table.read().drop("newest")
