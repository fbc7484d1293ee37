"""Records that a streaming alarm dropped as late, worked out from the boundaries of its micro-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import JOBS, AlarmJob
from ..functions.timecols import window_bounds
from ..sources.logbus import read_records, read_table
from .alarms import job_records

HOUR = 3_600_000_000


def late_in_batches(records: DataFrame, batches: DataFrame, job: AlarmJob) -> DataFrame:
    """``job_name, batch_id, records, dropped, watermark`` of each batch of one job.

    A batch holds the records that arrived after the batch before it and up to its own
    ``read_until``.  Its watermark is the greatest event time of all earlier batches, and a
    record whose window had ended by then was dropped.  Records meet batches by the hour
    of their arrival, and are counted by window before they meet a watermark.
    """
    own = batches.filter(F.col("job_name") == job.name).select("batch_id", F.unix_micros("read_until").alias("until")).distinct()
    order = Window.orderBy("until", "batch_id")
    own = own.withColumn("after", F.lag("until").over(order))
    first = own.agg(F.min("until")).first()[0]
    # What arrived before the first batch ended counts as arriving when it ended.
    arrived = F.greatest(F.unix_micros("ingest_ts"), F.lit(first))
    timed = job_records(records, job).select("mtime", arrived.alias("at"))
    _, end = window_bounds("mtime", job.window_seconds, job.zone)
    spans = own.withColumn("after", F.coalesce("after", F.col("until") - 1)).withColumn(
        "hour", F.explode(F.expr(f"sequence((after + 1) div {HOUR}, greatest(after + 1, until) div {HOUR})"))
    )
    counted = timed.groupBy("at", end.alias("end")).agg(F.count("*").alias("n"), F.max("mtime").alias("newest"))
    held = counted.withColumn("hour", F.expr(f"at div {HOUR}")).join(spans, "hour").filter("at > after AND at <= until")
    windows = held.groupBy("batch_id", "end").agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
    newest = windows.groupBy("batch_id").agg(F.max("newest").alias("newest"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    marks = own.join(newest, "batch_id", "left").select("batch_id", F.max("newest").over(earlier).alias("watermark"))
    dropped = F.coalesce(F.sum(F.when(F.col("end") <= F.col("watermark"), F.col("n"))), F.lit(0))
    return marks.join(windows, "batch_id", "left").groupBy("batch_id", "watermark").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"), dropped.alias("dropped")
    ).select(F.lit(job.name).alias("job_name"), "batch_id", "records", "dropped", "watermark")


def late_records_by_job(spark: SparkSession, base: str) -> DataFrame:
    """Late records in every micro-batch of both alarms."""
    records, batches = read_records(spark, base), read_table(spark, base, "stream_batches")
    return reduce(DataFrame.unionAll, [late_in_batches(records, batches, job) for job in JOBS.values()])
