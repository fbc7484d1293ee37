"""Reports over decoded error records (``svc_error`` topics).

Every function takes the decoded error rows of ``decode_errors`` (or the
record table for the ``(spark, base)`` forms) and is a plain DataFrame plan:
aggregates are partial before their shuffle, windows run over per-minute or
per-group aggregates rather than raw records wherever the result allows it.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import APP_ERROR_ALARM, session_setting
from ..functions.timecols import DEFAULT_ZONE, INT_MAX, INT_MIN, local_midnight_epoch, window_start
from ..sources.logbus import read_records, read_table
from .alarms import error_minute_rows, job_records
from .decoded import decode_errors

LOG_PERIOD = ("2026-03-02 00:00", "2026-03-09 00:00")
KEY5 = ["related_app_id", "child_app", "summary", "level", "ip"]


def errors(spark: SparkSession, base: str) -> DataFrame:
    return decode_errors(read_records(spark, base))


def timed(err: DataFrame) -> DataFrame:
    return err.filter(F.col("mtime").isNotNull())


def minute_of(col: str = "mtime") -> F.Column:
    return window_start(col, 60)


# -- dense per-minute grid ---------------------------------------------------------------


def minute_grid(err: DataFrame, start: int, end: int) -> DataFrame:
    """Every (child_app, minute) in [start, end) with its error count, zero when none."""
    rows = err.filter((F.col("mtime") >= start) & (F.col("mtime") < end))
    counts = rows.filter(F.col("child_app").isNotNull()).groupBy("child_app", minute_of().alias("mtime")).agg(
        F.count(F.lit(1)).alias("records")
    )
    first = start + (-start) % 60
    apps = rows.filter(F.col("child_app").isNotNull()).select("child_app").distinct()
    if first >= end:
        return counts.limit(0)
    grid = apps.select("child_app", F.explode(F.sequence(F.lit(first), F.lit(end - 1), F.lit(60))).alias("mtime"))
    return grid.join(counts, ["child_app", "mtime"], "left").select(
        "child_app", F.col("mtime").cast("int"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def error_minute_grid(spark: SparkSession, base: str, start: str = LOG_PERIOD[0], end: str = LOG_PERIOD[1],
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    return minute_grid(errors(spark, base), local_midnight_epoch(start, zone), local_midnight_epoch(end, zone))


# -- grouping variants --------------------------------------------------------------------


def rollup_counts(err: DataFrame) -> DataFrame:
    """Totals at every rollup level of (app_id, child_app, level); ``rolled`` marks summed-over columns."""
    return err.rollup("app_id", "child_app", "level").agg(
        F.grouping_id().cast("int").alias("rolled"), F.count(F.lit(1)).alias("records")
    ).select("app_id", "child_app", "level", "rolled", "records")


def error_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollup_counts(errors(spark, base))


ORDER = ["mtime", "ingest_ts", "topic", "kafka_partition", "kafka_offset"]


def ip_lists(err: DataFrame) -> DataFrame:
    """Per child app and hour: sorted distinct addresses and the first and last summary."""
    rows = timed(err).filter(F.col("child_app").isNotNull())
    order = F.struct(*ORDER)
    out = rows.groupBy("child_app", window_start("mtime", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("ip")).alias("ips"),
        F.min_by("summary", order).alias("first_summary"),
        F.max_by("summary", order).alias("last_summary"),
    )
    return out.select(
        "child_app", "hour", "records", "ips", F.array_join("ips", ",").alias("ip_text"), "first_summary", "last_summary"
    )


def error_ip_list(spark: SparkSession, base: str) -> DataFrame:
    return ip_lists(errors(spark, base))


def top_summaries(err: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent summaries per app and local day; ties share a rank."""
    counts = timed(err).groupBy("mdate", "app_id", "summary").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("mdate", "app_id").orderBy(F.col("records").desc())
    return counts.withColumn("rnk", F.rank().over(w).cast("int")).filter(F.col("rnk") <= n)


def top_error_summaries(spark: SparkSession, base: str) -> DataFrame:
    return top_summaries(errors(spark, base))


def moving_sums(err: DataFrame, span_minutes: int = 15) -> DataFrame:
    """Per child app and active minute: count, trailing ``span_minutes`` sum, previous active minute."""
    counts = (
        timed(err)
        .filter(F.col("child_app").isNotNull())
        .groupBy("child_app", minute_of().alias("mtime"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    by_time = Window.partitionBy("child_app").orderBy("mtime")
    trailing = by_time.rangeBetween(-(span_minutes - 1) * 60, 0)
    return counts.select(
        "child_app",
        "mtime",
        "records",
        F.sum("records").over(trailing).cast("bigint").alias("records_15m"),
        F.lag("mtime").over(by_time).alias("prev_mtime"),
        F.lag("records").over(by_time).alias("prev_records"),
    )


def error_moving_sum(spark: SparkSession, base: str) -> DataFrame:
    return moving_sums(errors(spark, base))


TAIL_KEYS = ["mtime", "ingest_ts", "topic", "kafka_partition", "kafka_offset"]


def tail(err: DataFrame, n: int = 20, skip: int = 0) -> DataFrame:
    """Rows ``skip+1 .. skip+n`` of the newest-first order, with their position."""
    TAIL_ORDER = [F.col(c).desc() for c in TAIL_KEYS]
    page = timed(err).orderBy(*TAIL_ORDER).offset(skip).limit(n) if skip else timed(err).orderBy(*TAIL_ORDER).limit(n)
    pos = F.row_number().over(Window.orderBy(*TAIL_ORDER)) + F.lit(skip)
    return page.select(
        pos.cast("int").alias("pos"), "topic", "kafka_partition", "kafka_offset", "mtime", "child_app", "level", "summary"
    )


def error_log_tail(spark: SparkSession, base: str, n: int = 20, skip: int = 0) -> DataFrame:
    return tail(errors(spark, base), n, skip)


def print_tail(spark: SparkSession, base: str, n: int = 20, skip: int = 0) -> None:
    """Print a page of the newest error records, like an ad hoc SELECT at a console."""
    error_log_tail(spark, base, n, skip).show(n, truncate=False)


# -- text keys ---------------------------------------------------------------------------

_DIGITS = re.compile(r"[0-9]+")
_SPACES = re.compile(r"\s+")


def fingerprint_text(s: str | None) -> str | None:
    """Summary key that ignores numbers, case, spacing and Unicode composition."""
    if s is None:
        return None
    t = unicodedata.normalize("NFKC", s).lower()
    t = _DIGITS.sub("#", t)
    t = _SPACES.sub(" ", t)
    return t.strip()


@F.pandas_udf(T.StringType())
def fingerprint(summary: pd.Series) -> pd.Series:
    return summary.map(fingerprint_text)


def summary_fingerprints(err: DataFrame) -> DataFrame:
    rows = err.filter(F.col("summary").isNotNull()).select("summary", fingerprint("summary").alias("fingerprint"))
    return rows.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("summary").alias("variants"),
        F.min("summary").alias("sample"),
    ).select("fingerprint", F.sha2("fingerprint", 256).alias("fp_id"), "records", "variants", "sample")


def summary_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    return summary_fingerprints(errors(spark, base))


# -- filters and labels ------------------------------------------------------------------

CORE_SERVICES = ("gateway", "paysvc", "authsvc")


def severe(err: DataFrame) -> DataFrame:
    """Level 3+ errors of core services that time out or lack a server address."""
    cond = (
        (F.col("level") >= 3)
        & F.col("child_app").isin(*CORE_SERVICES)
        & (F.col("summary").contains("timeout") | F.col("ip").isNull() | (F.col("ip") == ""))
    )
    return err.filter(cond).select(
        "topic", "kafka_partition", "kafka_offset", "child_app", "summary", "level", "ip", "mtime"
    )


def severe_error_filter(spark: SparkSession, base: str) -> DataFrame:
    return severe(errors(spark, base))


def severity_counts(err: DataFrame) -> DataFrame:
    lv = F.col("level")
    severity = (
        F.when(lv == 4, "critical").when(lv == 3, "major").when(lv == 2, "minor").when(lv == 1, "info").otherwise("unknown")
    )
    server = F.when(F.col("ip").isNull() | (F.col("ip") == ""), F.lit("unknown")).otherwise(F.col("ip"))
    return err.groupBy(severity.alias("severity"), server.alias("server")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("detail").isNotNull() & (F.col("detail") != "")).alias("with_detail"),
    )


def error_severity_label(spark: SparkSession, base: str) -> DataFrame:
    return severity_counts(errors(spark, base))


def above_average(err: DataFrame) -> DataFrame:
    counts = timed(err).filter(F.col("app_id").isNotNull()).groupBy("mdate", "app_id").agg(
        F.count(F.lit(1)).alias("records")
    )
    avg = F.avg("records").over(Window.partitionBy("mdate"))
    return counts.withColumn("avg_records", avg).filter(F.col("records") > F.col("avg_records"))


def apps_above_average_errors(spark: SparkSession, base: str) -> DataFrame:
    return above_average(errors(spark, base))


# -- windows -----------------------------------------------------------------------------


def sliding_counts(err: DataFrame, size_minutes: int = 5, slide_seconds: int = 60) -> DataFrame:
    """Counts per app over windows [s, s + size) for every s on the slide grid.

    Minute counts are taken first, so each record is expanded only after its
    minute is aggregated.
    """
    if slide_seconds != 60:
        raise ValueError("the slide must be one minute")
    minutes = timed(err).groupBy("app_id", minute_of().alias("w")).agg(F.count(F.lit(1)).alias("n"))
    w = F.col("w").cast("bigint")
    starts = F.sequence(w - (size_minutes - 1) * 60, w, F.lit(60).cast("bigint"))
    spread = minutes.select("app_id", F.explode(starts).alias("window_start"), "n")
    return spread.groupBy("app_id", "window_start").agg(F.sum("n").cast("bigint").alias("records")).select(
        "app_id",
        F.greatest("window_start", F.lit(INT_MIN)).cast("int").alias("window_start"),
        F.least(F.col("window_start") + size_minutes * 60, F.lit(INT_MAX)).cast("int").alias("window_end"),
        "records",
    )


def error_sliding_5m(spark: SparkSession, base: str) -> DataFrame:
    return sliding_counts(errors(spark, base))


def minutes_to_hours(err: DataFrame) -> DataFrame:
    """Roll minute counts per child app into hours with active minutes and the earliest peak minute."""
    minutes = timed(err).groupBy("child_app", minute_of().alias("w")).agg(F.count(F.lit(1)).alias("n"))
    peak = F.max(F.struct(F.col("n"), (-F.col("w")).alias("neg_w")))
    hours = minutes.groupBy("child_app", window_start("w", 3600).alias("hour")).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("active_minutes"),
        peak.alias("p"),
    )
    return hours.select(
        "child_app", "hour", "records", "active_minutes",
        F.col("p.n").alias("peak"), (-F.col("p.neg_w")).cast("int").alias("peak_mtime"),
    )


def error_minute_to_hour(spark: SparkSession, base: str) -> DataFrame:
    return minutes_to_hours(errors(spark, base))


# -- stack traces ------------------------------------------------------------------------

FRAME = r"^at ([^(]*)\((.*)\)$"


def frames_of(detail: F.Column) -> F.Column:
    """Array of trimmed lines of a stack trace that have the form ``at F(P)``."""
    lines = F.transform(F.split(detail, "\n"), lambda l: F.regexp_replace(l, r"^\s+|\s+$", ""))
    return F.filter(lines, lambda l: l.rlike(FRAME))


def stack_frames(err: DataFrame) -> DataFrame:
    """One row per frame: function, file and 1-based position in the record's trace."""
    rows = err.filter(F.col("detail").isNotNull()).select(F.posexplode(frames_of(F.col("detail"))).alias("i", "line"))
    return rows.select(
        F.regexp_extract("line", FRAME, 1).alias("function"),
        F.regexp_extract("line", FRAME, 2).alias("file"),
        (F.col("i") + 1).alias("position"),
    )


def frame_counts(err: DataFrame) -> DataFrame:
    return stack_frames(err).groupBy("function", "file").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("position") == 1).alias("top")
    )


def detail_stack_frames(spark: SparkSession, base: str) -> DataFrame:
    return frame_counts(errors(spark, base))


@F.udtf(returnType="position int, function string, file string")
class StackFrames:
    """SQL table function: ``SELECT * FROM stack_frames(detail)`` or ``LATERAL stack_frames(detail)``."""

    def eval(self, detail: str | None):
        if detail is None:
            return
        pos = 0
        for line in detail.split("\n"):
            m = re.match(FRAME, line.strip())
            if m:
                pos += 1
                yield pos, m.group(1), m.group(2)


def register_stack_frames(spark: SparkSession, name: str = "stack_frames") -> None:
    spark.udtf.register(name, StackFrames)


# -- first sightings and spikes ----------------------------------------------------------


def new_summaries(err: DataFrame) -> DataFrame:
    """Each summary on the first local day it occurs, with that day's volume."""
    days = timed(err).filter(F.col("summary").isNotNull()).groupBy("summary", "mdate").agg(
        F.min("mtime").alias("first_mtime"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("app_id").alias("apps"),
    )
    first = days.groupBy("summary").agg(F.min_by(F.struct("mdate", "first_mtime", "records", "apps"), "mdate").alias("d"))
    return first.select("summary", "d.mdate", "d.first_mtime", "d.records", "d.apps")


def new_error_summaries_daily(spark: SparkSession, base: str) -> DataFrame:
    return new_summaries(errors(spark, base))


def spikes(err: DataFrame, start: int, end: int, min_records: int = 5, z: float = 4.0,
           baseline_minutes: int = 60) -> DataFrame:
    """Minutes whose count is at least ``min_records`` and ``z`` population deviations above the last hour."""
    grid = minute_grid(err.filter(F.col("child_app").isNotNull()), start, end)
    prior = Window.partitionBy("child_app").orderBy("mtime").rowsBetween(-baseline_minutes, -1)
    scored = grid.select(
        "child_app", "mtime", "records",
        F.avg("records").over(prior).alias("baseline_mean"),
        F.stddev_pop("records").over(prior).alias("baseline_std"),
    )
    first_scored = start + (-start) % 60 + baseline_minutes * 60
    return scored.filter(
        (F.col("mtime") >= first_scored)
        & (F.col("records") >= min_records)
        & (F.col("records") >= F.col("baseline_mean") + z * F.col("baseline_std"))
    )


def error_spike_zscore(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return spikes(errors(spark, base), local_midnight_epoch(LOG_PERIOD[0], zone), local_midnight_epoch(LOG_PERIOD[1], zone))


# -- alerts and idle reset ---------------------------------------------------------------


def threshold_alerts(minute_rows: DataFrame, threshold: int = 20) -> DataFrame:
    """Runs of consecutive firing minutes (cnt >= threshold) per error group become one alert."""
    firing = minute_rows.dropna(subset=KEY5).select(*KEY5, "mtime", F.col("cnt").cast("bigint").alias("cnt")).filter(
        F.col("cnt") >= threshold
    )
    run = F.col("mtime") / 60 - F.row_number().over(Window.partitionBy(*KEY5).orderBy("mtime"))
    runs = firing.withColumn("_run", run.cast("bigint"))
    return runs.groupBy(*KEY5, "_run").agg(
        F.min("mtime").alias("start_mtime"),
        (F.max("mtime") + 60).cast("int").alias("end_mtime"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("cnt").cast("bigint").alias("total_cnt"),
        F.max("cnt").cast("bigint").alias("peak_cnt"),
    ).drop("_run")


def error_threshold_alerts(spark: SparkSession, base: str, threshold: int = 20) -> DataFrame:
    return threshold_alerts(error_minute_rows(read_records(spark, base)), threshold)


def idle_reset_counts(err: DataFrame, ttl: int = 3600) -> DataFrame:
    """Per error group, periods of activity split where the group was idle longer than ``ttl`` seconds.

    Records are first collapsed to one row per (group, second), so the window
    that finds gaps runs over distinct seconds, not raw records.
    """
    per_second = timed(err).groupBy(*KEY5, "mtime").agg(
        F.count(F.lit(1)).alias("n"), F.count("detail").alias("c")
    )
    w = Window.partitionBy(*KEY5).orderBy("mtime")
    gap = F.col("mtime").cast("bigint") - F.lag("mtime").over(w)
    starts = per_second.withColumn("_new", F.when(gap.isNull() | (gap > ttl), 1).otherwise(0))
    periods = starts.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy(*KEY5, "_period").agg(
        F.min("mtime").alias("first_mtime"),
        F.max("mtime").alias("last_mtime"),
        F.sum("n").cast("bigint").alias("records"),
        F.sum("c").cast("bigint").alias("cnt"),
    ).drop("_period")


def error_count_idle_reset(spark: SparkSession, base: str, ttl: int = 3600) -> DataFrame:
    return idle_reset_counts(job_records(read_records(spark, base), APP_ERROR_ALARM), ttl)


# -- heavy hitters -----------------------------------------------------------------------


def heavy_summaries(err: DataFrame, share: float = 0.015, tracked: int = 4000) -> DataFrame:
    """Summaries holding about ``share`` or more of an (app, local day)'s records, by one sketch a day.

    A sketch tracks ``tracked`` summaries at most, so memory does not grow with their
    number; a count is off by less than one in ``tracked / 2`` records of the day.
    """
    most = int(1 / share) + 1
    days = timed(err).filter(F.col("summary").isNotNull()).groupBy("app_id", "mdate").agg(
        F.count(F.lit(1)).alias("n_day"), F.expr(f"approx_top_k(summary, {most}, {tracked})").alias("_top")
    )
    found = days.select("app_id", "mdate", "n_day", F.inline("_top").alias("summary", "est_records"))
    return found.filter(F.col("est_records") >= F.lit(share) * F.col("n_day")).select(
        "app_id", "mdate", "summary", "n_day", "est_records"
    )


def approx_top_error_summaries(spark: SparkSession, base: str) -> DataFrame:
    return heavy_summaries(errors(spark, base))


# -- catalog table and registry lookup ---------------------------------------------------


def daily_totals(err: DataFrame) -> DataFrame:
    return timed(err).groupBy("mdate", "app_id", "child_app", "level").agg(
        F.count(F.lit(1)).alias("records"), F.count("detail").alias("cnt")
    )


def write_daily_summary(spark: SparkSession, rows: DataFrame, table: str, location: str) -> DataFrame:
    """Insert daily totals into a catalog table partitioned by mdate, overwriting only those days."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (app_id INT, child_app STRING, level INT, records BIGINT, "
        f"cnt BIGINT, mdate STRING) USING parquet PARTITIONED BY (mdate) LOCATION '{location}'"
    )
    ordered = rows.select("app_id", "child_app", "level", "records", "cnt", "mdate")
    # An insert into a catalog table takes the overwrite mode from the session alone.
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        ordered.write.insertInto(table, overwrite=True)
    return spark.table(table).select("mdate", "app_id", "child_app", "level", "records", "cnt")


def catalog_daily_summary(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    from .bus import output_folder

    location = output_folder(spark, "catalog_daily_summary", base)
    name = table or "error_daily_summary_" + location.rsplit("/", 1)[-1]
    return write_daily_summary(spark, daily_totals(errors(spark, base)), name, location)


def read_registry(spark: SparkSession, base: str | None = None, jdbc_url: str | None = None,
                  jdbc_table: str = "app_registry", jdbc_properties: dict | None = None) -> DataFrame:
    """The application registry from the operations database (JDBC) or its Parquet export."""
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})
    if base is None:
        raise ValueError("give a JDBC url or a table folder")
    return read_table(spark, base, "app_registry")


def errors_by_owner(err: DataFrame, registry: DataFrame) -> DataFrame:
    """Error totals per app with the registry's name and owning team (left lookup join)."""
    totals = err.groupBy("app_id").agg(F.count(F.lit(1)).alias("records"), F.max("mtime").alias("last_mtime"))
    reg = registry.select("app_id", "app_name", "owner_team")
    return totals.join(reg, "app_id", "left").select("app_id", "app_name", "owner_team", "records", "last_mtime")


def error_by_app_owner(spark: SparkSession, base: str) -> DataFrame:
    return errors_by_owner(errors(spark, base), read_registry(spark, base))


# Reference SQL (DuckDB) restating some results above, used by the tests.
from .sqlref import decoded_cte as _cte, local_date_sql as _ld, window_sql as _win

_ERRORS = _cte(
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
)

ERROR_ROLLUP_SQL = f"""
WITH {_ERRORS}
SELECT app_id, child_app, level, CAST(GROUPING(app_id, child_app, level) AS INTEGER) AS rolled, count(*) AS records
FROM dec GROUP BY ROLLUP (app_id, child_app, level)
"""

SEVERE_ERROR_SQL = f"""
WITH {_ERRORS}
SELECT topic, kafka_partition, kafka_offset, child_app, summary, level, ip, mtime FROM dec
WHERE level >= 3 AND child_app IN ('gateway', 'paysvc', 'authsvc')
  AND (contains(summary, 'timeout') OR ip IS NULL OR ip = '')
"""

SEVERITY_LABEL_SQL = f"""
WITH {_ERRORS}
SELECT CASE level WHEN 4 THEN 'critical' WHEN 3 THEN 'major' WHEN 2 THEN 'minor' WHEN 1 THEN 'info' ELSE 'unknown' END
         AS severity,
       CASE WHEN ip IS NULL OR ip = '' THEN 'unknown' ELSE ip END AS server,
       count(*) AS records, count(*) FILTER (WHERE detail IS NOT NULL AND detail <> '') AS with_detail
FROM dec GROUP BY 1, 2
"""

TOP_SUMMARIES_SQL = f"""
WITH {_ERRORS},
c AS (SELECT {_ld('mtime')} AS mdate, app_id, summary, count(*) AS records FROM dec WHERE mtime IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY mdate, app_id ORDER BY records DESC) AS INTEGER) AS rnk FROM c)
SELECT mdate, app_id, summary, records, rnk FROM r WHERE rnk <= 3
"""

MINUTE_TO_HOUR_SQL = f"""
WITH {_ERRORS},
m AS (SELECT child_app, {_win('CAST(mtime AS BIGINT)', 60)} AS w, count(*) AS n FROM dec WHERE mtime IS NOT NULL GROUP BY 1, 2)
SELECT child_app, CAST({_win("w", 3600)} AS INTEGER) AS hour, CAST(sum(n) AS BIGINT) AS records, count(*) AS active_minutes,
       max(n) AS peak, CAST(arg_min(w, -n * 100000000000 + w) AS INTEGER) AS peak_mtime
FROM m GROUP BY child_app, {_win('w', 3600)}
"""

SLIDING_5M_SQL = f"""
WITH {_ERRORS},
m AS (SELECT app_id, {_win('CAST(mtime AS BIGINT)', 60)} AS w FROM dec WHERE mtime IS NOT NULL),
s AS (SELECT app_id, w - k * 60 AS s FROM m, range(0, 5) t(k))
SELECT app_id, CAST(s AS INTEGER) AS window_start, CAST(s + 300 AS INTEGER) AS window_end, count(*) AS records
FROM s GROUP BY app_id, s
"""
