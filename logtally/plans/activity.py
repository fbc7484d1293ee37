"""Player activity: retention, players online at the same time, and daily reports for several time zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import DEFAULT_ZONE, local_epoch, zone_offset_seconds
from ..sources.logbus import BAN_LOG, LOGIN_LOG, PAY_LOG, read_records
from .decoded import decoded

FIELDS = ("headers.app_id:int", "logs.role_id:bigint", "logs.result", "logs.mtime:int")
ONLINE_SECONDS = 1800
REPORT_ZONES = ("Asia/Shanghai", "America/New_York")
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def good_logins(records: DataFrame) -> DataFrame:
    """``app_id, role_id, mtime`` of successful logins, each once."""
    rows = decoded(records, LOGIN_LOG, *FIELDS).filter("result = 'ok'")
    return rows.select("app_id", "role_id", "mtime").dropna().distinct()


def _day(epoch: Column | str, zone: str) -> Column:
    return F.floor(local_epoch(epoch, zone) / 86400).cast("int")


def _date_text(day: Column | str) -> Column:
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def retention(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Of the roles first seen in a game on a day, how many play again on each later day.

    A role's active days are gathered in one small set, so no table is joined with itself.
    """
    days = good_logins(records).groupBy("app_id", "role_id").agg(F.collect_set(_day("mtime", zone)).alias("days"))
    first = days.withColumn("first", F.array_min("days"))
    active = first.select("app_id", "first", F.explode("days").alias("active"))
    counts = active.groupBy("app_id", "first", (F.col("active") - F.col("first")).alias("day")).agg(
        F.count("*").alias("returned")
    )
    new = F.max(F.when(F.col("day") == 0, F.col("returned"))).over(Window.partitionBy("app_id", "first"))
    return counts.withColumn("new_roles", new).select(
        "app_id", _date_text("first").alias("first_date"), "day", "new_roles", "returned",
        (F.col("returned") / F.col("new_roles")).alias("rate"),
    )


def player_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention(read_records(spark, base))


def concurrent_players(records: DataFrame, online: int = ONLINE_SECONDS, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Greatest number of roles online in the same second of each game and local day.

    Logins less than ``online`` seconds apart make one stay.  A stay adds one player at
    its start and takes one away at its end; both are summed per second before the
    running total of a game, whose length therefore follows the time covered, not the
    number of players.
    """
    role = Window.partitionBy("app_id", "role_id").orderBy("mtime")
    since = F.col("mtime").cast("bigint") - F.lag("mtime").over(role)
    marked = good_logins(records).withColumn("_new", F.when(since <= online, 0).otherwise(1))
    stays = (
        marked.withColumn("_stay", F.sum("_new").over(role))
        .groupBy("app_id", "role_id", "_stay")
        .agg(F.min("mtime").cast("bigint").alias("start"), (F.max("mtime").cast("bigint") + online).alias("end"))
    )
    # A day that begins with players online needs a count at its first second.
    midnights = F.expr(
        "transform(filter(sequence(first_day, last_day), d -> d > first_day), "
        f"d -> struct(CAST(d AS BIGINT) * 86400 - {zone_offset_seconds(zone)} AS t, 0 AS change))"
    )
    changes = F.concat(
        F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("change")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("change"))),
        midnights,
    )
    spans = stays.withColumn("first_day", _day("start", zone)).withColumn("last_day", _day(F.col("end") - 1, zone))
    seconds = spans.select("app_id", F.inline(changes)).groupBy("app_id", "t").agg(F.sum("change").alias("change"))
    total = F.sum("change").over(Window.partitionBy("app_id").orderBy("t"))
    busy = seconds.select("app_id", "t", total.alias("n")).filter("n > 0")
    best = busy.groupBy("app_id", _day("t", zone).alias("day")).agg(F.max(F.struct("n", (-F.col("t")).alias("back"))).alias("best"))
    return best.select("app_id", _date_text("day").alias("mdate"), F.col("best.n").alias("peak"), (-F.col("best.back")).alias("peak_mtime"))


def peak_concurrent_players(spark: SparkSession, base: str) -> DataFrame:
    return concurrent_players(read_records(spark, base))


def _epoch_of(local: str) -> str:
    """SQL for the epoch second of a local date's first instant in the row's zone."""
    return f"timestampdiff(SECOND, {EPOCH}, convert_timezone(zone, 'UTC', CAST({local} AS TIMESTAMP_NTZ)))"


def daily_activity(records: DataFrame, zones: Sequence[str] = REPORT_ZONES) -> DataFrame:
    """Active, paying and banned roles per zone, game and local day, for any named time zones.

    Local days follow each zone's rules, so a day may have 23 or 25 hours.  Zones differ
    from UTC by whole quarter hours; roles are reduced to these before the zones multiply them.
    """
    kinds = [decoded(records, log, *FIELDS).withColumn("kind", F.lit(log)) for log in (LOGIN_LOG, PAY_LOG, BAN_LOG)]
    rows = kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).filter("mtime IS NOT NULL")
    counted = F.when((F.col("kind") != LOGIN_LOG) | (F.col("result") == "ok"), F.col("role_id"))
    quarters = rows.select("app_id", "kind", counted.alias("role_id"), F.floor(F.col("mtime") / 900).alias("quarter")).distinct()
    spread = quarters.withColumn("zone", F.explode(F.array(*map(F.lit, zones))))
    local = f"CAST(convert_timezone('UTC', zone, {EPOCH} + make_dt_interval(0, 0, 0, quarter * 900)) AS DATE)"

    def roles(kind: str, name: str) -> Column:
        return F.count_distinct(F.when(F.col("kind") == kind, F.col("role_id"))).alias(name)

    days = spread.withColumn("date", F.expr(local)).groupBy("zone", "app_id", "date").agg(
        roles(LOGIN_LOG, "active_roles"), roles(PAY_LOG, "paying_roles"), roles(BAN_LOG, "banned_roles")
    )
    start, end = F.expr(_epoch_of("date")), F.expr(_epoch_of("date_add(date, 1)"))
    return days.select(
        "zone", "app_id", F.date_format("date", "yyyy-MM-dd").alias("local_date"), start.alias("day_start"),
        (end - start).cast("int").alias("day_seconds"), "active_roles", "paying_roles", "banned_roles",
    )


def daily_report_by_zone(spark: SparkSession, base: str) -> DataFrame:
    return daily_activity(read_records(spark, base))
