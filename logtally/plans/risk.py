"""Which roles are likely to be banned soon, learned from earlier bans.

Features describe a role's play and bans up to a moment.  The model learns from features
up to two days before the cut and the bans of those two days, and scores the features up
to the cut, so nothing later than the cut is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import DEFAULT_ZONE, local_midnight_epoch
from ..operators.graph import kept_rows
from ..sources.logbus import BAN_LOG, LOGIN_LOG, PAY_LOG, read_records
from .decoded import decoded

SCORED_FROM = "2026-03-07 00:00"
AHEAD = 2 * 86_400
DAY = 86_400


def role_events(records: DataFrame) -> DataFrame:
    """One row per ban, login and payment of a known role: ``role_id, kind, result, device_id, ip, mtime``."""
    common = ("logs.role_id:bigint", "logs.device_id", "logs.ip", "logs.result", "logs.mtime:int")
    kinds = [decoded(records, log, *common).withColumn("kind", F.lit(log)) for log in (BAN_LOG, LOGIN_LOG, PAY_LOG)]
    rows = kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).filter("role_id IS NOT NULL AND mtime IS NOT NULL")
    return rows.select("role_id", "kind", "result", F.nullif("device_id", F.lit("")).alias("device_id"), F.nullif("ip", F.lit("")).alias("ip"), "mtime")


def role_features(events: DataFrame, until: int) -> DataFrame:
    """One row of numbers per role with an event before ``until``."""
    past = events.filter(F.col("mtime") < until)
    age = (F.lit(until) - F.col("mtime").cast("bigint")) / DAY
    ban, login = F.col("kind") == BAN_LOG, F.col("kind") == LOGIN_LOG
    bad = login & F.col("result").isin("fail", "locked")
    features = past.groupBy("role_id").agg(
        F.count_if(ban).alias("bans"), F.count_if(ban & (age <= 2)).alias("late_bans"), F.min(F.when(ban, age)).alias("ban_age"),
        F.count_if(login).alias("logins"), F.count_if(login & (age <= 2)).alias("late_logins"), F.count_if(bad).alias("failures"),
        F.count_if(bad & (age <= 2)).alias("late_failures"), F.count_if(F.col("kind") == PAY_LOG).alias("payments"),
        F.min(age).alias("idle_days"), F.max(F.least(age, F.lit(30.0))).alias("known_days"),
        F.approx_count_distinct("device_id").alias("devices"), F.approx_count_distinct("ip").alias("addresses"),
    )
    return features.fillna(30.0, ["ban_age"])


def ban_risks(records: DataFrame, cut: int, ahead: int = AHEAD) -> DataFrame:
    """``role_id, score`` of every role with an event before ``cut``; a higher score means a likelier ban within ``ahead`` seconds.

    Without any ban to learn from all scores are 0.
    """
    events = kept_rows(role_events(records).filter(F.col("mtime") < cut))
    banned = events.filter((F.col("kind") == BAN_LOG) & (F.col("mtime") >= cut - ahead)).select("role_id").distinct()
    known = role_features(events, cut - ahead)
    learned = kept_rows(known.join(banned.withColumn("label", F.lit(1.0)), "role_id", "left").fillna(0.0, ["label"]))
    scored = role_features(events, cut)
    if learned.select("label").distinct().count() < 2:
        return scored.select("role_id", F.lit(0.0).alias("score"))
    columns = [c for c in known.columns if c != "role_id"]
    trees = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), trees]).fit(learned)
    return model.transform(scored).select("role_id", vector_to_array("probability")[1].alias("score"))


def ban_risk_score(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Roles by their risk of a ban in the two days after the cut."""
    return ban_risks(read_records(spark, base), local_midnight_epoch(SCORED_FROM, zone))
