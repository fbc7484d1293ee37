"""Learning from the alarm history: incident scoring and error-count forecasts.

Features are computed with window functions over per-minute (or per-hour)
aggregates, so each uses only data up to the end of the row's own minute;
models are Spark ML pipelines trained and applied on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import APP_ERROR_ALARM
from ..functions.timecols import DEFAULT_ZONE, local_epoch, local_midnight_epoch, window_start
from ..sources.logbus import read_records, read_table
from .alarms import error_minute_rows, job_records
from .decoded import decode_errors

KEY5 = ["related_app_id", "child_app", "summary", "level", "ip"]
TRAIN_CUT = "2026-03-07 00:00"
NUMERIC = ["records", "cnt", "level_f", "game_tied", "prev_10m", "prev_60m", "key_minutes_before",
           "app_minute_records", "hour_of_day"]


def latest_labels(feedback: DataFrame) -> DataFrame:
    """One verdict per (group, minute): the latest labeled_at, ties by the greater feedback_id."""
    best = feedback.groupBy(*KEY5, "mtime").agg(
        F.max_by("is_incident", F.struct("labeled_at", "feedback_id")).alias("label")
    )
    return best


def minute_features(err: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per group minute (no NULL keys): counts and trailing history that ends with the minute."""
    rows = err.filter(F.col("mtime").isNotNull()).dropna(subset=KEY5)
    minutes = rows.groupBy(*KEY5, window_start("mtime", 60).alias("mtime")).agg(
        F.count(F.lit(1)).alias("records"), F.count("detail").alias("cnt")
    )
    app_minutes = rows.groupBy("child_app", window_start("mtime", 60).alias("mtime")).agg(
        F.count(F.lit(1)).alias("app_minute_records")
    )
    by_key = Window.partitionBy(*KEY5).orderBy("mtime")
    feats = minutes.join(app_minutes, ["child_app", "mtime"], "left").select(
        *KEY5,
        F.when(F.col("child_app") != "", F.col("child_app")).otherwise(F.lit("none")).alias("app_name"), "mtime", "records", "cnt", "app_minute_records",
        F.col("level").cast("double").alias("level_f"),
        (F.col("related_app_id") != 0).cast("double").alias("game_tied"),
        F.coalesce(F.sum("records").over(by_key.rangeBetween(-600, -60)), F.lit(0)).alias("prev_10m"),
        F.coalesce(F.sum("records").over(by_key.rangeBetween(-3600, -60)), F.lit(0)).alias("prev_60m"),
        (F.count(F.lit(1)).over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - 1).alias("key_minutes_before"),
        F.floor(F.pmod(local_epoch("mtime", zone), F.lit(86400)) / 3600).alias("hour_of_day"),
        F.when(F.regexp_extract("summary", r"^\[(\w+)\]", 1) != "", F.regexp_extract("summary", r"^\[(\w+)\]", 1))
        .otherwise(F.lit("none")).alias("summary_tag"),
    )
    return feats


def incident_pipeline() -> Pipeline:
    idx = [
        StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in ("app_name", "summary_tag")
    ]
    ohe = OneHotEncoder(inputCols=["app_name_i", "summary_tag_i"], outputCols=["app_name_v", "summary_tag_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, "app_name_v", "summary_tag_v"], outputCol="features",
                          handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=7)
    return Pipeline(stages=[*idx, ohe, vec, gbt])


def fit_incident_model(features: DataFrame, labels: DataFrame, cut: int) -> PipelineModel:
    train = features.filter(F.col("mtime") < cut).join(labels.filter(F.col("mtime") < cut), [*KEY5, "mtime"])
    return incident_pipeline().fit(train.withColumn("label", F.col("label").cast("double")))


def score_minutes(model: PipelineModel, features: DataFrame, cut: int) -> DataFrame:
    scored = model.transform(features.filter(F.col("mtime") >= cut))
    score = vector_to_array("probability")[1]
    return scored.select(
        *KEY5, F.col("mtime").cast("int"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def classifier_quality(scored: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Area under ROC of the score and accuracy of the prediction on scored minutes that have a label."""
    labeled_rows = scored.join(labels, [*KEY5, "mtime"]).withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labeled_rows)
    acc = labeled_rows.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return {"auc": float(auc), "accuracy": float(acc or 0.0), "labeled": labeled_rows.count()}


def incident_classifier(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from .bus import output_folder

    cut = local_midnight_epoch(TRAIN_CUT, zone)
    feats = minute_features(job_records(read_records(spark, base), APP_ERROR_ALARM), zone)
    labels = latest_labels(read_table(spark, base, "alarm_feedback"))
    model = fit_incident_model(feats, labels, cut)
    model.write().overwrite().save(output_folder(spark, "models/incident_classifier", base))
    return score_minutes(model, feats, cut)


def hourly_forecast(err: DataFrame, zone: str = DEFAULT_ZONE, days: int = 7, recent_hours: int = 3) -> DataFrame:
    """Per child app and hour: actual count and a forecast made from earlier hours only.

    forecast = 0.7 x mean of the same local hour on up to ``days`` earlier days
    + 0.3 x mean of the last ``recent_hours`` hours (either alone when the other
    is missing).  The hour after each app's last hour is forecast with actual NULL.
    ``upper`` (forecast + 3 sqrt(forecast + 1)) is a suggested alarm threshold.
    """
    rows = err.filter(F.col("mtime").isNotNull() & F.col("child_app").isNotNull())
    hours = rows.groupBy("child_app", window_start("mtime", 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    span = hours.groupBy("child_app").agg(F.min("hour").alias("h0"), F.max("hour").alias("h1"))
    grid = span.select("child_app", F.explode(F.sequence("h0", F.col("h1") + 3600, F.lit(3600))).alias("hour"))
    dense = grid.join(hours, ["child_app", "hour"], "left").withColumn(
        "actual", F.when(F.col("hour") <= F.max("hour").over(Window.partitionBy("child_app")) - 3600,
                         F.coalesce("n", F.lit(0))).cast("bigint")
    )
    hod = F.floor(F.pmod(local_epoch("hour", zone), F.lit(86400)) / 3600)
    dense = dense.withColumn("hod", hod)
    same_hour = Window.partitionBy("child_app", "hod").orderBy("hour").rowsBetween(-days, -1)
    recent = Window.partitionBy("child_app").orderBy("hour").rowsBetween(-recent_hours, -1)
    seasonal = F.avg("actual").over(same_hour)
    level = F.avg("actual").over(recent)
    fc = (
        F.when(seasonal.isNotNull() & level.isNotNull(), 0.7 * seasonal + 0.3 * level)
        .when(seasonal.isNotNull(), seasonal)
        .otherwise(level)
    )
    out = dense.withColumn("forecast", fc).filter(F.col("forecast").isNotNull())
    return out.select(
        "child_app", F.col("hour").cast("int"), "actual", F.round("forecast", 3).alias("forecast"),
        F.round(F.col("forecast") + 3 * F.sqrt(F.col("forecast") + 1), 3).alias("upper"),
    )


def error_count_forecast(spark: SparkSession, base: str) -> DataFrame:
    return hourly_forecast(decode_errors(read_records(spark, base)))


def tuned_thresholds(minutes: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per child app the errors per minute from which an alarm agrees best (by F1) with past verdicts.

    ``minutes`` are the error alarm's per-minute rows; a judged minute without one counts as
    0.  Only counts that occur can be the greatest best threshold, so verdicts are summed by
    count first and then from the highest count downward.  Apps without a caught incident
    have no threshold.
    """
    verdicts = latest_labels(feedback).join(minutes.select(*KEY5, "mtime", F.col("cnt").cast("bigint").alias("n")), [*KEY5, "mtime"], "left")
    incident = F.coalesce(F.col("label") == 1, F.lit(False))
    by_count = verdicts.groupBy("child_app", F.coalesce("n", F.lit(0)).alias("n")).agg(
        F.count_if(incident).alias("incidents"), F.count_if(~incident).alias("noise")
    )
    app = Window.partitionBy("child_app")
    flagged = by_count.select(
        "child_app", "n",
        *(F.sum(c).over(app).alias(c) for c in ("incidents", "noise")),
        F.sum("incidents").over(app.orderBy(F.desc("n"))).alias("caught"),
        F.sum("noise").over(app.orderBy(F.desc("n"))).alias("false_alarms"),
    )
    f1 = 2 * F.col("caught") / (F.col("caught") + F.col("false_alarms") + F.col("incidents"))
    useful = (F.col("n") >= 1) & (F.col("caught") > 0)
    best = F.max(F.when(useful, F.struct(f1.alias("f1"), F.col("n").alias("threshold"), "caught", "false_alarms")))
    return flagged.groupBy("child_app", "incidents", "noise").agg(best.alias("best")).select(
        "child_app", "incidents", "noise", "best.threshold",
        *(F.coalesce(f"best.{c}", F.lit(0)).cast("bigint").alias(c) for c in ("caught", "false_alarms")),
    )


def alarm_threshold_tuning(spark: SparkSession, base: str) -> DataFrame:
    return tuned_thresholds(error_minute_rows(read_records(spark, base)), read_table(spark, base, "alarm_feedback"))
