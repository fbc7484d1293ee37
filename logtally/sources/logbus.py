"""The log bus: one record per message, topics named ``applog.<app_id>.<log_name>``.

Batch jobs read a table of records; streaming jobs read the same columns from
Kafka or from a folder of record files.  Both give the columns
``topic, kafka_partition, kafka_offset, msg_key, value, ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, ingest_ts timestamp"
)
RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "ingest_ts"]

BAN_LOG = "ban_log"
SVC_ERROR = "svc_error"
LOGIN_LOG = "login_log"
PAY_LOG = "pay_log"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A named Parquet table under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_records(spark: SparkSession, base: str) -> DataFrame:
    """All log-bus records of a bounded table."""
    return read_table(spark, base, "log_messages")


def log_name_of(topic: Column | str = "topic") -> Column:
    """The topic's last dot-separated part."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.substring_index(t, ".", -1)


def app_id_of_topic(topic: Column | str = "topic") -> Column:
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.split_part(t, F.lit("."), F.lit(2))


def of_log_name(df: DataFrame, log_name: str) -> DataFrame:
    """Records of one log name; written as a suffix test so Parquet can push it down."""
    t = F.col("topic")
    return df.filter(t.endswith("." + log_name) | (t == log_name))


def topics_for(app_ids: list[int], log_name: str) -> list[str]:
    return [f"applog.{a}.{log_name}" for a in app_ids]


def read_record_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Records as an unbounded stream from a folder that receives record files."""
    reader = spark.readStream.schema(RECORD_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | None = None,
    topic_pattern: str | None = None,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records from Kafka with the same columns as the record table.

    Needs the ``spark-sql-kafka`` package on the cluster.  ``startingOffsets``
    defaults to ``latest``: a job without a checkpoint starts at the topic's end.
    Records that Kafka deleted before they were read fail the job; a job that may
    lose them sets ``failOnDataLoss`` to ``false`` in ``options``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
    )
    if topics:
        reader = reader.option("subscribe", ",".join(topics))
    elif topic_pattern:
        reader = reader.option("subscribePattern", topic_pattern)
    else:
        raise ValueError("give topics or a topic pattern")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )
