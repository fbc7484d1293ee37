"""Reading corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.config import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and the optimizer knows the table's real size when it picks a join.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def learning_fold(key: Column, folds: int, held_out: int) -> Column:
    """True for rows that a model may learn from: crc32 of the key's text modulo ``folds`` is not ``held_out``."""
    return F.crc32(key.cast("string").cast("binary")) % folds != held_out
