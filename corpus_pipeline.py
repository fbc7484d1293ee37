"""Preparation of a text corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, folder)`` and returns documents for the next one; the
folder holds the tables that a stage consults beside the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logtally.config import checkpoint_root
from logtally.llm.leakage import without_leaks
from logtally.llm.mixing import mixed_documents
from logtally.llm.shards import shard_by_size
from logtally.llm.simhash import keep_one_per_group
from logtally.llm.tables import read_table
from logtally.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources repeated up to twice."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return shard_by_size(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    base = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
