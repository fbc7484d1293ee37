"""Counting rules as streaming jobs: one query and checkpoint per executor, one keyed table per target.

All queries read one shared source definition.  A target keeps one row per
group (the newest window) or, for groupless executors, one row per window, and
several executors may write to it.  A checkpoint belongs to an executor with its
settings.  When the rule set changes, executors that stay the same resume from their
checkpoints, changed and new ones start with empty state, those that are gone stop, and
the targets keep their rows.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import checkpoint_root, session_setting
from ..functions.timecols import DEFAULT_ZONE, INT_MIN, local_date
from ..operators.upsert import keep_latest
from ..plans.rules import executor_table, rule_records
from ..sources.logbus import read_record_stream, read_table, table_path
from .alarms import file_glob, source_tag, window_start_offset
from .keyed_table import KeyedTable

TARGET_COLUMNS = ["target", "group_values", "result_name", "result", "mdate", "mtime"]
STORED_SCHEMA = (
    "target string, group_values array<string>, result_name string, result bigint, mdate string, mtime int, executor_id int"
)
AT_ONCE = 8


def window_key() -> Column:
    """Part of a target's key: without groups every window has a row of its own."""
    return F.when(F.size("group_values") == 0, F.col("mtime")).otherwise(0)


def _canonical(value):
    """A JSON value with whole numbers written in one way."""
    if isinstance(value, dict):
        return {name: _canonical(v) for name, v in value.items()}
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def executor_tag(cfg: dict) -> str:
    """Name of an executor's checkpoint: its id and a digest of its settings, whatever their layout."""
    settings = json.dumps(_canonical(json.loads(cfg["settings"])), sort_keys=True)
    return f"{cfg['executor_id']}-{hashlib.sha1(settings.encode()).hexdigest()[:12]}"


def executor_configs(rules: DataFrame) -> dict[str, dict]:
    """Accepted executors by tag; each becomes a query, so there are as many as one driver can run."""
    rows = executor_table(rules).filter(F.col("reason").isNull()).collect()
    return {executor_tag(cfg): cfg for cfg in (r.asDict(recursive=True) for r in rows)}


def executor_counts(stream: DataFrame, cfg: dict, zone: str = DEFAULT_ZONE, delay_seconds: int = 0) -> DataFrame:
    """Streaming counts of one executor: ``group_values, w, result``."""
    topics = [f"applog.{a}.{cfg['log_name']}" for a in cfg["app_ids"] or [] if a is not None]
    groups = [F.try_element_at("logs", F.lit(g)) for g in cfg["group_field"]]
    rows = rule_records(stream, topics, [n for n in [*cfg["group_field"], cfg["calculate_field"]] if n is not None]).select(
        F.array(*groups).cast("array<string>").alias("group_values"),
        F.try_element_at("logs", F.lit(cfg["calculate_field"]).cast("string")).alias("counted"),
        F.timestamp_seconds("mtime").alias("etime"),
    )
    size = int(cfg["size"])
    win = F.window("etime", f"{size} seconds", startTime=f"{window_start_offset(size, zone)} seconds")
    agg = rows.withWatermark("etime", f"{delay_seconds} seconds").groupBy("group_values", win.alias("win")).agg(
        F.count("counted").alias("result")
    )
    start = F.greatest(F.unix_seconds("win.start"), F.lit(INT_MIN)).cast("int")
    return agg.select("group_values", start.alias("w"), "result")


def target_name(cfg: dict) -> str:
    return f"{cfg['target_db']}.{cfg['target_table']}"


def merge_target(old: DataFrame, new: DataFrame) -> DataFrame:
    """Newest window per group, one row per window without groups; the greater executor id wins a tie."""
    rows = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    rows = rows.withColumn("_window", window_key())
    return keep_latest(rows, ["target", "group_values", "_window"], ["mtime", "executor_id", "_new"]).drop("_new", "_window")


class TargetSink:
    """Writes one executor's micro-batches; executors that share a target take turns."""

    def __init__(self, table: KeyedTable, lock: Lock, cfg: dict, zone: str):
        self.table, self.lock, self.cfg, self.zone = table, lock, cfg, zone

    def rows(self, batch: DataFrame) -> DataFrame:
        return batch.filter(~F.exists("group_values", lambda v: v.isNull())).select(
            F.lit(target_name(self.cfg)).alias("target"),
            "group_values",
            F.lit(self.cfg["result_name"]).cast("string").alias("result_name"),
            F.col("result").cast("bigint"),
            local_date("w", self.zone).alias("mdate"),
            F.col("w").alias("mtime"),
            F.lit(self.cfg["executor_id"]).cast("int").alias("executor_id"),
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.lock:
            self.table.upsert(self.rows(batch))


@dataclass(frozen=True)
class RuleChange:
    """Tags of executors by what a new rule set means for their queries."""

    resume: frozenset[str]
    start: frozenset[str]
    stop: frozenset[str]


def rule_change(current: DataFrame, following: DataFrame) -> RuleChange:
    """Compare the executors that can run in two rule sets; equal JSON values are the same settings."""
    old, new = executor_configs(current).keys(), executor_configs(following).keys()
    return RuleChange(frozenset(old & new), frozenset(new - old), frozenset(old - new))


class RuleStreams:
    """The queries and targets of a rule set over one source, with all state under ``folder``.

    Each query keeps its counts in ``partitions`` parts, a number that its checkpoint fixes.
    """

    def __init__(self, spark: SparkSession, stream: DataFrame, folder: str, zone: str = DEFAULT_ZONE, partitions: int = 16):
        self.spark, self.stream, self.folder, self.zone, self.partitions = spark, stream, folder, zone, partitions
        self.running: dict[str, StreamingQuery] = {}
        self.targets: dict[str, tuple[KeyedTable, Lock]] = {}

    def _target(self, cfg: dict) -> tuple[KeyedTable, Lock]:
        name = target_name(cfg)
        if name not in self.targets:
            table = KeyedTable(self.spark, f"{self.folder}/{name}/table", STORED_SCHEMA, merge_target, ["group_values", window_key()])
            self.targets[name] = table, Lock()
        return self.targets[name]

    def _writer(self, tag: str, cfg: dict, since: int | None):
        stream = self.stream if since is None else self.stream.filter(F.col("ingest_ts") >= F.timestamp_seconds(F.lit(since)))
        return (
            executor_counts(stream, cfg, self.zone).writeStream.outputMode("update")
            .foreachBatch(TargetSink(*self._target(cfg), cfg, self.zone))
            .option("checkpointLocation", f"{self.folder}/{target_name(cfg)}/checkpoint-{tag}")
        )

    def _started(self, writer) -> StreamingQuery:
        with session_setting(self.spark, "spark.sql.shuffle.partitions", str(self.partitions)):
            return writer.start()

    def _writers(self, rules: DataFrame, replaced: DataFrame | None, since: int | None) -> dict:
        """A stream writer per accepted executor; those that ``replaced`` lacks read only what arrives from epoch second ``since`` on."""
        resumed = rule_change(replaced, rules).resume if replaced is not None else frozenset()
        return {tag: self._writer(tag, cfg, None if tag in resumed else since) for tag, cfg in executor_configs(rules).items()}

    def switch(self, rules: DataFrame, replaced: DataFrame | None = None, since: int | None = None, trigger_seconds: int = 10) -> None:
        """Run this rule set from now on: unchanged queries go on, the others stop, new ones start."""
        writers = self._writers(rules, replaced, since)
        for tag in self.running.keys() - writers.keys():
            self.running.pop(tag).stop()
        for tag in writers.keys() - self.running.keys():
            self.running[tag] = self._started(writers[tag].trigger(processingTime=f"{trigger_seconds} seconds"))

    def drain(self, rules: DataFrame, replaced: DataFrame | None = None, since: int | None = None) -> None:
        """Bring the rule set's targets up to date with what the source holds now, a few executors at a time."""
        writers = [*self._writers(rules, replaced, since).values()]
        for first in range(0, len(writers), AT_ONCE):
            for query in [self._started(w.trigger(availableNow=True)) for w in writers[first : first + AT_ONCE]]:
                query.awaitTermination()

    def rows(self) -> DataFrame:
        """All rows of every target written by this object."""
        out = self.spark.createDataFrame([], STORED_SCHEMA)
        for table, _ in self.targets.values():
            out = out.unionByName(table.read())
        return out.select(*TARGET_COLUMNS)


def drain_rule_streams(spark: SparkSession, rules: DataFrame, stream: DataFrame, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The targets of one rule set after it has read what the stream holds now."""
    streams = RuleStreams(spark, stream, folder, zone)
    streams.drain(rules)
    return streams.rows()


def rule_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every enabled count executor as its own streaming query over the record table, drained."""
    folder = f"{checkpoint_root(spark)}/rules/{source_tag(base)}"
    stream = read_record_stream(spark, file_glob(table_path(base, "log_messages")))
    return drain_rule_streams(spark, read_table(spark, base, "alarm_rules"), stream, folder)
