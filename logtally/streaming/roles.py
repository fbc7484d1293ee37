"""What players do around a ban, found on the live stream.

* Logins before a ban: two streams joined per role within a time bound.  Watermarks on
  both sides let Spark drop logins that no later ban can match.
* Failed logins before a ban: a small state per role follows the run of failed logins.
* Logins counted until a role is idle: the count is forgotten after a time without logins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..config import checkpoint_root, session_setting
from ..plans.players import LOGIN_DEVICE, ORDER, bans, logins
from ..sources.logbus import read_record_stream, table_path
from .alarms import file_glob, source_tag
from .records import run_to_files

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
DAY = 86_400


def logins_before_bans(stream: DataFrame, span: int = 1800, delay_seconds: int = 7200) -> DataFrame:
    """Every login and ban of a role with login <= ban <= login + ``span`` seconds, as soon as both have arrived.

    Records may arrive up to ``delay_seconds`` after newer ones of their kind.  A role's
    logins are spread over time slots, so a very active role is not kept in one place.
    """
    known = F.col("role_id").isNotNull() & F.col("mtime").isNotNull()
    slot = F.floor(F.col("mtime") / span)
    left = logins(stream).filter(known).select(
        "role_id", slot.alias("slot"), F.col("mtime").alias("login_mtime"), F.col("result").alias("login_result"),
        F.timestamp_seconds("mtime").alias("login_time"),
    ).withWatermark("login_time", f"{delay_seconds} seconds")
    right = bans(stream).filter(known).select(
        F.col("role_id").alias("banned"), F.explode(F.array(slot, slot - 1)).alias("ban_slot"), F.col("mtime").alias("ban_mtime"),
        "ban_key", F.timestamp_seconds("mtime").alias("ban_time"),
    ).withWatermark("ban_time", f"{delay_seconds} seconds")
    near = F.expr(f"role_id = banned AND slot = ban_slot AND ban_time BETWEEN login_time AND login_time + INTERVAL {span} SECONDS")
    return left.join(right, near).select("role_id", "login_mtime", "login_result", "ban_mtime", "ban_key")


@contextmanager
def draining(spark: SparkSession) -> Iterator[None]:
    """Settings for starting a query with keyed state that ends once its input is read.

    State that expires by the clock would ask for one more empty batch for ever.
    """
    with session_setting(spark, STATE_STORE, ROCKSDB), session_setting(spark, IDLE_BATCHES, "false"):
        yield


def _drained(spark: SparkSession, base: str, name: str, found) -> DataFrame:
    """Rows that ``found`` makes of the record table's stream, written once under a stable checkpoint."""
    folder = f"{checkpoint_root(spark)}/{name}/{source_tag(base)}"
    stream = found(read_record_stream(spark, file_glob(table_path(base, "log_messages"))))
    with draining(spark):
        query = run_to_files(stream, f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{folder}/out")


def login_then_ban(spark: SparkSession, base: str) -> DataFrame:
    """Logins in the half hour before each ban of the same role."""
    return _drained(spark, base, "login_then_ban", logins_before_bans)


def _event_order(event: Row) -> tuple:
    """Sort key: logins before bans of the same second, then order of arrival with missing values last."""
    return event.mtime, event.is_ban, *((1,) if event[c] is None else (0, event[c]) for c in ORDER[1:])


class FailStreak(StatefulProcessor):
    """Follows one role: how many logins in a row have failed, and when the last login was."""

    def __init__(self, streak: int, within: int):
        self.streak, self.within = streak, within

    def init(self, handle: StatefulProcessorHandle) -> None:
        # A run of failures matters for `within` seconds; a day leaves room for late delivery.
        self.run = handle.getValueState("run", "failed int, last int", (self.within + DAY) * 1000)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self.run.get()
        failed, last = known or (0, None)
        for event in sorted(rows, key=_event_order):
            if not event.is_ban:
                failed, last = failed + 1 if event.result == "fail" else 0, event.mtime
            elif failed >= self.streak and last >= event.mtime - self.within:
                yield Row(role_id=key[0], ban_mtime=event.mtime, ban_key=event.ban_key, last_fail_mtime=last)
        # No run of failures is the same as no state, which most roles then never need.
        if failed:
            self.run.update((min(failed, self.streak), last))
        elif known:
            self.run.clear()

    def close(self) -> None:
        pass


def bans_after_failures(stream: DataFrame, streak: int = 3, within: int = 3600) -> DataFrame:
    """Bans of roles whose last ``streak`` logins all failed, the latest at most ``within`` seconds before.

    Events of one micro-batch are taken in event order; an event that arrives in a later
    batch than newer ones of its role counts as the newest.
    """
    known = F.col("role_id").isNotNull() & F.col("mtime").isNotNull()
    rows = logins(stream, LOGIN_DEVICE).filter(known).select("role_id", F.lit(False).alias("is_ban"), *ORDER, "result", F.lit(None).cast("string").alias("ban_key"))
    banned = bans(stream, ("logs.role_id:bigint", "logs.ban_key", "logs.mtime:int")).filter(known & F.col("ban_key").isNotNull())
    rows = rows.unionByName(banned.select("role_id", F.lit(True).alias("is_ban"), *ORDER, F.lit(None).cast("string").alias("result"), "ban_key"))
    # Most roles have a few events only, for which rows cost much less than a pandas table each.
    return rows.groupBy("role_id").transformWithState(
        FailStreak(streak, within), "role_id long, ban_mtime int, ban_key string, last_fail_mtime int", "Append", "ProcessingTime"
    )


def login_fail_then_ban_stream(spark: SparkSession, base: str) -> DataFrame:
    """Bans right after three failed logins, as the live job reports them."""
    return _drained(spark, base, "login_fail_then_ban", bans_after_failures)


class IdleCount(StatefulProcessor):
    """Counts the rows of a key until none has come for ``idle_seconds`` of wall-clock time."""

    def __init__(self, idle_seconds: int):
        self.idle_seconds = idle_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long", self.idle_seconds * 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.count.get()
        n = (known[0] if known else 0) + sum(map(len, rows))
        self.count.update((n,))
        yield pd.DataFrame({"key": [key[0]], "records": [n]})

    def close(self) -> None:
        pass


def counts_until_idle(stream: DataFrame, key: str, idle_seconds: int) -> DataFrame:
    """Running ``key, records`` as text and count; a key starts from zero after ``idle_seconds`` without a row.

    Idleness is measured on the clock of the cluster, not in event time.  Needs the RocksDB state store.
    """
    return stream.select(F.col(key).cast("string").alias("key")).groupBy("key").transformWithStateInPandas(
        IdleCount(idle_seconds), "key string, records long", "Update", "ProcessingTime"
    )
