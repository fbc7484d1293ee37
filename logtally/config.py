"""Named jobs and their settings.

A job is started by name; its settings (zone, window, watermark and trigger
delays, parse-error policy, checkpoint location) live here instead of in a
script, and callers may override any of them with ``dataclasses.replace``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from .functions.decode import Field, fields


@dataclass(frozen=True)
class AlarmJob:
    name: str
    log_name: str
    declared: tuple[Field, ...]
    group_keys: tuple[str, ...]
    counted_field: str
    window_seconds: int
    sink_key: tuple[str, ...]
    zone: str = "+08:00"
    watermark_delay_seconds: int = 0
    trigger_seconds: int = 10
    ignore_parse_errors: bool = True
    fail_on_missing_field: bool = False
    database: str = "alarm"

    def checkpoint_location(self, root: str) -> str:
        """Stable per-job checkpoint folder under a shared root."""
        return f"{root.rstrip('/')}/{self.database}/{self.name}"


BAN_ALARM = AlarmJob(
    name="ban_alarm",
    log_name="ban_log",
    declared=fields("logs.ban_key", "logs.mtime:int"),
    group_keys=(),
    counted_field="ban_key",
    window_seconds=1800,
    sink_key=("mtime",),
    trigger_seconds=1800,
)

APP_ERROR_ALARM = AlarmJob(
    name="app_error_alarm",
    log_name="svc_error",
    declared=fields(
        "logs.related_app_id:int",
        "logs.child_app",
        "logs.summary",
        "logs.level:int",
        "logs.ip",
        "logs.detail",
        "logs.mtime:int",
    ),
    group_keys=("related_app_id", "child_app", "summary", "level", "ip"),
    counted_field="detail",
    window_seconds=60,
    sink_key=("related_app_id", "child_app", "summary", "level", "ip"),
    trigger_seconds=10,
)

JOBS = {j.name: j for j in (BAN_ALARM, APP_ERROR_ALARM)}


def job(name: str) -> AlarmJob:
    try:
        return JOBS[name]
    except KeyError:
        raise KeyError(f"unknown job {name!r}; known: {sorted(JOBS)}") from None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    return root.rstrip("/")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the statements inside the block only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
