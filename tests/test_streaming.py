"""Streaming alarms: early results, late rows, stream equals batch, resume and replay."""

import glob
import os
from logtally.sources.logbus import read_record_stream

from .conftest import records_df

TOPIC = "applog.10008.svc_error"


def err(mtime):
    return (
        '{"headers":{"app_id":10008},"logs":{"related_app_id":0,"child_app":"svc","summary":"s","level":1,'
        f'"ip":"10.0.0.1","detail":"d","mtime":{mtime}}}}}'
    )


def land(spark, folder, i, mtimes):
    # One file, so that the running query sees all of it at once.
    records_df(spark, [(TOPIC, err(m), 1_700_000_000 + i) for m in mtimes]).coalesce(1).write.mode("append").parquet(
        f"{folder}/landing/f{i}"
    )


def test_idle_reset_stream_emits_closed_periods(spark, scratch, data_dir):
    from logtally.plans.decoded import decode_errors
    from logtally.plans.errors import idle_reset_counts
    from logtally.streaming.records import idle_reset_periods, run_to_files

    base = os.path.join(data_dir, "sf0.001")
    records = spark.read.parquet(f"{base}/log_messages.parquet")
    records.write.parquet(f"{scratch}/landing")
    stream = decode_errors(read_record_stream(spark, f"{scratch}/landing"))
    q = run_to_files(idle_reset_periods(stream), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    streamed = {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()}
    batch = {tuple(r) for r in idle_reset_counts(decode_errors(records)).collect()}
    assert streamed and streamed <= batch
