"""Live jobs against the same result worked out over the whole table or by hand."""

import json
import time
from collections import Counter

from pyspark.sql import Row
from logtally.plans import players
from logtally.plans.errors import error_minute_to_hour
from logtally.sources.logbus import read_record_stream
from logtally.streaming import errors, roles

from .conftest import records_df


def log(name, **logs):
    return f"applog.1.{name}", json.dumps({"headers": {"app_id": 1}, "logs": logs})


def test_logins_joined_to_bans(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/odd/log_messages.parquet")
    expected = Counter(map(tuple, players.bans_after_logins(records).collect()))
    assert Counter(map(tuple, roles.login_then_ban(spark, f"{data_dir}/odd").collect())) == expected
    assert expected


def test_bans_after_failed_logins(spark, scratch):
    def login(role, mtime, result):
        return log("login_log", role_id=role, mtime=mtime, result=result, server_id=1, device_id="d")

    def ban(role, mtime):
        return log("ban_log", role_id=role, mtime=mtime, ban_key="k")

    first = [login(r, t, "fail") for r in (1, 2, 3) for t in (10, 20)] + [login(3, 30, "ok")]
    later = [login(r, 40, "fail") for r in (1, 2, 3)] + [ban(1, 50), ban(2, 3641), ban(3, 50), ban(4, 50)]
    for part in (first, later):
        records_df(spark, part).write.mode("append").parquet(f"{scratch}/log_messages.parquet")
        stream = roles.bans_after_failures(read_record_stream(spark, f"{scratch}/log_messages.parquet"))
        with roles.draining(spark):
            query = roles.run_to_files(stream, f"{scratch}/out", f"{scratch}/state")
        query.awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(1, 50, "k", 40)]
    assert [tuple(r) for r in players.login_fail_then_ban(spark, scratch).collect()] == [(1, 50, "k", 40)]


def test_only_roles_with_failures_keep_state():
    class Run:
        value, calls = None, 0

        def get(self):
            return self.value

        def update(self, value):
            self.value, self.calls = value, self.calls + 1

        def clear(self):
            self.value, self.calls = None, self.calls + 1

    def login(mtime, result, offset=None):
        return Row(mtime=mtime, is_ban=False, ingest_ts=None, topic="t", kafka_partition=0, kafka_offset=offset, result=result, ban_key=None)

    follower = roles.FailStreak(3, 3600)
    follower.run = Run()
    steps = [
        ([login(1, "ok")], None, 0),
        ([login(3, "fail"), login(2, "ok")], (1, 3), 1),
        # A missing offset comes last.
        ([login(4, "fail"), login(4, "ok", 7)], (1, 4), 2),
        ([login(5, "ok")], None, 3),
    ]
    for rows, value, calls in steps:
        assert list(follower.handleInputRows((1,), iter(rows), None)) == []
        assert (follower.run.value, follower.run.calls) == (value, calls)


def test_an_idle_key_counts_from_zero(spark, scratch):
    seen = []
    # The second wait is longer than a key may be idle.
    for wait, keys in ((0, "aab"), (0, "a"), (25, "a")):
        time.sleep(wait)
        spark.createDataFrame([(k,) for k in keys], "k string").write.mode("append").parquet(f"{scratch}/in")
        counts = roles.counts_until_idle(spark.readStream.schema("k string").parquet(f"{scratch}/in"), "k", idle_seconds=20)
        with roles.draining(spark):
            writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/state")
            query = writer.foreachBatch(lambda batch, _: seen.append(dict(map(tuple, batch.collect())))).trigger(availableNow=True).start()
        query.awaitTermination()
    assert seen == [{"a": 2, "b": 1}, {"a": 3}, {"a": 1}]


def test_hours_close_once(spark, data_dir):
    hours = [tuple(r) for r in errors.error_hours_stream(spark, f"{data_dir}/sf0.001").collect()]
    whole = {tuple(r) for r in error_minute_to_hour(spark, f"{data_dir}/sf0.001").collect()}
    assert len(set(hours)) == len(hours) and set(hours) <= whole
    # Only what lies in the newest hour of all is still open.
    newest = max(r[1] for r in whole)
    assert whole - set(hours) == {r for r in whole if r[1] == newest}


def test_a_new_owner_shows_in_the_next_batch(spark, scratch):
    owners = iter(["red", "blue"])

    def registry():
        return spark.createDataFrame([(1, "shop", next(owners))], "app_id int, app_name string, owner_team string")

    job = errors.OwnerTotals(spark, f"{scratch}/table", registry)
    for expected in ((1, "shop", "red", 1, 60), (1, "shop", "blue", 2, 60)):
        records_df(spark, [log("svc_error", mtime=60)]).write.mode("append").parquet(f"{scratch}/in")
        job.start(read_record_stream(spark, f"{scratch}/in"), f"{scratch}/state", available_now=True).awaitTermination()
        assert [tuple(r) for r in job.table.read().collect()] == [expected]
