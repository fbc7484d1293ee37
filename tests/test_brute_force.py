"""Queries without reference SQL, checked against brute-force Python over small built rows."""

import datetime as dt
import itertools

from logtally.operators.graph import connected_components
from logtally.operators.prefix import max_before
from logtally.plans.errors import fingerprint_text, idle_reset_counts, threshold_alerts
from logtally.plans.players import bans_after_logins, gap_sessions

from .conftest import records_df


def test_prefix_max_matches_quadratic(spark):
    rows = [("t1", o, m) for o, m in [(1, 5), (2, 3), (2, 9), (5, 1), (7, 8), (7, 2), (40, 4), (41, 100), (90, 0)]]
    rows += [("t2", 3, 50), ("t2", 4, 10)]
    df = spark.createDataFrame(rows, "topic string, o long, m int")
    got = sorted((r.topic, r.o, r.m, r.prev_max) for r in max_before(df, ["topic"], "o", "m", 10).collect())
    expect = []
    for t, o, m in rows:
        prior = [m2 for t2, o2, m2 in rows if t2 == t and o2 < o]
        expect.append((t, o, m, max(prior) if prior else None))
    assert got == sorted(expect)


def test_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (6, "e"), (7, "e"), (8, "z")]
    df = spark.createDataFrame(edges, "role_id long, device_id string")
    got = {r.role_id: r.ring_id for r in connected_components(df, "role_id", "device_id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for r, d in edges:
        a, b = find(("r", r)), find(("d", d))
        if a != b:
            parent[b] = a
    groups = {}
    for r, _ in edges:
        groups.setdefault(find(("r", r)), set()).add(r)
    expect = {r: min(g) for g in groups.values() for r in g}
    assert got == expect


def login(role, mtime, result="ok"):
    return ("applog.1.login_log", f'{{"logs":{{"role_id":{role},"result":"{result}","mtime":{mtime}}}}}')


def ban(role, mtime):
    return ("applog.1.ban_log", f'{{"logs":{{"role_id":{role},"ban_key":"k","mtime":{mtime}}}}}')


def test_interval_join_matches_pairs(spark):
    logs = [login(1, 0), login(1, 1700), login(1, 1800), login(1, 4000), login(2, 100), login(1, 0)]
    bans = [ban(1, 1800), ban(1, 3600), ban(2, 5000), ban(3, 10), ban(1, 5400)]
    recs = records_df(spark, logs + bans)
    got = sorted((r.role_id, r.login_mtime, r.ban_mtime) for r in bans_after_logins(recs).collect())
    import json

    L = [json.loads(v)["logs"] for t, v in logs]
    B = [json.loads(v)["logs"] for t, v in bans]
    expect = sorted(
        (l["role_id"], l["mtime"], b["mtime"])
        for l, b in itertools.product(L, B)
        if l["role_id"] == b["role_id"] and l["mtime"] <= b["mtime"] <= l["mtime"] + 1800
    )
    assert got == expect


def test_gap_sessions(spark):
    rows = [(1, 0, 5), (1, 100, 5), (1, 1899, 6), (1, 3699, None), (1, 3699, 5), (2, 50, 1)]
    df = spark.createDataFrame(rows, "role_id long, mtime int, server_id int")
    got = sorted(tuple(r) for r in gap_sessions(df, "role_id").select("role_id", "session_start", "session_end", "logins", "servers").collect())
    assert got == [(1, 0, 3699, 3, 2), (1, 3699, 5499, 2, 1), (2, 50, 1850, 1, 1)]


def test_idle_reset_and_alerts(spark):
    cols = "related_app_id int, child_app string, summary string, level int, ip string, detail string, mtime int"
    rows = [(0, "a", "s", 1, "x", "d", t) for t in (0, 10, 3610, 7300, 7300)] + [(0, "a", "s", 1, None, None, 5)]
    got = {tuple(r)[4:] for r in idle_reset_counts(spark.createDataFrame(rows, cols), ttl=3600).collect()}
    assert got == {("x", 0, 3610, 3, 3), ("x", 7300, 7300, 2, 2), (None, 5, 5, 1, 0)}
    mcols = "related_app_id int, child_app string, summary string, level int, ip string, cnt string, mdate string, mtime int"
    minutes = [(0, "a", "s", 1, "x", c, "d", w) for c, w in [("25", 0), ("30", 60), ("5", 120), ("20", 180), ("21", 300)]]
    alerts = sorted(tuple(r)[5:] for r in threshold_alerts(spark.createDataFrame(minutes, mcols), 20).collect())
    assert alerts == [(0, 120, 2, 55, 30), (180, 240, 1, 20, 20), (300, 360, 1, 21, 21)]


def test_fingerprint_laws():
    # Made-up summaries differing only in case, spacing, digits and accent composition.
    variants = ["Timeout after 300ms on  Node 7", "timeout after 15ms on node 12 ", "TIMEOUT AFTER 1ms ON NODE 3"]
    assert len({fingerprint_text(v) for v in variants}) == 1
    assert fingerprint_text("café") == fingerprint_text("café")
    assert fingerprint_text("a\t\tb") == "a b"
    assert dt is not None


def test_previous_row_across_buckets(spark):
    from pyspark.sql import functions as F

    from logtally.operators.prefix import with_previous

    rows = [(1, t, f"c{t}") for t in (5, 3000, 3700, 3800, 20000, 20000)] + [(2, 10, "x"), (2, 90000, "y")]
    df = spark.createDataFrame([(k, t, c, i) for i, (k, t, c) in enumerate(rows)], "k int, t int, c string, i int")
    got = sorted(
        (r.k, r.t, r.i, r.prev_c)
        for r in with_previous(df, ["k"], ["t", "i"], F.floor(F.col("t") / 3600), ["c"]).collect()
    )
    expect = []
    for k in (1, 2):
        seq = sorted([(t, i, c) for i, (kk, t, c) in enumerate(rows) if kk == k])
        for j, (t, i, c) in enumerate(seq):
            expect.append((k, t, i, seq[j - 1][2] if j else None))
    assert got == sorted(expect)


def test_fail_streak_bans_across_hours(spark):
    from logtally.plans.players import fail_streak_bans

    # Made-up login results and bans of two roles, spread over several hours.
    logs = [(1, 100, "fail"), (1, 3700, "fail"), (1, 3800, "fail"), (1, 7300, "ok"), (1, 7400, "fail"),
            (1, 7500, "fail"), (1, 11000, "fail"), (2, 50, "fail"), (2, 60, "fail")]
    bans = [(1, 3800), (1, 4000), (1, 7350), (1, 11500), (1, 16000), (2, 70), (2, 10)]
    recs = records_df(spark, [login(r, m, res) for r, m, res in logs] + [ban(r, m) for r, m in bans])
    got = sorted((r.role_id, r.ban_mtime, r.last_fail_mtime) for r in fail_streak_bans(recs).collect())
    expect = []
    for role, t in bans:
        prior = sorted([(m, i, res) for i, (r, m, res) in enumerate(logs) if r == role and m <= t])
        last3 = prior[-3:]
        if len(last3) == 3 and all(x[2] == "fail" for x in last3) and last3[-1][0] >= t - 3600:
            expect.append((role, t, last3[-1][0]))
    assert got == sorted(expect)
