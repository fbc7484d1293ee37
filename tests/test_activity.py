"""Activity, lateness and rule-check reports against plain Python over small invented logs."""

import datetime as dt
import json
import random
from collections import defaultdict
from zoneinfo import ZoneInfo
from logtally.plans.activity import concurrent_players, daily_activity, retention
from logtally.plans.rules import executor_problems

from .conftest import records_df

DAY = 86400
START = 1_772_380_800 + 16 * 3600  # a local midnight at +08:00


def logs(seed, n=300, span=4 * DAY):
    rng = random.Random(seed)
    return [(rng.choice("lllpb"), rng.choice([1, 2]), rng.choice([*range(12), None]), rng.choice(["ok", "ok", "fail"]), START + rng.randrange(span)) for _ in range(n)]


def frame(spark, rows):
    names = {"l": "login_log", "p": "pay_log", "b": "ban_log"}
    return records_df(spark, [
        (f"applog.{app}.{names[k]}", json.dumps({"headers": {"app_id": app}, "logs": {"role_id": role, "result": result, "mtime": t}}))
        for k, app, role, result, t in rows
    ])


def local_day(t):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t + 8 * 3600)).date()


def good(rows):
    return {(app, role, t) for k, app, role, result, t in rows if k == "l" and result == "ok" and role is not None}


def test_retention(spark):
    rows = logs(1)
    days = defaultdict(set)
    for app, role, t in good(rows):
        days[app, role].add(local_day(t))
    cells = defaultdict(int)
    for (app, _), seen in days.items():
        for d in seen:
            cells[app, str(min(seen)), (d - min(seen)).days] += 1
    expected = {(*k, cells[k[0], k[1], 0], n, n / cells[k[0], k[1], 0]) for k, n in cells.items()}
    assert set(map(tuple, retention(frame(spark, rows + rows[:50])).collect())) == expected


def test_concurrent_players(spark):
    rows = logs(2) + [("l", 1, 50, "ok", START + DAY - 10), ("l", 1, 51, "ok", START + 3 * DAY - 1800)]
    online = defaultdict(set)
    for app, role, t in good(rows):
        for s in range(t, t + 1800):
            online[app, s].add(role)
    best = {}
    for (app, s), roles in sorted(online.items()):
        key = app, str(local_day(s))
        if len(roles) > best.get(key, (0, 0))[0]:
            best[key] = len(roles), s
    assert {(r.app_id, r.mdate): (r.peak, r.peak_mtime) for r in concurrent_players(frame(spark, rows)).collect()} == best


def test_daily_activity_follows_daylight_saving(spark):
    rows = logs(3, span=8 * DAY)  # clocks change in New York within these days
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {tuple(r) for r in daily_activity(frame(spark, rows), ["Asia/Shanghai", "America/New_York"]).collect()}
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    expected = set()
    for zone in ("Asia/Shanghai", "America/New_York"):
        groups = defaultdict(lambda: defaultdict(set))
        for k, app, role, result, t in rows:
            day = groups[app, dt.datetime.fromtimestamp(t, ZoneInfo(zone)).date()]
            day[k] |= {role} - {None} if k != "l" or result == "ok" else set()
        for (app, day), kinds in groups.items():
            first, after = (int(dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone)).timestamp()) for d in (day, day + dt.timedelta(1)))
            expected.add((zone, app, str(day), first, after - first, *(len(kinds[k]) for k in "lpb")))
    assert got == expected
    assert {r[4] for r in got} == {86400, 82800}


def test_executors_that_cannot_run(spark):
    def executor(number, kind="count", cycle=("minute", 5)):
        return {"id": number, "type": kind, "cycle_type": cycle, "store": {"target_table_name": f"t{number}"}}

    good_and_bad = [
        executor(1), executor(2, "sum"), executor(3, None), executor(4, cycle=["minute", "5"]), executor(5, cycle=["week", 1]),
        executor(6, cycle=["day", 0]), executor(7, cycle=["hour", 1, 1]), executor(8, cycle=None), executor(9, "Count", ["x"]), {"id": 10},
    ]
    rules = [(1, {"enabled": True, "executors": good_and_bad}), (2, {"enabled": "true", "executors": [executor(1)]}), (3, {"executors": [executor(1, "sum")]})]
    rows = executor_problems(spark.createDataFrame([(i, json.dumps(r, indent=2)) for i, r in rules], "rule_id bigint, rule_json string")).collect()
    kinds = {2: "unsupported_type", 3: "unsupported_type", **dict.fromkeys(range(4, 9), "bad_cycle"), 9: "unsupported_type", 10: "unsupported_type"}
    assert {(r.rule_id, r.executor_id): r.reason for r in rows} == {**{(1, i): k for i, k in kinds.items()}, (2, 1): "disabled", (3, 1): "disabled"}
    assert {r.executor_id: r.target_table for r in rows if r.rule_id == 1}[4] == "t4"
