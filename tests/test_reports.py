"""Reports against results worked out by hand or in plain Python."""

import json
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from logtally.plans import decoded, errors, players, risk
from logtally.streaming.jdbc_table import merge_statement

from .conftest import records_df


def log(topic, **logs):
    return topic, json.dumps({"headers": {"app_id": int(topic.split(".")[1]), "log_name": "x", "client_ip": "", "mtime": 1}, "logs": logs})


def test_payment_average_is_not_rounded(spark):
    rows = [log("applog.1.pay_log", order_no=str(i), server_id=1, amount=a, currency="eur") for i, a in enumerate([1.0] * 6 + [2.0])]
    row = players.server_payment_stats(records_df(spark, rows), min_payments=7).first()
    assert (row.payments, row.avg_amount) == (7, 8 / 7)


def test_fields_are_looked_up_in_real_objects_only(spark):
    values = ['{"headers":{"app_id":1},"logs":{"mtime":1,"ban_key":null}}', '{"headers":{},"logs":"{\\"mtime\\":1}"}', "junk", None]
    rows = [("applog.1.ban_log", v) for v in values] + [("applog.2.ban_log", "junk")]
    frame = records_df(spark, rows)
    counts = {(r.topic, r.field): (r.examined, r.missing) for r in decoded.missing_field_counts(frame).collect()}
    assert counts == {
        **{("applog.1.ban_log", f): (1, m) for f, m in [("headers.app_id", 0), ("headers.log_name", 1), ("logs.ban_key", 0), ("logs.mtime", 0)]},
        **{("applog.2.ban_log", f): (0, 0) for f in ("headers.app_id", "headers.log_name", "logs.ban_key", "logs.mtime")},
    }
    kinds = {r.field: (r.records, r.nulls, r.numbers) for r in decoded.field_inventory(frame).collect()}
    assert kinds == {"mtime": (1, 0, 1), "ban_key": (1, 1, 0)}


def test_frequent_summaries(spark):
    summaries = ["often"] * 300 + ["some"] * 40 + [f"rare {i}" for i in range(660)]
    rows = [log("applog.7.svc_error", summary=s, child_app="c", detail="d", mtime=1772400000 + i) for i, s in enumerate(summaries)]
    found = errors.heavy_summaries(decoded.decode_errors(records_df(spark, rows))).collect()
    assert {r.summary: (r.est_records, r.n_day) for r in found} == {"often": (300, 1000), "some": (40, 1000)}


def test_rings_of_shared_devices(spark):
    links = [(i, f"d{i}") for i in range(40)] + [(i + 1, f"d{i}") for i in range(39)] + [(90, "x"), (91, "y"), (92, "y"), (93, "")]
    rows = [log("applog.1.login_log", role_id=r, device_id=d, mtime=5) for r, d in links]
    rings = defaultdict(set)
    for r in players.device_rings(records_df(spark, rows)).collect():
        rings[r.ring_id, r.ring_size].add(r.role_id)
    assert rings == {(0, 40): set(range(40)), (91, 2): {91, 92}}


def test_banned_roles_with_a_login(spark, data_dir):
    """Recomputed in plain Python, without the library's decoding."""
    records = spark.read.parquet(f"{data_dir}/sf0.001/log_messages.parquet")
    bans, good = Counter(), set()
    for r in records.filter("topic LIKE '%ban_log' OR topic LIKE '%login_log'").collect():
        try:
            logs = json.loads(r.value)["logs"]
            role = int(logs["role_id"])
        except (TypeError, ValueError, KeyError):
            continue
        if r.topic.endswith("ban_log"):
            bans[role] += 1
        elif r.topic.endswith("login_log") and logs.get("result") == "ok":
            good.add(role)
    got = {r.role_id: r.bans for r in players.banned_roles_with_login(records).collect()}
    assert got == {role: n for role, n in bans.items() if role in good}


def test_relational_merge_statement():
    assert merge_statement("t", "s", ["k", "mtime", "n"], ["k"], "mtime") == (
        "INSERT INTO `t` (`k`, `mtime`, `n`) SELECT `k`, `mtime`, `n` FROM `s` ON DUPLICATE KEY UPDATE "
        "`n` = IF(VALUES(`mtime`) >= `t`.`mtime`, VALUES(`n`), `t`.`n`), "
        "`mtime` = IF(VALUES(`mtime`) >= `t`.`mtime`, VALUES(`mtime`), `t`.`mtime`)"
    )
    assert merge_statement("t", "s", ["k", "n"], ["k"]).endswith("ON DUPLICATE KEY UPDATE `n` = VALUES(`n`)")


def test_quarantine_table(spark, scratch):
    rows = [("applog.1.ban_log", v) for v in ("", "{", "[1]", '{"logs":{"mtime":"x"}}', '{"logs":{}}', '{"logs":{"mtime":5}}', '{"logs":{"mtime":5}} x')]
    records_df(spark, rows).write.parquet(f"{scratch}/log_messages.parquet")
    reasons = {r.kafka_offset: r.reason for r in decoded.log_quarantine(spark, scratch).collect()}
    assert reasons == {0: "empty", 1: "not_json", 2: "not_object", 3: "bad_type", 4: "no_mtime", 6: "not_json"}


def test_text_after_the_object_makes_a_record_useless(spark):
    tails = ["", " \n", "] junk", "} junk", ", {}", "]", '}, "v": 1', ' {"logs":{}}', "x"]
    rows = [("applog.1.ban_log", '{"logs":{"mtime":5,"ban_key":"[{}]"}}' + tail) for tail in tails]
    assert {r.kafka_offset for r in decoded.decoded(records_df(spark, rows), "ban_log", "logs.mtime:int").collect()} == {0, 1}


def test_daily_totals_keep_other_days(spark, scratch):
    def day(start, n):
        return errors.daily_totals(decoded.decode_errors(records_df(spark, [log("applog.1.svc_error", child_app="c", level=1, detail="d", mtime=start + i) for i in range(n)])))

    for start, n in ((1772400000, 3), (1772500000, 2), (1772500000, 5)):
        table = errors.write_daily_summary(spark, day(start, n), "daily_totals_test", f"{scratch}/daily")
    assert {r.mdate: r.records for r in table.collect()} == {"2026-03-02": 3, "2026-03-03": 5}


def test_ban_risk_uses_the_past_only(spark):
    """Made-up roles: those with failed logins are banned a day later, on both days before the cut."""
    cut, day, rows = 100 * 86_400, 86_400, []
    for role in range(120):
        bad = role % 3 == 0
        for at in (cut - 4 * day, cut - day) if role < 60 else (cut - day,):
            rows += [log("applog.1.login_log", role_id=role, mtime=at + i, result="fail" if bad else "ok") for i in range(4)]
        if bad and role < 60:
            rows.append(log("applog.1.ban_log", role_id=role, mtime=cut - day - 60))
    later = [log("applog.1.ban_log", role_id=r, mtime=cut + 5) for r in range(200)]
    scores = {r.role_id: r.score for r in risk.ban_risks(records_df(spark, rows), cut).collect()}
    assert scores == {r.role_id: r.score for r in risk.ban_risks(records_df(spark, rows + later), cut).collect()}
    assert scores.keys() == set(range(120))
    new = {bad: [scores[r] for r in range(60, 120) if (r % 3 == 0) == bad] for bad in (True, False)}
    assert min(new[True]) > max(new[False]) and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in risk.ban_risks(records_df(spark, rows[:4]), cut).collect()} == {0.0}
