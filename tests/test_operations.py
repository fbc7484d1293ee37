"""Reports for operators against plain Python over small invented logs."""

import datetime as dt
import json
import random
from collections import defaultdict

from logtally.plans.models import tuned_thresholds

DAY = 86400
START = 1_772_380_800  # 2 March 2026, midnight at +08:00
VERDICT = "related_app_id int, child_app string, summary string, level int, ip string, mtime int"


def test_alarm_thresholds(spark):
    rng = random.Random(3)
    minutes, feedback, judged = [], [], defaultdict(list)
    for i in range(300):
        app, n = rng.choice("abcd"), rng.choice([None, 0, 1, 2, 3, 5, 8])
        incident = 0 if app == "d" else int(rng.random() < (n or 0) / 8) if app != "c" else int(n is None)
        key = (0, app, f"s{i}", 1, "ip", 60 * i)
        minutes += [] if n is None else [(*key, str(n))]
        # An earlier verdict, and one of the same time with a smaller id, are both overruled.
        feedback += [(*key, 3 * i + 1, 7, 1 - incident), (*key, 3 * i + 2, 7, incident), (*key, 3 * i + 3, 5, 1 - incident)]
        judged[app].append((n or 0, incident))
    expected = []
    for app, verdicts in sorted(judged.items()):
        total, best = sum(i for _, i in verdicts), (0, None, 0, 0)
        for threshold in range(1, 12):
            caught = sum(i for n, i in verdicts if n >= threshold)
            wrong = sum(1 - i for n, i in verdicts if n >= threshold)
            if caught:
                best = max(best, (2 * caught / (caught + wrong + total), threshold, caught, wrong), key=lambda b: (b[0], b[1] or 0))
        expected.append((app, total, len(verdicts) - total, *best[1:]))
    found = tuned_thresholds(
        spark.createDataFrame(minutes, f"{VERDICT}, cnt string"),
        spark.createDataFrame(feedback, f"{VERDICT}, feedback_id long, labeled_at long, is_incident int"),
    )
    assert sorted(map(tuple, found.collect())) == expected
    assert [row[3] is None for row in expected] == [False, False, True, True]
