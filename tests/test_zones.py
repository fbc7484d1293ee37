"""Windows in named time zones against Python's own zone rules."""

import datetime as dt
import json
import random
from dataclasses import replace
from zoneinfo import ZoneInfo

import pytest
from logtally.functions.timecols import local_date, window_bounds

DAY = 86400


def midnight(date, zone):
    return int(dt.datetime.combine(date, dt.time(), ZoneInfo(zone)).timestamp())


# The clocks change on 8 March and 1 November in New York, at midnight in Havana and Beirut, by half an hour on Lord Howe.
@pytest.mark.parametrize("zone", ["America/New_York", "America/Havana", "Asia/Beirut", "Australia/Lord_Howe", "Asia/Kolkata"])
def test_days_start_at_local_midnight(spark, zone):
    times = range(midnight(dt.date(2026, 1, 1), "UTC"), midnight(dt.date(2027, 1, 1), "UTC"), 1800)
    start, end = window_bounds("id", DAY, zone)
    frame = spark.createDataFrame([(t,) for t in times], "id long")
    for r in frame.select("id", start.alias("start"), end.alias("end"), local_date("id", zone).alias("day")).collect():
        day = dt.datetime.fromtimestamp(r.id, ZoneInfo(zone)).date()
        # Where midnight itself is skipped, the day starts with the first moment that exists.
        assert (r.day, r.start, r.end) == (str(day), midnight(day, zone), midnight(day + dt.timedelta(1), zone)), r.id


def test_short_windows_keep_their_length(spark):
    change = 1_793_512_800  # 1 November 2026, 02:00 in New York becomes 01:00
    assert dt.datetime.fromtimestamp(change, ZoneInfo("America/New_York")).hour == 1
    frame = spark.range(change - 7200, change + 7200, 600)
    for zone, shift in (("America/New_York", 0), ("Asia/Kolkata", 1800)):
        start, end = window_bounds("id", 3600, zone)
        rows = frame.select("id", start.alias("start"), end.alias("end")).collect()
        assert all(r.start == (r.id + shift) // 3600 * 3600 - shift and r.end - r.start == 3600 for r in rows)
    with pytest.raises(ValueError, match="whole hours"):
        window_bounds("id", 5400, "America/New_York")
