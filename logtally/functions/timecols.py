"""Event-time helpers that do not depend on the session time zone.

Log times are epoch seconds.  Window starts are computed with integer
arithmetic (``w = t - pmod(t + offset, size)``), so windows are half-open,
labelled by their start, and aligned to local midnight of a zone.  Local dates
come from the same arithmetic, so the Spark session zone never changes a result.

A zone is a fixed offset (``+08:00``) or a name (``America/New_York``).  Where a
named zone changes its clocks, windows of several hours follow the wall clock: a
daily window then lasts 23 or 25 hours.  Windows of up to an hour keep their length.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "+08:00"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2}):?(\d{2})$")
_NAMED_FIXED = {"Asia/Shanghai": 8 * 3600, "UTC": 0, "Etc/UTC": 0, "GMT": 0}

UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def zone_offset_seconds(zone: str) -> int:
    """Offset in seconds of a fixed-offset zone such as ``+08:00`` or ``Asia/Shanghai``."""
    if zone in _NAMED_FIXED:
        return _NAMED_FIXED[zone]
    m = _OFFSET.match(zone.strip())
    if not m:
        raise ValueError(f"zone must be a fixed offset like +08:00, got {zone!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def has_fixed_offset(zone: str) -> bool:
    return zone in _NAMED_FIXED or _OFFSET.match(zone.strip()) is not None


def standard_offset_seconds(zone: str) -> int:
    """Offset of any zone without daylight saving time (for named zones by the rules of 2026)."""
    if has_fixed_offset(zone):
        return zone_offset_seconds(zone)
    moment = dt.datetime(2026, 1, 1, tzinfo=ZoneInfo(zone))
    return int((moment.utcoffset() - moment.dst()).total_seconds())


def follows_wall_clock(size_seconds: int, zone: str) -> bool:
    """Whether windows of this size change their length where the zone changes its clocks."""
    if has_fixed_offset(zone) or size_seconds <= 3600:
        return False
    if size_seconds % 3600:
        raise ValueError(f"windows in {zone} must last up to an hour or whole hours, got {size_seconds} s")
    return True


def window_bounds(epoch: Column | str, size_seconds: int, zone: str = "UTC") -> tuple[Column, Column]:
    """Start and end (epoch seconds, BIGINT) of the tumbling window holding ``epoch``."""
    t = (F.col(epoch) if isinstance(epoch, str) else epoch).cast("bigint")
    if follows_wall_clock(size_seconds, zone):
        local = local_epoch(t, zone)
        start = local - F.pmod(local, F.lit(size_seconds))
        return instant_of(start, zone), instant_of(start + size_seconds, zone)
    start = t - F.pmod(t + F.lit(standard_offset_seconds(zone)), F.lit(size_seconds))
    return start, start + size_seconds


def window_start(epoch: Column | str, size_seconds: int, zone: str = "UTC") -> Column:
    """Start (epoch seconds, INT) of the tumbling window of ``size_seconds`` holding ``epoch``.

    Windows are aligned to local midnight of ``zone``; for sizes that divide an
    hour this is the same as aligning to the UTC epoch.  The window that holds the
    smallest INT starts there.
    """
    return F.greatest(window_bounds(epoch, size_seconds, zone)[0], F.lit(INT_MIN)).cast("int")


def window_clock(epoch: Column | str, size_seconds: int, zone: str) -> Column:
    """A clock on which all wall-clock windows of a named zone last ``size_seconds``.

    It shows local time, stands still in the last second of a window that is longer than
    usual, and never goes back, so it can carry the watermark of a stream.
    """
    t = (F.col(epoch) if isinstance(epoch, str) else epoch).cast("bigint")
    local = local_epoch(t, zone)
    start = local - F.pmod(local, F.lit(size_seconds))
    return start + F.least(t - instant_of(start, zone), F.lit(size_seconds - 1))


def local_date(epoch: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local calendar date (``yyyy-MM-dd`` text) of epoch seconds."""
    days = F.floor(local_epoch(epoch, zone) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def local_epoch(epoch: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds shifted to local wall-clock seconds (for hour-of-day and weekday)."""
    t = (F.col(epoch) if isinstance(epoch, str) else epoch).cast("bigint")
    if has_fixed_offset(zone):
        return t + F.lit(zone_offset_seconds(zone))
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(t), zone))


def instant_of(local: Column, zone: str) -> Column:
    """Epoch seconds of wall-clock seconds; of a repeated hour the first, of a skipped one the hour after it."""
    if has_fixed_offset(zone):
        return local - F.lit(zone_offset_seconds(zone))
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local), zone))


def local_midnight_epoch(local_text: str, zone: str = DEFAULT_ZONE) -> int:
    """Epoch seconds of ``yyyy-MM-dd[ HH:mm[:ss]]`` wall-clock text in ``zone``."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(local_text)]
    naive = dt.datetime.strptime(local_text, fmt)
    utc = naive.replace(tzinfo=dt.timezone.utc).timestamp()
    return int(utc) - zone_offset_seconds(zone)


def event_time(epoch: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant (the watermark column of streaming jobs)."""
    t = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(t)


def floor_instant(ts: Column | str, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``seconds`` of the UTC epoch (zone-independent)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def cycle_seconds(unit: str, n: int) -> int:
    """Length in seconds of a rule cycle such as ``["minute", 1]``."""
    if unit not in UNIT_SECONDS or n <= 0:
        raise ValueError(f"bad cycle {unit!r} x {n!r}")
    return UNIT_SECONDS[unit] * n
