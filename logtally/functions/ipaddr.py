"""IPv4 text to integer with built-in functions only (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column | str) -> Column:
    """``a.b.c.d`` (each 0-255) as ``a*2^24 + b*2^16 + c*2^8 + d``; NULL for anything else."""
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(c, IPV4, i).try_cast("bigint") for i in range(1, 5)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(c.rlike(IPV4), F.when(in_range, value))
