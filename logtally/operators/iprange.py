"""IP-range lookup as an equi-join.

A bare ``lo <= v <= hi`` join is a nested loop.  Each range is instead spread
over the /16 blocks it touches, and addresses join on their block plus the
range test, which Spark runs as a hash join.  Because ranges are disjoint the
spread table holds at most ``ranges + 65536`` rows, and the optimizer broadcasts or
shuffles it by its size.  A range table is validated (``lo <= hi``, disjoint) before use,
since overlapping ranges would duplicate records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ipaddr import ipv4_to_long

BLOCK_BITS = 16
NO_BLOCKS = 1024


def location_text() -> F.Column:
    return F.concat_ws(",", F.col("country"), F.col("region"), F.col("city"))


def spread_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it touches)."""
    lo_b = F.shiftright(F.col("lo"), BLOCK_BITS)
    hi_b = F.shiftright(F.col("hi"), BLOCK_BITS)
    return ranges.select("*", F.explode(F.sequence(lo_b, hi_b)).alias("_block"))


def validate_ranges(ranges: DataFrame) -> None:
    """Raise if a range has lo > hi or two ranges overlap.

    Overlaps are found inside each /16 block (two overlapping ranges share a
    block), so the check is distributed by block instead of one global sort.
    """
    bad_bounds = ranges.filter(F.col("lo") > F.col("hi")).limit(1).collect()
    if bad_bounds:
        raise ValueError(f"IP range with lo > hi: {bad_bounds[0].asDict()}")
    spread = spread_ranges(ranges.select("lo", "hi"))
    w = Window.partitionBy("_block").orderBy("lo", "hi")
    overlap = spread.withColumn("_prev_hi", F.lag("hi").over(w)).filter(F.col("_prev_hi") >= F.col("lo"))
    hit = overlap.limit(1).collect()
    if hit:
        raise ValueError(f"overlapping IP ranges near lo={hit[0]['lo']}")


def prepared_ranges(ranges: DataFrame, validate: bool = True) -> DataFrame:
    """Validated, spread range table."""
    if validate:
        validate_ranges(ranges)
    return spread_ranges(ranges.select("lo", "hi", "country", "region", "city"))


def enrich(df: DataFrame, ip_col: str, ranges: DataFrame, validate: bool = True,
           out_col: str = "location", keep_parts: bool = False) -> DataFrame:
    """Left-join each row to the range holding its IPv4 address; every input row is kept."""
    spread = prepared_ranges(ranges, validate)
    v = "_ipv"
    # Rows without a valid address match nothing; negative blocks spread them if the join shuffles.
    nowhere = -1 - F.pmod(F.xxhash64(*df.columns), F.lit(NO_BLOCKS))
    block = F.coalesce(F.shiftright(F.col(v), BLOCK_BITS), nowhere)
    rows = df.withColumn(v, ipv4_to_long(F.col(ip_col))).withColumn("_ipblock", block)
    cond = (rows["_ipblock"] == spread["_block"]) & (rows[v] >= spread["lo"]) & (rows[v] <= spread["hi"])
    joined = rows.join(spread, cond, "left")
    extra = [F.col("country"), F.col("region"), F.col("city")] if keep_parts else []
    return joined.select(
        *[rows[c] for c in df.columns],
        F.when(F.col("lo").isNotNull(), location_text()).alias(out_col),
        *extra,
    )


def register_ip2location(spark: SparkSession, ranges: DataFrame, name: str = "ip2location") -> None:
    """SQL scalar function ``name(ip) -> 'country,region,city'`` (NULL when not found).

    The range table is small and fixed, so it is validated, collected once and
    shipped to executors as a broadcast of sorted arrays; lookups are a
    vectorized binary search per Arrow batch.
    """
    validate_ranges(ranges)
    pdf = ranges.select("lo", "hi", location_text().alias("loc")).orderBy("lo").toPandas()
    bc = spark.sparkContext.broadcast(
        (pdf["lo"].to_numpy(np.int64), pdf["hi"].to_numpy(np.int64), pdf["loc"].to_numpy(object))
    )

    def to_long(s):
        if s is None:
            return -1
        parts = s.split(".")
        if len(parts) != 4 or not all(p.isdigit() and len(p) <= 3 and p.isascii() for p in parts):
            return -1
        nums = [int(p) for p in parts]
        if any(x > 255 for x in nums):
            return -1
        return (nums[0] << 24) | (nums[1] << 16) | (nums[2] << 8) | nums[3]

    @F.pandas_udf(T.StringType())
    def lookup(ip: pd.Series) -> pd.Series:
        lo, hi, loc = bc.value
        v = np.fromiter((to_long(s) for s in ip), dtype=np.int64, count=len(ip))
        i = np.searchsorted(lo, v, side="right") - 1
        ok = (v >= 0) & (i >= 0)
        i_safe = np.where(ok, i, 0)
        ok &= v <= hi[i_safe] if len(hi) else False
        out = np.where(ok, loc[i_safe] if len(loc) else None, None)
        return pd.Series(out, dtype=object)

    spark.udf.register(name, lookup)
