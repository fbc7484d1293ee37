"""Running aggregates over arrival order, split so no key lands in one task.

"Greatest event time seen before this record on its topic" is a prefix max in
arrival order.  A plain window partitioned by topic would put a hot topic in
one task, so the order axis is cut into buckets: a small aggregate gives each
bucket's max, a window over the (few) bucket rows gives the max of all earlier
buckets, and a window partitioned by (key, bucket) finishes inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket_size: int,
    out_col: str = "prev_max",
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same keys with strictly smaller ``order_col``.

    ``order_col`` must be an integral column (for timestamps use ``unix_micros``);
    rows with equal order values never see each other.  NULL when no earlier row.
    """
    b = "_bucket"
    with_b = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_size)))
    per_bucket = with_b.groupBy(*keys, b).agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, b, F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy(*keys, b).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    joined = with_b.join(prior, on=[*keys, b], how="left")
    return joined.withColumn(
        out_col, F.greatest(F.col("_prior"), F.max(value_col).over(inside))
    ).drop(b, "_prior")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: F.Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the key in ``order``.

    ``bucket`` must not decrease along ``order`` (for example the hour of the
    first order column).  Rows are ordered inside each (key, bucket); the first
    row of a bucket takes the last row of the key's previous non-empty bucket,
    found from one small row per bucket.  A hot key is thus spread over its
    buckets instead of one task.
    """
    b = "_pbucket"
    with_b = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order)
    local = with_b.select(
        *with_b.columns,
        *[F.lag(c).over(inside).alias(f"prev_{c}") for c in carry],
        F.row_number().over(inside).alias("_prn"),
    )
    last = with_b.groupBy(*keys, b).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_plast"))
    prior = last.select(*keys, b, F.lag("_plast").over(Window.partitionBy(*keys).orderBy(b)).alias("_pprev"))
    joined = local.join(prior, [*keys, b], "left")
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_prn") == 1, F.col(f"_pprev.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop(b, "_prn", "_pprev")


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: F.Column,
    value: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = the last non-NULL ``value`` of the key at or before each row in ``order``.

    Same bucketing as ``with_previous``: inside a (key, bucket) a window carries
    the value forward; rows before the bucket's first value take the last value
    of earlier buckets, from one row per bucket.
    """
    b = "_cbucket"
    with_b = df.withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.withColumn(out_col, F.last(value, ignorenulls=True).over(inside))
    per_bucket = with_b.groupBy(*keys, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_clast")
    )
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, b, F.last("_clast", ignorenulls=True).over(earlier).alias("_cprior"))
    joined = local.join(prior, [*keys, b], "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.col("_cprior"))).drop(b, "_cprior")
