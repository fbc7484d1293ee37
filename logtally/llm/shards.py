"""Shards of bounded size by extendible hashing.

Every row hashes to 64 bits.  A shard is a prefix of those bits: starting from the
empty prefix, a bucket that exceeds the byte limit splits on one more bit and the
others stay whole, so all shards fit the limit and none is cut finer than needed.
The directory of shards is computed from a histogram of hash prefixes, a few bits
deeper than an even spread would need; only prefixes that still exceed the limit
there are counted again with more bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved

SHARD_BYTES = 8 << 20
SPARE_BITS = 3
HASH_BITS = 60


def _prefix(bits: str) -> str:
    return f"IF({bits} = 0, 0L, shiftrightunsigned(hash, CAST(64 - {bits} AS INT)))"


def _split(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directory levels ``(bits, cells)``: ``cell`` (a hash prefix of ``bits`` bits) -> ``depth`` of its shard.

    ``sizes`` has ``hash`` and ``bytes`` of every row.  Cells that exceed the limit
    with all hash bits used, and hold several rows, are in no level.
    """
    levels, done = [], 0
    while done < HASH_BITS:
        total, rows = sizes.agg(F.sum("bytes"), F.count("*")).first()
        if not rows:
            break
        bits = min(HASH_BITS, done + max(1, (total // max_bytes).bit_length() + SPARE_BITS))
        cells = sizes.groupBy(F.expr(_prefix(str(bits))).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        nested = cells.select(
            "*", F.explode(F.sequence(F.lit(done), F.lit(bits))).alias("depth")
        ).withColumn("bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
        fitting = (
            nested.groupBy("depth", "bucket")
            .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
            .filter((F.col("bytes") <= max_bytes) | (F.col("rows") == 1))
        )
        found = saved(
            nested.select("cell", "depth", "bucket")
            .join(fitting.select("depth", "bucket", F.lit(True).alias("fits")), ["depth", "bucket"], "left")
            .groupBy("cell")
            .agg(F.expr("min(depth) FILTER (WHERE fits)").alias("depth"))
        )
        levels.append((bits, found.filter("depth IS NOT NULL")))
        full = found.filter("depth IS NULL").select("cell")
        if full.isEmpty():
            break
        sizes = sizes.join(full, F.expr(_prefix(str(bits))) == full["cell"], "left_semi")
        done = bits
    return levels


def _place(rows: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Add ``depth``, the number of hash bits in the row's shard; NULL where no level has it."""
    rows = rows.withColumn("depth", F.lit(None).cast("int"))
    for bits, cells in levels:
        cells = cells.select(F.col("cell").alias("_cell"), F.col("depth").alias("_depth"))
        rows = (
            rows.join(cells, F.expr(_prefix(str(bits))) == F.col("_cell"), "left")
            .withColumn("depth", F.coalesce("depth", "_depth"))
            .drop("_cell", "_depth")
        )
    return rows


def _named(rows: DataFrame, start: str) -> DataFrame:
    bits = F.expr(f"IF(depth = 0, '', lpad(bin({_prefix('depth')}), depth, '0'))")
    return rows.select("row", "bytes", F.concat(F.lit(start), bits).alias("shard"))


def shard_by_size(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (``s`` and the shard's hash bits) and ``n_bytes`` (UTF-8 bytes of ``text``).

    A shard exceeds ``max_bytes`` only if it holds a single row.  Rows with equal
    keys share a shard unless they alone exceed the limit; then they are spread by
    content and copy number over shards named ``c`` and bits.  NULL texts have no bytes,
    NULL keys are keys like any other, an empty table stays empty.  Columns named
    ``shard`` or ``n_bytes`` in the input are replaced.
    """
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.xxhash64(*key).alias("hash"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
    )
    levels = _split(packed.select("hash", "bytes").checkpoint(), max_bytes)
    placed = _place(packed, levels)
    result = _named(placed.filter("depth IS NOT NULL"), "s")
    if levels and levels[-1][0] == HASH_BITS:  # one key alone may exceed a shard
        copies = (
            placed.filter("depth IS NULL")
            .groupBy("row", "bytes", F.spark_partition_id().alias("part"))
            .agg(F.count("*").alias("n"))
            .select("row", "bytes", "part", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
            .select("row", F.xxhash64("row", "part", "copy").alias("hash"), "bytes")
            .checkpoint()
        )
        spread = _split(copies.select("hash", "bytes"), max_bytes)
        result = result.unionByName(_named(_place(copies, spread).fillna(HASH_BITS, ["depth"]), "c"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "n_bytes")]
    return result.select(*kept, "shard", F.col("bytes").alias("n_bytes"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, shard, n_bytes`` of every row of ``documents``, in shards of at most 8 MB of text."""
    return shard_by_size(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
