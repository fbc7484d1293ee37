"""Exact nearest vectors by inner product on a bit-sliced index.

Components are small integers.  The index divides the vectors into blocks and keeps,
for each component and each binary digit, one bitmap over the block's rows.  A score is
a sum of components times query values, so it is built for all rows of a block at once
by adding bitmaps with binary carry logic.  The best rows are then read off from the
most significant digit of the scores downward; rows that are still equal after the last
digit are taken in order of their ids.  Nothing is estimated.

Vectors are compared with those of their own length.  Bitmaps add numbers of any size, so
components may be large; a score beyond 64 bits is returned as the nearest 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved

SCALE = 256
BLOCK_ROWS = 8192
QUERY_GROUP = 1024
#: Queries whose scores are held at once.
SCORED = 64
LARGEST = 2**61  # greatest component, so that the difference of two fits 64 bits
ONES = np.uint64(2**64 - 1)


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v``: components times ``scale``, rounded down, and at most ``LARGEST`` in size.

    Vectors that are NULL, empty or have a NULL or non-finite component are left out.  Of
    rows with the same ``vec_id`` the smallest vector counts.
    """
    finite = "embedding IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.expr(finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(
            f"transform(embedding, x -> CAST(floor(greatest(-{LARGEST}D, least({LARGEST}D, {scale} * CAST(x AS DOUBLE)))) AS BIGINT))"
        ).alias("v"),
    )
    return saved(rows.groupBy("vec_id").agg(F.min("v").alias("v")))


class BitSlices:
    """Bitmaps of one block: ``low`` is subtracted from each component, digits follow component by component."""

    def __init__(self, values: np.ndarray):
        self.rows = len(values)
        self.low = values.min(axis=0)
        spread = values - self.low
        self.widths = [int(x).bit_length() for x in spread.max(axis=0)]
        words = -(-self.rows // 64)
        bits = [(spread[:, j] >> b) & 1 for j, width in enumerate(self.widths) for b in range(width)]
        packed = np.zeros((len(bits), words * 8), np.uint8)
        if bits:
            packed[:, : -(-self.rows // 8)] = np.packbits(np.array(bits, dtype=np.uint8), axis=1, bitorder="little")
        self.slices = packed.view("<u8")

    def scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Digits of all scores, lowest first, as bitmaps ``[query, word]``; each query's scores share an offset.

        A negative query value adds the complement of the component, so there is nothing to subtract.
        """
        size = np.abs(queries)
        reach = int((size.astype(object) @ np.array([(1 << w) - 1 for w in self.widths], dtype=object)).max())
        total = [np.zeros((len(queries), self.slices.shape[1]), np.uint64) for _ in range(reach.bit_length())]
        first = 0
        for j, width in enumerate(self.widths):
            flip = np.where(queries[:, j] < 0, ONES, np.uint64(0))[:, None]
            digits = [self.slices[first + b] ^ flip for b in range(width)]
            first += width
            for shift in range(int(size[:, j].max()).bit_length() if width else 0):
                used = np.where(size[:, j] >> shift & 1, ONES, np.uint64(0))[:, None]
                carry = np.uint64(0)
                for at in range(shift, len(total)):
                    old = total[at]
                    if at - shift < width:
                        added = digits[at - shift] & used
                        half = old ^ added
                        total[at] = half ^ carry
                        carry = (old & added) | (half & carry)
                    else:
                        total[at] = old ^ carry
                        carry = old & carry
                        if not carry.any():
                            break
        return total

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query its ``k`` best rows and their scores; row ``own`` (or -1) is no candidate."""
        digits = self.scores(queries)
        open_ = np.zeros((len(queries), self.slices.shape[1] * 8), np.uint8)
        open_[:, : -(-self.rows // 8)] = np.packbits(np.ones(self.rows, np.uint8), bitorder="little")
        open_ = open_.view("<u8")
        has = np.flatnonzero(own >= 0)
        open_[has, own[has] >> 6] &= ~(np.uint64(1) << (own[has] & 63).astype(np.uint64))
        sure = np.zeros_like(open_)
        for digit in reversed(digits):
            high = open_ & digit
            count = np.bitwise_count(sure | high).sum(axis=1, dtype=np.int64)[:, None]
            sure = np.where(count <= k, sure | high, sure)
            open_ = np.where(count > k, high, np.where(count == k, np.uint64(0), open_ & ~digit))
        digit_of = np.repeat(np.arange(len(self.widths)), self.widths)
        place = np.concatenate([np.arange(w) for w in self.widths]) if len(digit_of) else np.empty(0, np.int64)
        # Python's integers take over where a sum could leave 64 bits.
        largest = max(int(np.abs(self.low).max()), 1 << max(self.widths)) * int(np.abs(queries).max())
        kind = np.int64 if largest * 2 * len(self.widths) < 2**63 else object
        low = self.low.astype(kind)
        for i, query in enumerate(queries):
            rows = np.flatnonzero(np.unpackbits(sure[i].view(np.uint8), bitorder="little"))
            if len(rows) < k:
                ties = np.flatnonzero(np.unpackbits(open_[i].view(np.uint8), bitorder="little"))
                rows = np.concatenate([rows, ties[: k - len(rows)]])
            bits = (self.slices[:, rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(kind)
            query = query.astype(kind)
            scores = query @ low + (query[digit_of] << place.astype(kind)) @ bits
            yield rows, scores if kind is np.int64 else np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the greatest inner product for each query.

    Both tables have ``vec_id, v`` with integer vectors; only vectors of a query's length are
    its candidates, its own id is none.  Ties go to the smaller id; with fewer candidates
    all are returned.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    # Blocks are numbered length by length.
    first = F.size("v").cast("long") * blocks
    block = (first + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).alias("block")
    # A block is much work however small its bytes are, so blocks are not put together by size.
    index = vectors.select(block, "vec_id", "v").repartition(2 * blocks, "block").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "v"))).alias("rows")
    )
    asked = queries.groupBy(first.alias("first"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "v")).alias("queries")
    )
    # Every group of queries visits every block; the queries travel, the larger index does not.
    # Their copies outgrow the table they come from, by whose size Spark would choose to broadcast them.
    visits = asked.select("queries", F.explode(F.expr(f"sequence(first, first + {blocks - 1}L)")).alias("block"))
    pairs = visits.join(index.hint("merge"), "block")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None

        def arrays(scalar: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
            ids = scalar.values.field("vec_id").to_numpy()
            return ids, scalar.values.field("v").flatten().to_numpy().reshape(len(ids), -1).astype(np.int64)

        for batch in batches:
            for number, rows, group in zip(batch["block"].to_pylist(), batch["rows"], batch["queries"], strict=True):
                if block != number:
                    ids, values = arrays(rows)
                    slices, block = BitSlices(values), number
                asked_ids, asked_values = arrays(group)
                place = np.minimum(np.searchsorted(ids, asked_ids), len(ids) - 1)
                own = np.where(ids[place] == asked_ids, place, -1)
                parts = [slice(i, i + SCORED) for i in range(0, len(asked_ids), SCORED)]
                found = [one for part in parts for one in slices.best(asked_values[part], own[part], k)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked_ids, [len(r) for r, _ in found])),
                        pa.array(ids[np.concatenate([r for r, _ in found])]),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.select("block", "rows", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_vectors(vectors, vectors.filter("vec_id % 50 = 0"), 5)
