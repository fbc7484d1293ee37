"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether the bit is set in
more than half of its word-shingle hashes.  Documents whose fingerprints differ
in at most ``radius`` bits are linked, and linked documents form a group.

Two fingerprints within the radius agree on at least one of ``radius + 1`` bands
of bits, so only fingerprints that share a band are compared: in tiles of bounded
size, every pair by exclusive-or and bit count.  A band value shared by more
fingerprints than a tile holds is divided by population count, and tile pairs
whose counts differ by more than the radius cannot hold a link and are skipped.
Equal fingerprints are compared once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logtally.llm.tables import read_table, saved
from logtally.operators.graph import component_labels

SHINGLE_WORDS = 3
RADIUS = 2
TILE = 1024
SEED = 42


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text; 0 for a text without words.

    Letters A-Z are lower-cased, words are split at ASCII white space, and a text
    of fewer than ``width`` words counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(width, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)], dtype="<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = np.add.reduce(bits, axis=0, dtype=np.int32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: the fingerprint of every whole text as a signed 64-bit integer (NULL text: 0)."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py() or b"", width) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, print long")


def _spanning_links(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``left[a]``--``right[b]``, thinned to one per node where they outnumber the nodes."""
    if len(a) <= len(left) + len(right):
        return left[a], right[b]
    nodes = np.concatenate([left, right])
    b = b + len(left)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _tile_links(radius: int):
    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                left = one.values.to_numpy(zero_copy_only=False)
                within = len(other) == 0
                right = left if within else other.values.to_numpy(zero_copy_only=False)
                near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
                a, b = np.nonzero(np.triu(near, 1) if within else near)
                if len(a):
                    x, y = _spanning_links(left, right, a, b)
                    src.append(x)
                    dst.append(y)
            if src:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"]
                )

    return links


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints within ``radius`` bits of each other."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.struct(F.lit(i).alias("band"), F.expr(f"shiftrightunsigned(print, {lo}) & {(1 << hi - lo) - 1}L").alias("bits"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    rows = prints.select("print", F.bit_count("print").alias("ones"), F.inline(F.array(*bands)))
    crowded = (
        rows.groupBy("band", "bits", "ones")
        .agg(F.count("*").alias("n"))
        .groupBy("band", "bits")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("ones", F.ceil(F.col("n") / tile).alias("parts"))).alias("tiles"))
        .filter(F.col("n") > tile)
        .select("band", "bits", "tiles")
    )
    # A crowded band value has tiles (ones, part); any other one has the single tile (-1, 0).
    placed = rows.join(crowded, ["band", "bits"], "left").select(
        "band",
        "bits",
        "print",
        F.expr(
            "CASE WHEN tiles IS NULL THEN struct(-1 AS ones, 0L AS part) ELSE struct(ones, "
            "pmod(xxhash64(print), filter(tiles, t -> t.ones = ones)[0].parts) AS part) END"
        ).alias("own"),
        F.expr(
            "CASE WHEN tiles IS NULL THEN array(struct(-1 AS ones, 0L AS part)) ELSE flatten(transform("
            f"filter(tiles, t -> abs(t.ones - ones) <= {radius}), "
            "t -> transform(sequence(0L, t.parts - 1), p -> struct(t.ones AS ones, p AS part)))) END"
        ).alias("mates"),
    )
    pairs = (
        placed.select("band", "bits", "print", "own", F.explode("mates").alias("mate"))
        .groupBy("band", "bits", F.least("own", "mate").alias("a"), F.greatest("own", "mate").alias("b"))
        .agg(
            F.expr("collect_list(print) FILTER (WHERE own <= mate)").alias("one"),
            F.expr("collect_list(print) FILTER (WHERE own > mate)").alias("other"),
            F.first(F.expr("own = mate")).alias("within"),
        )
        .filter("size(one) > 0 AND IF(within, size(one) > 1, size(other) > 0)")
    )
    return pairs.select("one", "other").mapInArrow(_tile_links(radius), "src long, dst long")


def _rooted(prints: DataFrame, radius: int) -> DataFrame:
    """``print, first, root``: each distinct fingerprint, its smallest ``doc_id``, and a value that its group shares."""
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labels = component_labels(near_links(firsts.select("print"), radius), "src", "dst")
    return firsts.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable over links.  Texts that are NULL, empty or without words
    have fingerprint zero and are linked like any other.  Repeated rows stay
    repeated; a NULL ``doc_id`` never names a group unless it has no other member.
    """
    prints = saved(fingerprints(docs, width))
    rooted = _rooted(prints, radius)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _with_prints(docs: DataFrame, width: int) -> DataFrame:
    """``row, print``: every whole row of ``docs`` beside the fingerprint of its text."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text")
            prints = np.array([simhash((t.as_py() or "").encode(), width) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(prints.view(np.int64))], ["row", "print"])

    schema = StructType([StructField("row", docs.schema), StructField("print", LongType())])
    return docs.select(F.struct("*").alias("row")).mapInArrow(sketch, schema)


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest ``doc_id``.

    Groups are made of rows, so different texts stay even if they share a ``doc_id`` or have none.
    """
    prints = saved(fingerprints(docs, width))
    order = F.struct(F.col("first").isNull(), "first", "print")
    heads = _rooted(prints, radius).groupBy("root").agg(F.min(order).alias("head"))
    heads = saved(heads.select(F.col("head.first").alias("id"), F.col("head.print").alias("head")))
    leads = prints["doc_id"].eqNullSafe(heads["id"]) & (prints["print"] == heads["head"])
    ids = prints.filter("doc_id IS NOT NULL").join(heads, leads, "left").groupBy("doc_id")
    ids = ids.agg(F.count("*").alias("rows"), F.count("head").alias("heads")).filter("rows > 1 OR heads = 0")
    # Most documents are unique, so the table of the others is the smaller one to join.
    marked = saved(ids.select(F.col("doc_id").alias("id"), F.expr("rows > 1 AND heads > 0").alias("shared")))
    same = docs["doc_id"] == marked["id"]
    single = docs.filter("doc_id IS NOT NULL").join(marked, same, "left_anti")
    # An id that several rows share does not tell which of them to keep; their fingerprints do.
    unclear = []
    if not marked.filter("shared").isEmpty():
        unclear.append(docs.join(marked.filter("shared"), same, "left_semi"))
    if not prints.filter("doc_id IS NULL").isEmpty():
        unclear.append(docs.filter("doc_id IS NULL"))
    for rows in unclear:
        told = _with_prints(rows, width).withColumn("doc_id", F.col("row.doc_id"))
        leads = told["doc_id"].eqNullSafe(heads["id"]) & (told["print"] == heads["head"])
        single = single.unionByName(told.join(heads, leads, "left_semi").dropDuplicates(["doc_id", "print"]).select("row.*"))
    return single


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
