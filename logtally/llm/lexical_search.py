"""Ranked search by words on bit-sliced Bloom signatures.

Documents are indexed in blocks.  A document's signature has a few bits set for each of
its words, and a block keeps the signatures turned on their side: one bitmap over its
documents for each bit.  A word may stand in a document only if all bitmaps of its bits
say so, which is never wrong when it says no.  Summing the weights of a query's words over
these bitmaps bounds every document's score from above.  Documents whose bound lies below
the best scores found so far are left out; all others are scored exactly.

A word's weight falls with the number of documents that hold it, and a document's score
rises ever more slowly with the occurrences of a word and falls with its own length.  All
arithmetic but the logarithm of the weight is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read_table
from logtally.llm.words import WordRows

BEST = 50
SIGNATURE_BITS = 2048
BITS_A_WORD = 3
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 4096
QUERY_BYTES = 16 << 20
KNOWN_WORDS = 100_000
#: Sorts rows without an id behind all others.
NO_ID = 2**63 - 1

_UPPER = bytes(range(65, 91))
_SIGNS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOLD = bytes.maketrans(_UPPER + _SIGNS, _UPPER.lower() + b" " * len(_SIGNS))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits; only A to Z are lower-cased, and every other character beyond ASCII is a letter."""
    return text.translate(_FOLD).split() if text else []


class Queries:
    """Queries as numbers of their distinct terms, with each term's weight once the documents are counted."""

    def __init__(self, rows: list[tuple[int, bytes]], signature_bits: int):
        self.signature_bits = signature_bits
        self.ids = [i for i, _ in rows]
        distinct = [sorted(set(terms_of(text))) for _, text in rows]
        self.number = {term: n for n, term in enumerate(sorted({t for terms in distinct for t in terms}))}
        self.terms = [np.array([self.number[t] for t in terms], np.int64) for terms in distinct]
        self.weights = np.zeros(len(self.number), np.int64)
        self.documents, self.length = 0, 0

    def weigh(self, holding: dict[int, int], documents: int, length: int) -> None:
        self.documents, self.length = documents, length
        self.weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(self.number))], np.int64)

    def rows_of(self, terms: list[bytes]) -> np.ndarray:
        """The signature bits of each term, then its number among the query terms or -1."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
        bits = [(hashes >> np.uint64(16 * i)).astype(np.int64) % self.signature_bits for i in range(BITS_A_WORD)]
        return np.stack([*bits, np.fromiter((self.number.get(t, -1) for t in terms), np.int64, len(terms))], axis=1).astype(np.int32)


class Block:
    """Signatures and query terms of some documents."""

    def __init__(self, queries: Queries, table: WordRows, texts: list[bytes | None]):
        self.queries = queries
        codes, self.lengths = table.lookup(map(terms_of, texts))
        rows = table.rows[codes] if len(codes) else np.empty((0, BITS_A_WORD + 1), np.int32)
        doc = np.repeat(np.arange(len(texts)), self.lengths)
        signs = np.zeros((queries.signature_bits, len(texts)), np.uint8)
        for i in range(BITS_A_WORD):
            signs[rows[:, i], doc] = 1
        self.slices = np.packbits(signs, axis=1)
        asked = np.flatnonzero(rows[:, -1] >= 0)
        self.keys, self.times = np.unique(rows[asked, -1].astype(np.int64) * len(texts) + doc[asked], return_counts=True)
        most = np.zeros(len(texts), np.int64)
        np.maximum.at(most, self.keys % len(texts), self.times)
        share = 50 * self.lengths * queries.documents // max(queries.length, 1)
        self.norms = 20 * (100 - 50 + share)
        self.most = self._factor(most, self.norms)

    @staticmethod
    def _factor(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + norms)

    def bounds(self, terms: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """No document scores higher for the query."""
        present = np.bitwise_and.reduce(self.slices[bits], axis=1)
        weights = self.queries.weights[terms]
        return weights @ np.unpackbits(present, axis=1, count=len(self.lengths)) * self.most

    def scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        keys = terms[:, None] * len(self.lengths) + docs
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        times = np.where(self.keys[at] == keys, self.times[at], 0)
        return self.queries.weights[terms] @ self._factor(times, self.norms[docs])


class Search:
    """The best documents of one task for each query."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.table = WordRows(queries.rows_of, limit=KNOWN_WORDS)
        term_bits = queries.rows_of([*queries.number])[:, :BITS_A_WORD] if queries.number else None
        self.bits = [term_bits[terms] if len(terms) else None for terms in queries.terms]
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]

    def add(self, ids: np.ndarray, texts: list[bytes | None]) -> None:
        block = Block(self.queries, self.table, texts)
        if not len(block.keys):
            return
        for number, (terms, bits) in enumerate(zip(self.queries.terms, self.bits, strict=True)):
            if not len(terms):
                continue
            bounds = block.bounds(terms, bits)
            # The documents with the highest bounds come first, since their scores exclude most others.
            likely = np.argpartition(bounds, -self.best)[-self.best :] if len(bounds) > self.best else np.arange(len(bounds))
            self._keep(number, ids[likely], block.scores(terms, likely))
            bounds[likely] = 0
            able = np.flatnonzero(bounds >= max(1, self.least(number)))
            if len(able):
                self._keep(number, ids[able], block.scores(terms, able))

    def least(self, number: int) -> int:
        """A lower score is not among the best; 0 while there are too few."""
        scores = self.found[number][1]
        return int(scores[-1]) if len(scores) == self.best else 0

    def _keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        old_ids, old_scores = self.found[number]
        ids, scores = np.concatenate([old_ids, ids[scores > 0]]), np.concatenate([old_scores, scores[scores > 0]])
        order = np.lexsort((ids, -scores))[: self.best]
        self.found[number] = ids[order], scores[order]


def _blocks(batches: Iterable[pa.RecordBatch], most_rows: int = BLOCK_ROWS) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(key)
            texts.append(text)
            size += len(text or b"")
            if size >= BLOCK_BYTES or len(ids) == most_rows:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def _weighed(docs: DataFrame, queries: Queries) -> Queries:
    """Count all documents, their terms and the documents that hold each query term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordRows(queries.rows_of, limit=KNOWN_WORDS)
        holding, documents, length = np.zeros(len(queries.number), np.int64), 0, 0
        for _, texts in _blocks(batches):
            codes, counts = table.lookup(map(terms_of, texts))
            documents, length = documents + np.count_nonzero(counts), length + len(codes)
            if len(codes):
                term, doc = table.rows[codes, -1].astype(np.int64), np.repeat(np.arange(len(texts)), counts)
                pairs = np.unique(term[term >= 0] * len(texts) + doc[term >= 0])
                holding += np.bincount(pairs // len(texts), minlength=len(holding))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, [-2, -1])), pa.array(np.append(holding[seen], [documents, length]))], ["term", "n"]
        )

    sums = {r["term"]: r["n"] for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    queries.weigh(sums, sums.pop(-2, 0), sums.pop(-1, 0))
    return queries


def best_documents(
    docs: DataFrame, queries: DataFrame, best: int = BEST, query_bytes: int = QUERY_BYTES,
    signature_bits: int = SIGNATURE_BITS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs`` for each row of ``queries`` (``item_id, text``).

    Only scores above 0 count; equal ones are ordered by ``doc_id``, rows without one last.
    NULL and empty texts have no terms.  Repeated rows of either table count each time;
    other columns are ignored; an empty table on either side gives an empty result.  At most
    ``query_bytes`` of query texts are sent to the executors at once; more of them take
    several passes over the documents.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    asked = queries.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes) or 1

    def part(number: int) -> DataFrame:
        some = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(_weighed(rows, Queries([(r["item_id"], bytes(r["text"])) for r in some.collect()], signature_bits)))

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local = Search(shared.value, best)
            for ids, texts in _blocks(batches, block_rows):
                local.add(ids, texts)
            for number, (item, (ids, scores)) in enumerate(zip(local.queries.ids, local.found, strict=True)):
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * n, pa.int32()), pa.array([item] * n, pa.int64()), pa.array(ids), pa.array(scores)],
                    ["query", "item_id", "doc_id", "score"],
                )

        found = rows.mapInArrow(search, "query int, item_id long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    return reduce(DataFrame.unionAll, map(part, range(passes))).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each item of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
