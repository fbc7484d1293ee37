"""Finding test questions inside training documents.

Benchmark items form a BM25 inverted index, with word frequencies taken from the
documents.  Every passage of every document is a query against it.  An item has its own score threshold, low enough that no passage with the
required overlap can stay below it, so the search loses nothing.  Block-max WAND finds
all items above their thresholds: upper bounds of term scores skip passages, items and
posting blocks that cannot reach them.  What remains is verified word by word: the
passage must hold four fifths of the item's five-word shingles and half of the words of
its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read_table

SHINGLE_WORDS = 5
OVERLAP = 0.8
ANSWER_OVERLAP = 0.5
INDEX_BYTES = 32 << 20
POSTING_BLOCK = 64
K1, B = 1.2, 0.75

_WORD = re.compile(r"\w+")
_ANSWER = re.compile(r"(?<=[.?!\n])\s+(?=[^.?!\n]*\w[^.?!\n]*[.?!\n]*\s*$)")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def answer_words(text: str) -> set[str]:
    """Words of the last sentence, which holds the answer; of the whole text if it is the only one."""
    return set(words_of(_ANSWER.split(text)[-1]))


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    width = min(SHINGLE_WORDS, len(words))
    return set(zip(*(words[i:] for i in range(width)), strict=False))


class ItemIndex:
    """Postings of items of similar length, with scores divided by each item's threshold."""

    def __init__(self, items: list[tuple[int, str]], rarity: Callable[[str], float], vocabulary: dict[str, int], window: int):
        self.items, self.window = items, window
        counts = [Counter(words_of(text)) for _, text in items]
        mean = sum(sum(c.values()) for c in counts) / len(counts)
        postings: dict[int, list[tuple[int, float]]] = {}
        self.shingles, self.answers = [], []
        essential: set[str] = set()
        for number, ((_, text), count) in enumerate(zip(items, counts, strict=True)):
            parts = shingles(words_of(text))
            self.shingles.append(parts)
            self.answers.append(answer_words(text))
            norm = K1 * (1 - B + B * sum(count.values()) / mean)
            score = {w: rarity(w) * n * (K1 + 1) / (n + norm) for w, n in count.items()}
            # A missing word costs one shingle at least, so this many words can be missing; one word is always there.
            missing = int(len(parts) * (1 - OVERLAP) + 1e-9)
            ordered = sorted(score.values())
            least = sum(ordered[: max(1, len(ordered) - missing)])
            # Without any of its rarest words, one more than can be missing, an item stays below its threshold.
            essential.update(sorted(score, key=score.get)[-missing - 1 :])
            for w, s in score.items():
                postings.setdefault(vocabulary.setdefault(w, len(vocabulary)), []).append((number, s / least))
        self.postings = {term: tuple(map(list, zip(*p, strict=True))) for term, p in postings.items()}
        self.block_max = {
            term: [max(s[i : i + POSTING_BLOCK]) for i in range(0, len(s), POSTING_BLOCK)]
            for term, (_, s) in self.postings.items()
        }
        self.essential = [vocabulary[w] for w in essential]
        self.bounds, self.needed = np.zeros(0), np.zeros(0, bool)

    def set_bounds(self, terms: int) -> None:
        """Upper bound of each term's score and whether an item needs it; the last entry is for words of no item."""
        self.bounds, self.needed = np.zeros(terms + 1), np.zeros(terms + 1, bool)
        self.needed[self.essential] = True
        for term, tops in self.block_max.items():
            self.bounds[term] = max(tops)

    def search(self, terms: Iterable[int]) -> list[tuple[int, float]]:
        """All items whose terms among ``terms`` reach the threshold, by block-max WAND."""
        limit, found = 1 - 1e-9, []
        # A cursor is [current item, position, items, scores, block maxima, bound].
        cursors = [
            [self.postings[t][0][0], 0, *self.postings[t], self.block_max[t], max(self.block_max[t])]
            for t in terms
            if t in self.postings
        ]

        def seek(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[2], item, cursor[1])
            cursor[0] = cursor[2][cursor[1]] if cursor[1] < len(cursor[2]) else len(self.items)

        while cursors:
            cursors.sort(key=lambda c: c[0])
            total, pivot = 0.0, None
            for cursor in cursors:
                total += cursor[5]
                if total >= limit:
                    pivot = cursor[0]
                    break
            if pivot is None or pivot >= len(self.items):
                break
            reached = [c for c in cursors if c[0] <= pivot]
            beyond = min((c[0] for c in cursors if c[0] > pivot), default=len(self.items))
            for cursor in reached:
                if cursor[0] < pivot:
                    seek(cursor, pivot)
            alive = [c for c in reached if c[0] < len(self.items)]
            if sum(c[4][c[1] // POSTING_BLOCK] for c in alive) < limit:
                # No item up to the end of the nearest posting block can reach the threshold.
                ends = [c[2][min((c[1] // POSTING_BLOCK + 1) * POSTING_BLOCK, len(c[2])) - 1] + 1 for c in alive]
                target = max(pivot + 1, min([beyond, *ends]))
            else:
                score = sum(c[3][c[1]] for c in alive if c[0] == pivot)
                if score >= limit:
                    found.append((pivot, score))
                target = pivot + 1
            for cursor in alive:
                if cursor[0] < target:
                    seek(cursor, target)
            cursors = [c for c in cursors if c[0] < len(self.items)]
        return found


class Benchmark:
    """Indexes of all items, one for each doubling of their length, so that a passage is never much longer than an item."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[str, int], documents: int):
        def rarity(word: str) -> float:
            n = frequency.get(word, 0)
            return log(1 + (documents - n + 0.5) / (n + 0.5))

        self.vocabulary: dict[str, int] = {}
        groups: dict[int, list[tuple[int, str]]] = {}
        for item, text in items:
            if size := len(words_of(text)):
                groups.setdefault((size - 1).bit_length(), []).append((item, text))
        self.indexes = [ItemIndex(group, rarity, self.vocabulary, 2 << bits) for bits, group in sorted(groups.items())]
        for index in self.indexes:
            index.set_bounds(len(self.vocabulary))

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, int]]:
        """``item: (overlap, score, first word of the passage)`` of the best passage for each leaked item."""
        words, best = words_of(text), {}
        number = self.vocabulary.get
        terms = np.array([number(w, -1) for w in words], dtype=np.int64)
        for index in self.indexes if len(words) else []:
            needed = index.needed[terms]
            if not needed.any():
                continue
            starts = np.arange(0, max(1, len(words) - index.window // 2), index.window // 2)
            ends = np.minimum(starts + index.window, len(words))
            total = np.concatenate([[0.0], np.cumsum(index.bounds[terms])])
            seen = np.concatenate([[0], np.cumsum(needed)])
            able = (total[ends] - total[starts] >= 1 - 1e-9) & (seen[ends] > seen[starts])
            for start, end in zip(starts[able].tolist(), ends[able].tolist(), strict=True):
                distinct = np.unique(terms[start:end])
                hits = index.search(distinct.tolist()) if index.bounds[distinct].sum() >= 1 - 1e-9 else []
                passage = words[start:end] if hits else []
                runs: dict[int, set[tuple[str, ...]]] = {}
                for item, score in hits:
                    parts = index.shingles[item]
                    width = len(next(iter(parts)))
                    if width not in runs:
                        runs[width] = set(zip(*(passage[i:] for i in range(width)), strict=False))
                    overlap = len(parts & runs[width]) / len(parts)
                    answer = index.answers[item]
                    if overlap >= OVERLAP and len(answer & set(passage)) >= ANSWER_OVERLAP * len(answer):
                        key = index.items[item][0]
                        best[key] = max(best.get(key, (0.0, 0.0, 0)), (overlap, score, start))
        return best


def word_frequencies(docs: DataFrame, words: frozenset[str]) -> tuple[dict[str, int], int]:
    """In how many of all documents each of ``words`` occurs, and the number of documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            total[""] += batch.num_rows
            for text in batch["text"].to_pylist():
                total.update(words.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.string()), pa.array([*total.values()], pa.int64())], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in sums.collect()}
    return found, found.pop("", 0)


def _indexes(docs: DataFrame, benchmark: DataFrame, index_bytes: int) -> Iterator[Broadcast]:
    """The benchmark on all executors, in parts that cover at most ``index_bytes`` of item texts."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // index_bytes) or 1
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number) if passes > 1 else items
        texts = [(r["item_id"], r["text"]) for r in part.collect()]
        frequency = word_frequencies(docs, frozenset(w for _, text in texts for w in words_of(text)))
        yield docs.sparkSession.sparkContext.broadcast(Benchmark(texts, *frequency))


def leaked_items(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``doc_id, item_id, overlap, score, word``: every benchmark item found in a document.

    ``overlap`` is the share of the item's shingles in the passage, ``score`` its BM25 score
    over the item's threshold, ``word`` the number of the passage's first word.  Texts are
    compared as lower-case words.  Items without words and NULL or empty documents match
    nothing; repeated documents are reported as often as they occur.  The index that is
    sent to the executors covers ``index_bytes`` of item texts; a larger benchmark takes
    several passes over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()), ("score", pa.float64()), ("word", pa.int64())])

    def search(shared: Broadcast) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                found = [(doc, item, *leak) for doc, text in texts for item, leak in shared.value.leaks(text).items()]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)

        return rows.mapInArrow(find, "doc_id long, item_id long, overlap double, score double, word long")

    return reduce(DataFrame.unionAll, map(search, _indexes(rows, benchmark, index_bytes)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""

    def clean(rows: DataFrame, shared: Broadcast) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not shared.value.leaks(t) for t in batch["text"].to_pylist()], pa.bool_()))

        return rows.mapInArrow(keep, docs.schema)

    return reduce(clean, _indexes(docs, benchmark, index_bytes), docs)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
