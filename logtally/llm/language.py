"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to four bytes inside a word.  A byte
is predicted from the longest context in which the language has it; every context
that fails first pays for an escape.  Statistics are frozen after learning, so the
code length of a word is exact and the same wherever it stands, and a text costs the
sum of its words.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import learning_fold, read_table, saved
from logtally.llm.words import WordRows, chunks, small_batches, sums

CONTEXT = 4
#: A node is a number: its length above this bit, its bytes below.
TAG = 8 * (CONTEXT + 1)
MAX_NODES = 200_000
COUNTED_WORDS = 150_000
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


def _positions(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words, each between two spaces; the place of each byte in its word; the word's number."""
    text = [b" " + w.encode() + b" " for w in words]
    sizes = np.fromiter(map(len, text), dtype=np.int64, count=len(text))
    data = np.frombuffer(b"".join(text), np.uint8).astype(np.int64)
    return data, np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(np.arange(len(text)), sizes)


def _bodies(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes up to each end as one number."""
    body = np.zeros(len(ends), np.int64)
    for back in range(length - 1, -1, -1):
        body = body << 8 | data[ends - back]
    return body


def count_contexts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all words of ``docs`` (``lang, text``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter[str]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, total in words.items():
                times = np.fromiter(total.values(), dtype=np.int64, count=len(total))
                data, place, word = _positions([*total])
                for length in range(1, CONTEXT + 2):
                    ends = np.flatnonzero(place >= max(1, length - 1))
                    gram = _bodies(data, ends, length) | length << TAG
                    order = np.argsort(gram)
                    gram, n = gram[order], times[word[ends[order]]]
                    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else []
                    if len(first):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(first)), pa.array(gram[first]), pa.array(np.add.reduceat(n, first))],
                            ["lang", "gram", "n"],
                        )
            words.clear()

        for batch in small_batches(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words[lang].update(chunks(text))
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield from counted()
        yield from counted()

    counts = docs.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class ContextTree:
    """Frozen contexts of one language: bits of each known gram and of each escape."""

    def __init__(self, grams: np.ndarray, times: np.ndarray):
        order = np.argsort(grams)
        self.grams, counts = grams[order], times[order]
        self.bits, self.escapes = np.zeros((2, len(grams)))
        self.root = 0.0
        for length in range(1, CONTEXT + 2):
            here = np.flatnonzero(self.grams >> TAG == length)
            if not len(here):
                break
            body = self.grams[here] & (1 << TAG) - 1
            contexts, group, kinds = np.unique(body >> 8, return_inverse=True, return_counts=True)
            whole = np.bincount(group, counts[here]) + kinds
            self.bits[here] = np.log2(whole[group] / counts[here])
            escape = np.log2(whole / kinds)
            if length == 1:
                self.root = escape[0]
            else:
                at, known = self._find(length - 1, contexts)
                self.escapes[at[known]] = escape[known]

    def _find(self, length: int, body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gram = body | length << TAG
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        return at, self.grams[at] == gram

    def bits_of(self, length: int, body: np.ndarray) -> np.ndarray:
        """Bits of the last of ``length`` bytes after the others; an unknown node escapes to the next shorter one."""
        total, left = np.zeros(len(body)), np.arange(len(body))
        for size in range(length, 0, -1):
            at, known = self._find(size, body)
            total[left[known]] += self.bits[at[known]]
            left, body = left[~known], body[~known]
            if size > 1:
                at, known = self._find(size - 1, body >> 8)
                total[left[known]] += self.escapes[at[known]]
                body = body & (1 << 8 * (size - 1)) - 1
            else:
                total[left] += self.root
        total[left] += 8.0
        return total


class ContextModel:
    """The context trees of all languages, each as large as it would be without the others."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages = sorted(trees)
        self.trees = [trees[lang] for lang in self.languages]

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Exact code length of each word and the space after it, by language."""
        data, place, word = _positions(words)
        bits = np.zeros((len(data), len(self.languages)))
        for length in range(2, CONTEXT + 2):
            ends = np.flatnonzero(place >= length - 1 if length > CONTEXT else place == length - 1)
            body = _bodies(data, ends, length)
            for lang, tree in enumerate(self.trees):
                bits[ends, lang] = tree.bits_of(length, body)
        return sums(bits, np.bincount(word, minlength=len(words)))


def learn_languages(docs: DataFrame, max_nodes: int = MAX_NODES) -> ContextModel:
    """Context trees from all rows of ``docs`` with a language and a text.

    Each language keeps its own ``max_nodes`` most frequent nodes, however large the others are.
    """
    counts = saved(count_contexts(docs.filter("lang IS NOT NULL AND text IS NOT NULL")))
    trees = {}
    for row in counts.select("lang").distinct().collect():
        nodes = counts.filter(F.col("lang") == row["lang"]).orderBy(F.desc("n"), "gram").limit(max_nodes)
        table = nodes.select("gram", "n").toPandas()
        trees[row["lang"]] = ContextTree(table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.float64))
    return ContextModel(trees)


def predict_language(docs: DataFrame, model: ContextModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability of the predicted language if all were equally likely
    before.  A text that is NULL or has no letters is ``und`` with score 0, as is any text
    when nothing was learned; ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = WordRows(model.word_bits)
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            codes, counts = table.lookup(map(chunks, texts) if model.languages else [])
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if len(codes):
                bits = sums(table.rows[codes], counts)
                best = bits.argmin(axis=1)
                odds = np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
                names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
                scores = np.where(lettered, 1 / odds, 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``; every fourth document, by checksum of its id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    learning = learning_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    predicted = predict_language(docs, learn_languages(docs.filter(learning)))
    return predicted.select("doc_id", F.coalesce(~learning, F.lit(False)).alias("held_out"), "lang_pred", "score")
