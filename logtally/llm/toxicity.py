"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs (``1d1ot``), spacing (``i d i o t``) and
repetition (``idiooot``).  Such a spelling is read as the noisy output of a hidden
word: every sign offers the letters it may stand for, and the cheapest path through
this lattice under a letter model of the corpus restores the word.  Plain words have
a lattice of a single path and stay as they are.

The restored text is scored by its strongest evidence.  For every word and word
beginning the labelled documents say how often it occurs in toxic and in other
documents; a logistic model weighs the strongest words of a document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.letters import letter_class, letter_model
from logtally.llm.tables import learning_fold, read_table, saved
from logtally.llm.words import chunks, small_batches

#: Signs that stand for letters.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SEPARATORS = ".-_*~"
OPENING, CLOSING = "([{\"' ", "!?.,;:)]}\"' "
SIGN_BITS = 1.0
JOIN_BITS = 2.0

FOLDS, HELD_OUT = 5, 0
BEGINNINGS = (5, 6, 7)
PRIOR_DOCS = 10.0
STRONGEST = (1, 4, 16)
MAX_FEATURES = 50_000
LEARNING_ROWS = 50_000
COUNTED_AT_ONCE = 300_000
KNOWN_PIECES = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(
    r"[^\W\d_][0-9@$!|+(]+(?:[^\W\d_]|\W*$)|^[0-9@$!|+(]+[^\W\d_]|([^\W\d_])\1\1"
    r"|(?<![^\W_])[^\W\d_](?:[.\-_*~](?:[^\W_]|[@$!|+(])){2,}(?![^\W_])"
)
#: Three or more single letters or signs with white space between them; punctuation may stand around the whole run.
_SPACED = re.compile(r"(?<!\S)[^\w\s]*?((?:[^\W_]|[@$!|+(])(?:\s+(?:[^\W_]|[@$!|+(])){2,})(?=[^\w\s]*(?!\S))")


def restore(text: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word, or of single letters with spaces between them.

    Digits and signs may stand for letters, separators and spaces between letters may be
    dropped, and a letter repeated three times or more may stand for one or two.
    An opening bracket before the word and exclamation marks after it may be mere punctuation.
    """
    slots: list[list[tuple[str, float]]] = []
    start, end = len(text) - len(text.lstrip(OPENING)), len(text.rstrip(CLOSING))
    for match in re.finditer(r"(.)\1*", text, re.DOTALL):
        char, run = match[1], len(match[0])
        if char in LOOK_ALIKES:
            around = char == "(" and match.start() < start or char == "!" and match.start() >= end
            slots += [[(x, SIGN_BITS) for x in LOOK_ALIKES[char]] + [("", 0.0)] * around] * run
        elif char == " " or char in SEPARATORS:
            slots.append([("", JOIN_BITS), (" ", 0.0)])
        elif run > 2:
            slots.append([(char, 0.0), (char * 2, SIGN_BITS)])
        else:
            slots.append([(char * run, 0.0)])
    paths = {(0, 0): (0.0, "")}
    for slot in [*slots, [(" ", 0.0)]]:
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, said) in paths.items():
            for letters, price in slot:
                x, y, total = a, b, cost + price
                for letter in letters:
                    z = letter_class(letter)
                    total += costs[x, y, z]
                    x, y = y, z
                if (x, y) not in reached or total < reached[x, y][0]:
                    reached[x, y] = (total, said + letters)
        paths = reached
    return min(paths.values())[1].strip()


def _pieces(text: str | None) -> set[str]:
    """Distinct lower-case pieces of a text; three or more single letters in a row make one piece."""
    lower = text.lower() if text else ""
    return {*chunks(lower), *(" ".join(run.split()) for run in _SPACED.findall(lower))}


def _word_reader(costs: np.ndarray) -> Callable[[str], list[str]]:
    def words(piece: str) -> list[str]:
        core = piece.strip(".,;:?#%&*\"'") if " " not in piece else piece
        if " " in piece or _DISGUISED.search(core):
            return _WORD.findall(restore(core, costs)) + _WORD.findall(core)
        return _WORD.findall(core)

    return words


def _features(word: str) -> list[str]:
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def _count_features(rows: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """``feature, n``: documents of ``rows`` (column ``words``) that have each feature."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array([*total], pa.string()), pa.array([*total.values()], pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(columns, ["feature", "n"])

        for batch in small_batches(batches):
            for words in batch["words"].to_pylist():
                found = {f for word in words for f in _features(word)}
                total.update(found if among is None else found & among)
                if len(total) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    return rows.select("words").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _as_dict(counts: DataFrame) -> dict[str, int]:
    table = counts.toPandas()
    return dict(zip(table["feature"].tolist(), table["n"].tolist(), strict=True))


def _strengths(weights: Iterable[float]) -> list[float]:
    ordered = sorted(weights, reverse=True)
    return [sum(ordered[:n]) for n in STRONGEST]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull to zero, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, pull = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ beta)
    return beta


class ToxicityModel:
    """Letter costs, feature counts and the weights of the strongest words; made by :func:`learn`."""

    def __init__(self, costs: np.ndarray, counts: dict[str, tuple[int, int]], base: float):
        self.costs, self.counts, self.base, self.beta = costs, counts, base, np.zeros(len(STRONGEST) + 1)

    def weight(self, word: str, toxic: int = 0, other: int = 0) -> float:
        """Log odds of the word's strongest feature against the base rate, without the given number of documents."""
        best = 0.0
        for feature in _features(word):
            if feature in self.counts:
                t, n = self.counts[feature]
                best = max(best, self._odds(t - toxic, n - other))
        return best

    def _odds(self, toxic: int, other: int) -> float:
        odds = (toxic + PRIOR_DOCS * self.base) / (other + PRIOR_DOCS * (1 - self.base))
        return log(odds) - log(self.base / (1 - self.base))

    def scorer(self) -> Callable[[str | None], float]:
        words, known = _word_reader(self.costs), {}
        strength = {feature: s for feature in self.counts if (s := self._odds(*self.counts[feature])) > 0}
        # All features of a longer word begin like the word, which rules most words out at once.
        openings = {feature[: BEGINNINGS[0]] for feature in strength}

        def weight(word: str) -> float:
            if len(word) < BEGINNINGS[0]:
                return strength.get(word + " ", 0.0)
            return max(strength.get(f, 0.0) for f in _features(word)) if word[: BEGINNINGS[0]] in openings else 0.0

        def evidence(piece: str) -> tuple[tuple[str, float], ...] | None:
            if piece not in known:
                if len(known) > KNOWN_PIECES:
                    known.clear()
                found = tuple([(w, s) for w in words(piece) if (s := weight(w)) > 0])
                known[piece] = found or None
            return known[piece]

        def score(text: str | None) -> float:
            groups = set(map(evidence, _pieces(text))) - {None}
            strongest = _strengths(dict(pair for group in groups for pair in group).values())
            return float(1 / (1 + np.exp(-np.clip(self.beta @ [1.0, *strongest], -30, 30))))

        return score


def _calibrate(model: ToxicityModel, rows: DataFrame) -> np.ndarray:
    """Fit the document model on rows ``toxic, words``, each weighed without its own label."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = zip(batch["toxic"].to_pylist(), batch["words"].to_pylist(), strict=True)
            x = [_strengths(shared.value.weight(w, toxic, 1 - toxic) for w in words) for toxic, words in pairs]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(x, pa.list_(pa.float64()))], ["toxic", "x"])

    seen = rows.mapInArrow(weigh, "toxic int, x array<double>").toPandas()
    return _fit(np.array(seen["x"].tolist()), seen["toxic"].to_numpy(dtype=float))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), leaving out the held-out fold.

    The letter model counts all texts.  The classifier is fitted to ``LEARNING_ROWS``
    labelled documents at most, chosen by a hash of their ids, and keeps the
    ``MAX_FEATURES`` most frequent features of toxic ones.  If all labelled rows are
    alike every text scores like them, without any labelled row as not toxic.
    """
    costs = letter_model(docs)
    usable = labels.filter(learning_fold(F.col("doc_id"), FOLDS, HELD_OUT) & F.col("toxic").isin(0, 1))
    known = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_reader(costs)
        for batch in small_batches(batches):
            found = [sorted({w for piece in _pieces(t) for w in words(piece)}) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    # The chosen labels take less than a megabyte, so no text is shuffled for them.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known.limit(LEARNING_ROWS)), "doc_id")
    rows = saved(labelled.select("toxic", "text").mapInArrow(read, "toxic int, words array<string>"))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        model = ToxicityModel(costs, {}, 0.5)
        model.beta[0] = 10.0 if 1 in size else -10.0
        return model
    frequent = _count_features(rows.filter("toxic = 1")).filter("n > 1").orderBy(F.desc("n"), "feature").limit(MAX_FEATURES)
    toxic = _as_dict(frequent)
    other = _as_dict(_count_features(rows.filter("toxic = 0"), frozenset(toxic)))
    model = ToxicityModel(costs, {f: (n, other.get(f, 0)) for f, n in toxic.items()}, size[1] / sum(size.values()))
    # Features that are no commoner in toxic documents never carry weight.
    model.counts = {f: c for f, c in model.counts.items() if c[0] * size[0] > c[1] * size[1]}
    model.beta = _calibrate(model, rows)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; NULL and empty texts have no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in small_batches(batches):
            scores = [score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    rated = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double")
    held_out = F.coalesce(~learning_fold(F.col("doc_id"), FOLDS, HELD_OUT), F.lit(False))
    return rated.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in small_batches(batches):
            yield batch.filter(pa.array([score(t) < 0.5 for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the ``labels`` table."""
    docs = read_table(spark, folder, "documents")
    return toxicity(docs, learn(docs, read_table(spark, folder, "labels")))
