"""Phrases whose words stand together more often than chance has it.

Counting follows the stripes pattern.  Every run of words that is followed by others, the
prefix, keys a counter of the words that come next.  Each task keeps stripes of its own
texts; merging them element by element gives, from one table, how often every extension
occurs, how often the prefix itself occurs (the entry with an empty next word) and which
longer phrase holds a shorter one.  A merged stripe is stored one entry a row, so a prefix
that is everywhere takes no more room in a task than any other.

The empty prefix comes first and counts single words.  A phrase can only be frequent if
both runs that are one word shorter are, so each length is counted where a bitmap of the
frequent runs of the last length allows it.  Pairs, by far the most numerous, are first
counted by a short digest, and only those spelled out that can be frequent.  Bitmaps have
a fixed size.  A bit shared by two runs costs some needless counting and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved
from logtally.llm.words import WordRows

MOST_WORDS = 5
MIN_COUNT = 100
FIRST = 2000
UNKNOWN = "und"
KNOWN_WORDS = 100_000
CHUNK_BYTES = 4 << 20
BITMAP_BITS = 26
KEY_BITS = 32
ROW_BITS = 15

#: No UTF-8 text holds this byte, which stands for the end of a piece.
END = b"\xff"
_UPPER = bytes(range(65, 91))
_FOLD = bytes.maketrans(_UPPER + b".,;:!?\n\v\f\r", _UPPER.lower() + END * 10)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _digest(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _folded(total: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Digest of runs of words from that of all but the last and that of the last."""
    mixed = (total ^ digests) * _MIX
    return mixed ^ mixed >> np.uint64(29)


def _bits(runs: np.ndarray, width: int = BITMAP_BITS) -> np.ndarray:
    return (runs * _MIX >> np.uint64(64 - width)).astype(np.int64)


def _marked(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    bits = _bits(runs)
    return bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1


class Stripes:
    """Counts what follows each run of ``length`` words.

    ``frequent`` is a bitmap of the runs that matter, ``longer`` one of those with the next word, if known.
    """

    def __init__(self, length: int, frequent: np.ndarray | None, longer: np.ndarray | None = None):
        self.length, self.frequent, self.longer = length, frequent, longer
        self.table = WordRows(_digest, limit=KNOWN_WORDS)

    def _words(self, langs: list[str], texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number, piece and language of every word, and the names of the languages."""
        codes, counts = self.table.lookup((t or b"").translate(_FOLD).replace(END, b" \xff ").split() + [END] for t in texts)
        names, lang = np.unique(np.array(langs, dtype=object), return_inverse=True)
        ends = codes == self.table.numbers[END]
        return codes[~ends].astype(np.int64), np.cumsum(ends)[~ends], np.repeat(lang, counts)[~ends], names

    @staticmethod
    def _digests(names: np.ndarray) -> np.ndarray:
        return _digest([n.encode() for n in names])

    def _runs(self, codes: np.ndarray, lang: np.ndarray, digests: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """Digest of the ``length`` words from each place."""
        run = digests[lang[at]]
        for step in range(length):
            run = _folded(run, self.table.rows[codes[at + step]])
        return run

    def count_digests(self, langs: list[str], texts: list[bytes | None]) -> pa.RecordBatch:
        """``key, n`` of the runs with their next word, by a digest of 32 bits."""
        codes, piece, lang, names = self._words(langs, texts)
        digests = self._digests(names)
        at = self._starts(codes, piece, lang, digests)
        at = at[self._goes_on(at, at + self.length, piece)]
        keys, n = np.unique(_bits(self._runs(codes, lang, digests, at, self.length + 1), KEY_BITS), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["key", "n"])

    def count(self, langs: list[str], texts: list[bytes | None]) -> pa.RecordBatch:
        """``lang, prefix, next, n`` over the texts; the entry with an empty next word counts the prefix itself."""
        codes, piece, lang, names = self._words(langs, texts)
        words = [*self.table.numbers]
        digests = self._digests(names)
        at = self._starts(codes, piece, lang, digests)
        run = lang[at]
        for step in range(self.length):
            run = np.unique(run, return_inverse=True)[1] << 32 | codes[at + step]
        prefixes, first, run, totals = np.unique(run, return_index=True, return_inverse=True, return_counts=True)
        after = at + self.length
        follows = np.flatnonzero(self._goes_on(at, after, piece))
        if self.longer is not None:
            follows = follows[_marked(self.longer, self._runs(codes, lang, digests, at[follows], self.length + 1))]
        _, pair, n = np.unique(run[follows] << 32 | codes[after[follows]], return_index=True, return_counts=True)
        pair = follows[pair]
        rows = at[np.concatenate([first, pair])]
        values = pa.array(words, pa.binary())
        blank = pa.scalar(b" ", pa.binary())
        parts = [values.take(pa.array(codes[rows + step])) for step in range(self.length)]
        prefix = pc.binary_join_element_wise(*parts, blank) if parts else pa.array([b""] * len(rows), pa.binary())
        following = pa.concat_arrays([pa.array([b""] * len(first), pa.binary()), values.take(pa.array(codes[after[pair]]))])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()).take(pa.array(lang[rows])), prefix.cast(pa.string()), following.cast(pa.string()),
                pa.array(np.concatenate([totals, n]), pa.int64()),
            ],
            ["lang", "prefix", "next", "n"],
        )

    def _starts(self, codes: np.ndarray, piece: np.ndarray, lang: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Where runs begin that lie in one piece and can be frequent."""
        if not self.length:
            return np.arange(len(codes))
        last = max(0, len(codes) - self.length + 1)
        at = np.flatnonzero(piece[:last] == piece[self.length - 1 :][:last])
        return at[_marked(self.frequent, self._runs(codes, lang, digests, at, self.length))]

    def _goes_on(self, at: np.ndarray, after: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether the word after each run is in its piece and ends another run that can be frequent."""
        if not self.length:
            return np.ones(len(at), bool)
        inside = piece[np.minimum(after, len(piece) - 1)] == piece[at]
        return (after < len(piece)) & inside & (np.append(at[1:], -1) == at + 1)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes | None]]]:
    """Languages and texts, some megabytes at a time."""
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            langs.append(lang)
            texts.append(text)
            size += len(text or b"")
            if size >= CHUNK_BYTES:
                yield langs, texts
                langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


def stripes(docs: DataFrame, length: int, frequent: np.ndarray | None, longer: np.ndarray | None = None) -> DataFrame:
    """Merged stripes of all runs of ``length`` words in ``docs`` (``lang, text`` in binary)."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, longer))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = Stripes(length, *shared.value)
        for langs, texts in _chunks(batches):
            yield local.count(langs, texts)

    return docs.mapInArrow(count, "lang string, prefix string, next string, n long").groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))


def _bitmap(bits: DataFrame) -> np.ndarray:
    """The numbers ``bit`` as one bitmap, whose size does not depend on how many there are."""
    row = F.shiftright("bit", ROW_BITS)
    rows = bits.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << ROW_BITS) - 1)).alias("bits"))
    whole = np.zeros((1 << (BITMAP_BITS - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for found in rows.toLocalIterator():
        whole[found["row"]] = np.frombuffer(found["bits"], np.uint8)
    return whole.ravel()


def frequent_runs(runs: DataFrame) -> np.ndarray:
    """Bitmap of runs of words (``lang, phrase``)."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _digest([lang.encode() for lang in batch["lang"].to_pylist()])
            for step in zip(*(p.encode().split(b" ") for p in batch["phrase"].to_pylist()), strict=True):
                total = _folded(total, _digest([*step]))
            yield pa.RecordBatch.from_arrays([pa.array(_bits(total))], ["bit"])

    return _bitmap(runs.select("lang", "phrase").mapInArrow(places, "bit long"))


def possible_pairs(docs: DataFrame, frequent: np.ndarray, min_count: int) -> np.ndarray:
    """Bitmap of pairs of frequent words that may occur ``min_count`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = Stripes(1, shared.value)
        for langs, texts in _chunks(batches):
            yield local.count_digests(langs, texts)

    often = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    return _bitmap(often.select(F.shiftright("key", KEY_BITS - BITMAP_BITS).alias("bit")))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """``lang, prefix, next, n`` of everything that occurs ``min_count`` times, for prefixes of 0 to ``most_words - 1`` words.

    The entry of the empty prefix with an empty next word counts all words of a language, however few.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    levels, frequent = [], None
    for length in range(most_words):
        merged = stripes(rows, length, frequent, possible_pairs(rows, frequent, min_count) if length == 1 else None)
        levels.append(saved(merged.filter((F.col("n") >= min_count) | (F.concat("prefix", "next") == ""))))
        if length + 1 < most_words:
            frequent = frequent_runs(levels[-1].filter("next <> ''").select("lang", F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase")))
    return reduce(DataFrame.unionAll, levels)


def collocations(
    docs: DataFrame, first: int = FIRST, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, held_percent: int = 100
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``first`` best phrases of each language.

    A phrase of 2 to ``most_words`` words occurs ``a`` times, its parts at the weakest cut
    ``l`` and ``r`` times, among ``n`` words; the score is 1000 times its frequency over
    that of the parts side by side.  Phrases are left out if a longer frequent one holds
    ``held_percent`` of their occurrences or more.  Words are separated by blanks and tabs,
    phrases end at punctuation and line ends, and letters A to Z count as lower case.  NULL
    languages are ``und``; NULL and empty texts have no words; repeated rows count each
    time; equal scores are ordered by ``a`` and the phrase.  Other columns are ignored.
    """
    counts = phrase_counts(docs, min_count, most_words)
    occurs = counts.filter("next <> ''").select("lang", F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "n")
    phrases = occurs.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).filter("size(w) > 1")

    part = "array_join(slice(w, i + 1, size), ' ')"
    inner = phrases.filter("size(w) > 2").select("lang", "a", "w", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("size"))
    inner = inner.select("lang", "a", F.explode(F.expr(f"transform(sequence(0, size(w) - size), i -> {part})")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {held_percent} * a")

    cuts = kept.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"), F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("right")
    )
    lefts = occurs.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = occurs.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    words = counts.filter("prefix = '' AND next = ''").select("lang", "n")
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(words, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
