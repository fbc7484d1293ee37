"""A trigram model over letters, learned from a whole corpus.

Letters a-z are told apart, all other letters count as one symbol and everything
else as a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.words import small_batches

SYMBOLS = 28
OTHER_LETTER = 27
_CLASSES = bytes(
    c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else OTHER_LETTER if c >= 0xC0 else 0 for c in range(256)
)
_CONTINUATION = bytes(range(0x80, 0xC0))


def letter_class(char: str) -> int:
    return _CLASSES[char.encode()[0]] if char else 0


def letter_model(docs: DataFrame) -> np.ndarray:
    """Cost in bits of a symbol after two others, as an array ``[before last, last, next]``.

    All texts of ``docs`` are counted; the counts are added up on the executors and the
    driver receives at most ``SYMBOLS ** 3`` sums.  Unseen trigrams count as half a
    sighting, so an empty corpus gives equal costs.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in small_batches(batches):
            joined = b"  ".join(t or b"" for t in batch["text"].to_pylist())
            codes = np.frombuffer(b"\0\0" + joined.translate(_CLASSES, _CONTINUATION), np.uint8).astype(np.int32)
            total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    sums = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(SYMBOLS**3, 0.5)
    counts[sums["gram"].to_numpy(dtype=np.int64)] += sums["n"].to_numpy(dtype=np.float64)
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log2(counts.sum(axis=2, keepdims=True) / counts)
