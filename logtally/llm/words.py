"""Numbering of words inside a Python worker, so that work on a word is done once, not at each occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

WORD_LIMIT = 500_000
AT_ONCE = 50_000
BATCH_ROWS = 512


class _Numbers(dict):
    """Gives each new key the next number and remembers the new keys."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        number = self[word] = len(self)
        return number


def _counted(texts: Iterable[Sequence[str]], counts: list[int]) -> Iterator[Sequence[str]]:
    for words in texts:
        counts.append(len(words))
        yield words


class WordRows:
    """Numeric rows of words: ``describe`` makes the rows of new words, known words are looked up.

    The table starts anew once it holds ``limit`` words, which bounds a worker's memory.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], limit: int = WORD_LIMIT):
        self.describe, self.limit = describe, limit
        self.numbers, self.rows, self.filled = _Numbers(), None, 0

    def lookup(self, texts: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of all words of ``texts``, one after the other, and the number of words of each text."""
        if len(self.numbers) > self.limit:
            self.numbers, self.rows, self.filled = _Numbers(), None, 0
        counts: list[int] = []
        numbers = map(self.numbers.__getitem__, chain.from_iterable(_counted(texts, counts)))
        codes = np.fromiter(numbers, dtype=np.int32)
        if self.numbers.fresh:
            fresh, self.numbers.fresh = self.numbers.fresh, []
            for start in range(0, len(fresh), AT_ONCE):
                self._add(self.describe(fresh[start : start + AT_ONCE]))
        return codes, np.array(counts, dtype=np.int64)

    def _add(self, new: np.ndarray) -> None:
        need = self.filled + len(new)
        if self.rows is None or need > len(self.rows):
            grown = np.zeros((max(2 * self.filled, need), *new.shape[1:]), new.dtype)
            if self.rows is not None:
                grown[: self.filled] = self.rows[: self.filled]
            self.rows = grown
        self.rows[self.filled : need] = new
        self.filled = need


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few hundred at a time, which bounds the arrays that hold a value for every word."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def chunks(text: str | None) -> list[str]:
    """Pieces between spaces and line feeds; two of these in a row give an empty piece."""
    return text.replace("\n", " ").split(" ") if text else []


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given lengths; 0 for an empty run."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
