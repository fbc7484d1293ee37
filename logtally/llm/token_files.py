"""Token ids of a corpus in grammar-compressed shards with random access.

Documents are tokenised, sorted by id and cut into shards of about half a
million tokens.  Inside a shard, pairs of neighbouring ids that occur often are replaced by
new symbols, again and again (Re-Pair), which leaves a short sequence and a list of
rules.  A shard also keeps the number of tokens behind every symbol, so any token
range is decoded without expanding what comes before it.

A shard is one row of a Parquet table:

========== ======= ==================================================================
part       int     number of the id range the shard belongs to, ascending with ids
shard      int     number of the shard within its part
doc_ids    long[]  documents in ascending order
lengths    long[]  tokens of each document, the end id included
first_rule int     symbols from this number on are rules, smaller ones are token ids
rules      binary  two 32-bit little-endian symbols for each rule
spans      binary  32-bit number of tokens behind each rule
symbols    binary  the compressed sequence, 32-bit
========== ======= ==================================================================
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.config import checkpoint_root
from logtally.llm.tables import read_table, saved
from logtally.llm.words import small_batches

END_ID = 1
SHARD_TOKENS = 1 << 19
MIN_COUNT = 16
#: Words that a worker remembers with their tokens.
KNOWN_WORDS = 1_000_000
#: Words given to the tokenizer at once; it keeps much more than ids for each of them.
ENCODED_WORDS = 20_000
#: Text whose distinct words are encoded together, and words whose ids are put in place at once.
TEXT_BYTES = 1 << 25
TAKEN_WORDS = 1 << 19
CLOSING = ".,;:!?#$%&*"
VOCABULARY = "word_bpe_49k.json"

SHARD_SCHEMA = (
    "part int, shard int, doc_ids array<long>, lengths array<long>, first_rule int, "
    "rules binary, spans binary, symbols binary"
)


class WordTokenizer:
    """Encodes texts with a word-level BPE of the ``tokenizers`` library, each distinct word once.

    Its vocabulary drops white space and never merges across it, so the ids of a text
    are those of its words in a row.  Most words are letters with closing signs behind them.
    The library leaves such letters and signs whole and lower-cases them, so they can skip its
    normaliser and split pattern, many in one text: the last id of each is one that ends a word.
    """

    def __init__(self, definition: str):
        # A task has one core, and threads of the library would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

        self.full = Tokenizer.from_str(definition)
        self.full.encode_special_tokens = True
        parts = json.loads(definition)
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": None}))
        self.plain.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.plain.encode_special_tokens = True
        vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for name, i in vocabulary.items() if name.endswith(suffix)]] = True
        self.width = id_width(definition)
        self._forget()

    def _forget(self) -> None:
        """Only the empty word is known."""
        self.known = pa.array([""])
        self.ids = np.empty(0, self.width)
        self.starts, self.lengths = np.zeros((2, 1), np.int64)

    def _learn(self, words: pa.StringArray) -> None:
        ids = [self.ids]
        for start in range(0, len(words), ENCODED_WORDS):
            some = words[start : start + ENCODED_WORDS]
            ids.append(np.array(self.plain.encode_batch_fast([_joined(some)], add_special_tokens=False)[0].ids, self.width))
        self.ids = np.concatenate(ids)
        ends = np.flatnonzero(self.ends_word[self.ids]) + 1
        self.known = pa.concat_arrays([self.known, words])
        self.lengths = np.diff(ends, prepend=[0, 0])
        self.starts = np.append(0, ends) - self.lengths

    def _places(self, words: pa.StringArray) -> np.ndarray:
        """Numbers of normalised words among the known ones."""
        words = words.dictionary_encode()
        if len(fresh := words.dictionary.filter(pc.invert(pc.is_in(words.dictionary, self.known)))):
            if len(self.known) + len(fresh) > KNOWN_WORDS:
                self._forget()
                fresh = words.dictionary.filter(pc.not_equal(words.dictionary, ""))
            self._learn(fresh)
        return pc.index_in(words.dictionary, self.known).to_numpy()[words.indices.to_numpy()]

    def _word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one after the other, and how many each has."""
        # The library lower-cases each letter alone, so a sigma that ends a word is no exception.
        low = unicodedata.normalize("NFC", _joined(words)).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()
        # Only letters that Python knows: Arrow and the library may follow a newer Unicode, and Python would not lower-case those.
        plain = pa.array([word.rstrip(CLOSING).isalpha() for word in low.split(" ")])
        low = pc.split_pattern(pa.array([low]), " ").flatten()
        stems = pc.utf8_rtrim(low, CLOSING)
        closing = pc.replace_substring_regex(low.filter(plain), f"^[^{CLOSING}]+", "")
        places = self._places(pa.concat_arrays([stems.filter(plain), closing])).reshape(2, -1).T

        others = self.full.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [np.array(o.ids, self.width) for o in others]
        plain = plain.to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros((2, len(words), 2), np.int64)
        starts[plain], lengths[plain] = self.starts[places], self.lengths[places]
        lengths[~plain, 0] = [len(o) for o in others]
        starts[~plain, 0] = len(self.ids) + np.cumsum(lengths[~plain, 0]) - lengths[~plain, 0]
        return _taken(np.concatenate([self.ids, *others]), starts.ravel(), lengths.ravel()), lengths.sum(axis=1)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each has; NULL has none."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        cuts = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
        words = words.flatten().dictionary_encode()
        if not len(words):
            return np.empty(0, self.width), np.zeros(len(texts), np.int64)
        ids, lengths = self._word_ids(words.dictionary)
        starts, codes = np.cumsum(lengths) - lengths, words.indices.to_numpy()
        # Parts bound the arrays that hold a value for every id.
        parts = [codes[i : i + TAKEN_WORDS] for i in range(0, len(codes), TAKEN_WORDS)]
        ends = np.append(0, np.cumsum(lengths[codes]))
        return np.concatenate([_taken(ids, starts[p], lengths[p]) for p in parts]), np.diff(ends[cuts])


def _joined(words: pa.StringArray) -> str:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()


def _taken(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with the given starts and lengths, one after the other."""
    ends = np.cumsum(lengths)
    return ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its known words from task to task."""
    return WordTokenizer(definition)


def _grouped(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal pairs side by side, smaller pairs first, and the start of each group."""
    bits, places = int(max(left.max(), right.max())).bit_length(), len(left).bit_length()
    pairs = left.astype(np.uint64) << np.uint64(bits) | right
    if 2 * bits + places <= 64:
        # Sorting numbers that end in their place is faster than sorting places.
        pairs = np.sort(pairs << np.uint64(places) | np.arange(len(pairs), dtype=np.uint64))
        order = (pairs & np.uint64((1 << places) - 1)).astype(np.int64)
        pairs >>= np.uint64(places)
    else:
        order = np.argsort(pairs)
        pairs = pairs[order]
    return order, np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))


def compress(ids: np.ndarray, first_rule: int, min_count: int = MIN_COUNT):
    """Re-Pair: ``(symbols, rules, spans)`` for a sequence of ids below ``first_rule``.

    Each pass replaces all pairs that occur at least ``min_count`` times, from left to
    right where they overlap; the next pass may pair the new symbols again.  It ends when no
    pair is that frequent.  A pass leaves no frequent pair of older symbols, so the next one only
    counts pairs with a new symbol.
    """
    symbols = ids.astype(np.uint32)
    rules, spans = np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    newest = 0
    while len(at := np.flatnonzero((symbols[:-1] >= newest) | (symbols[1:] >= newest))):
        left, right = symbols[at], symbols[at + 1]
        order, starts = _grouped(left, right)
        counts = np.diff(np.append(starts, len(order)))
        often = counts >= min_count
        if not often.any():
            break
        chosen = order[starts[often]]
        made = np.stack([left[chosen], right[chosen]], axis=1)
        rule = np.full(len(at), -1)
        rule[order[np.repeat(often, counts)]] = np.repeat(np.arange(len(made)), counts[often])
        at, rule = at[rule >= 0], rule[rule >= 0]
        # In a run of overlapping pairs every second one is taken, beginning with the first.
        run = np.concatenate([[True], np.diff(at) > 1])
        taken = (at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0
        at, rule = at[taken], rule[taken]
        newest = first_rule + len(rules)
        symbols[at] = newest + rule
        symbols = np.delete(symbols, at + 1)
        behind = np.append(spans, np.uint32(1))[np.where(made >= first_rule, made.astype(np.int64) - first_rule, len(spans))]
        rules, spans = np.concatenate([rules, made]), np.concatenate([spans, behind.sum(axis=1, dtype=np.uint32)])
    return symbols, rules, spans


def decompress(
    symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first_rule: int, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of a shard; only the symbols that cover the range are expanded."""
    reach = np.cumsum(np.where(symbols >= first_rule, np.append(spans, 0)[np.where(symbols >= first_rule, symbols - first_rule, len(spans))], 1))
    total = int(reach[-1]) if len(reach) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.uint32)
    low, high = np.searchsorted(reach, start, "right"), np.searchsorted(reach, stop, "left") + 1
    skipped = int(reach[low - 1]) if low else 0
    ids = symbols[low:high]
    while (compound := ids >= first_rule).any():
        wide = np.repeat(ids, 1 + compound)
        at = np.flatnonzero(compound) + np.arange(int(compound.sum()))
        wide[at], wide[at + 1] = rules[ids[compound] - first_rule].T
        ids = wide
    return ids[start - skipped : stop - skipped]


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about ``TEXT_BYTES`` of text, which bounds the arrays that hold a value for every word."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // TEXT_BYTES, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(ends)), strict=True):
        yield batch.slice(start, stop - start)


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` of each row of ``docs`` (``doc_id, text``): token ids in little-endian binary, two or four bytes each."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        for batch in batches:
            for some in sliced(batch):
                ids, counts = tokenizer.encode(some["text"])
                cuts = np.append(0, np.cumsum(counts)) * ids.itemsize
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([some["doc_id"], binary.cast(pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def id_width(definition: str) -> str:
    return "<u2" if max(json.loads(definition)["model"]["vocab"].values()) < 1 << 16 else "<u4"


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``doc_id, text`` and write the shards to ``path`` in ascending ``doc_id`` order.

    NULL and empty texts have the end id only; rows without ``doc_id`` come first and
    repeated rows stay repeated.  A shard ends once it has ``shard_tokens`` tokens; a
    document, however long, is never divided.  Other columns are ignored.  An empty table
    writes no shards.  Ids are shuffled, not texts.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    first_rule, width = max(end_id, *json.loads(definition)["model"]["vocab"].values()) + 1, id_width(definition)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            symbols, rules, spans = compress(np.concatenate(texts), first_rule)
            row = {
                "part": part, "shard": shard, "doc_ids": keys, "lengths": [len(t) for t in texts], "first_rule": first_rule,
                "rules": rules.astype("<u4").tobytes(), "spans": spans.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
            }
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], [*row])

        for batch in small_batches(batches):
            for key, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                keys.append(key)
                texts.append(np.append(np.frombuffer(ids.as_buffer(), width).astype(np.uint32), np.uint32(end_id)))
                size += len(texts[-1])
                if size >= shard_tokens:
                    yield packed()
                    keys, texts, size, shard = [], [], 0, shard + 1
        if texts:
            yield packed()

    # Ranges are found in a first pass over the ids, which must not encode the texts again.
    ordered = saved(encoded(docs, tokenizer_file)).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Of each shard: the columns ``part, shard, doc_id, offset``, all token ids, and where documents begin and end in them."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i] for name in batch.schema.names}
            rules, spans, symbols = (np.frombuffer(row[k].as_buffer(), "<u4") for k in ("rules", "spans", "symbols"))
            ids = decompress(symbols, rules.reshape(-1, 2), spans, row["first_rule"].as_py())
            cuts = np.append(0, np.cumsum(row["lengths"].values.to_numpy()))
            n = len(cuts) - 1
            yield [pa.repeat(row["part"], n), pa.repeat(row["shard"], n), row["doc_ids"].values, pa.array(cuts[:-1])], ids, cuts


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``part, shard, doc_id, offset, ids`` of each document; ``offset`` counts the shard's tokens before it."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, cuts in _documents(batches):
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*columns, lists], ["part", "shard", "doc_id", "offset", "ids"])

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return files.mapInArrow(decode, "part int, shard int, doc_id long, offset long, ids array<int>")


def token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files at ``path``.

    ``start`` is the number of tokens of all documents before it; the checksum covers
    the document's ids as little-endian 32-bit integers.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, cuts in _documents(batches):
            data = memoryview(ids.astype("<u4"))
            crc = [zlib.crc32(data[a:b]) for a, b in pairwise(cuts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.diff(cuts)), pa.array(crc, pa.int64())],
                ["part", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    shards = files.select("part", "shard", F.expr("aggregate(lengths, 0L, (a, x) -> a + x)").alias("tokens"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    part_starts = parts.select("part", F.coalesce(F.sum("tokens").over(before.orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = shards.withColumn("within", within).join(part_starts, "part").select(
        "part", "shard", (F.col("base") + F.col("within")).alias("base")
    )
    schema = "part int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    return (
        files.mapInArrow(digest, schema)
        .join(starts, ["part", "shard"])
        .select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` under the shared checkpoint folder and describe the files' content.

    ``tokenizer_file`` defaults to the word-level vocabulary in the folder named by ``TOKENIZER_DIR``.
    """
    path = f"{checkpoint_root(spark)}/tokens/{uuid.uuid4().hex}"
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file)
    return token_table(spark, path)
