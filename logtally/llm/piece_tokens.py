"""SentencePiece ids of whole texts by merge rounds over flat arrays, and texts from ids.

A byte-pair model merges neighbouring symbols into the best-ranked piece they form, again
and again.  Here all words of a batch lie in one flat array.  In every round each word
finds its smallest pair rank and merges that pair at all its places, from left to right;
then the array is compacted, and words without a pair that can merge are done.  The ids
equal those of the ``sentencepiece`` library, which is only asked for the list of pieces.

Models are byte-pair models with byte fallback that leave text as it is but for a blank in
front.  Blanks are written as U+2581.  Pieces of several blanks rank last, so they are
made from the blanks that are left at the end.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read_table
from logtally.llm.words import WordRows, small_batches

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
KNOWN_WORDS = 100_000
NONE = np.int32(2**31 - 1)

codecs.register_error("replace_each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end))


class Pieces:
    """Pieces of a model as arrays; a symbol is a piece id or, beyond them, a code point without a piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.count = len(ids)
        names = [library.id_to_piece(i) for i in ids]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        known = {names[i]: i for i in ids if i not in special}
        runs = {len(name): i for name, i in known.items() if name.strip(BLANK) == ""}
        self.blank = runs[1]
        #: The piece of each number of blanks, -1 where there is none.
        self.blanks = np.array([runs.get(n, -1) for n in range(max(runs) + 1)])
        self.first_byte = next(i for i in ids if library.is_byte(i))

        self.symbol_of = np.arange(0x110000, dtype=np.int32) + self.count
        for name, i in known.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        merged = sorted((i for name, i in known.items() if len(name) > 1 and i not in runs.values()), key=lambda i: -library.get_score(i))
        if len({library.get_score(i) for i in merged}) < len(merged):
            raise ValueError("pieces that are no blanks must differ in score")
        self.piece_of = np.array(merged, np.int32)
        rank_of = {i: rank for rank, i in enumerate(merged)}
        pairs, inside = {}, set()
        self.hasty = np.zeros(self.count, bool)
        for rank, i in enumerate(merged):
            name = names[i]
            inside.update(zip(name, name[1:], strict=False))
            for cut in range(1, len(name)):
                halves = [known.get(half, int(self.symbol_of[ord(half)]) if len(half) == 1 else None) for half in (name[:cut], name[cut:])]
                if None not in halves:
                    pairs[halves[0] << 32 | halves[1]] = rank
                    # Such a half can turn into a better piece as soon as it is made.
                    for half in halves:
                        self.hasty[half if rank_of.get(half, -1) > rank else 0] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] + [NONE], np.int32)
        self.spanned = np.array(sorted(ord(a) << 32 | ord(b) for a, b in inside), np.int64)

        texts = [
            bytes([i - self.first_byte]) if library.is_byte(i) else " ⁇ ".encode() if library.is_unknown(i)
            else b"" if i in special else names[i].replace(BLANK, " ").encode()
            for i in ids
        ]
        self.blank_first = np.array([i not in special and names[i].startswith(BLANK) for i in ids])
        self.sizes = np.fromiter(map(len, texts), np.int64, self.count)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(texts), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two symbols form, the best being 0."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        return self.ranks[np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == keys, at, len(self.keys))]

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after every possible merge, and the number left in each word (``sizes`` above 0)."""
        done = np.full(len(symbols), -1, np.int32)
        place, whole = np.arange(len(symbols)), np.cumsum(sizes) - sizes
        rank = np.full(len(symbols), NONE, np.int32)
        if len(symbols) > 1:
            rank[:-1] = self.rank(symbols[:-1], symbols[1:])
        rank[np.cumsum(sizes) - 1] = NONE
        while len(symbols):
            least = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            if (ended := least == NONE).any():
                here = np.repeat(ended, sizes)
                done[place[here]] = symbols[here]
                symbols, rank, place = symbols[~here], rank[~here], place[~here]
                sizes, least = sizes[~ended], least[~ended]
                if not len(symbols):
                    break
            at = self._places(symbols, rank, sizes, least)
            symbols[at] = self.piece_of[rank[at]]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            word_ends = np.cumsum(sizes)
            kept = np.cumsum(left)
            # The last pair of a word had no rank, which now belongs to the merged symbol.
            rank[at] = rank[at + 1]
            symbols, rank, place = symbols[left], rank[left], place[left]
            at = kept[at] - 1
            sizes = np.diff(kept[word_ends - 1], prepend=0)
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            rank[changed] = self.rank(symbols[changed], symbols[changed + 1])
            rank[at[last[at]]] = NONE
        return done[done >= 0], np.add.reduceat(done >= 0, whole, dtype=np.int64) if len(whole) else sizes

    def _places(self, symbols: np.ndarray, rank: np.ndarray, sizes: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Where each word's best pair is merged in this round."""
        at = np.flatnonzero(rank == np.repeat(least, sizes))
        if len(at) == len(sizes):
            return at
        # In a run of overlapping pairs every second one is taken, beginning with the first.
        run = np.concatenate([[True], np.diff(at) > 1])
        at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0]
        piece = self.piece_of[rank[at]]
        word = np.searchsorted(np.cumsum(sizes), at, "right")
        several = np.bincount(word, minlength=len(sizes))[word] > 1
        check = np.flatnonzero(self.hasty[piece] & several)
        if not len(check):
            return at
        # If a merged pair forms a better piece with its neighbour at once, that comes before the word's further pairs.
        edge = np.append(symbols, [-1, -1])
        begins, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes)
        pos, made, owner = at[check], piece[check], word[check]
        after = np.where(pos + 2 < ends[owner], self.rank(made, np.maximum(edge[pos + 2], 0)), NONE)
        joined = at[np.maximum(check - 1, 0)] == pos - 2
        before = np.where(pos > begins[owner], self.rank(np.where(joined, made, edge[pos - 1]), made), NONE)
        better = np.zeros(len(at), np.int64)
        better[check] = np.minimum(after, before) < rank[pos]
        earlier = np.cumsum(better) - better
        first = np.searchsorted(word, word, "left")
        return at[earlier == earlier[first]]


class PieceTokenizer:
    """Encodes and decodes texts; the ids of a word are worked out once and remembered."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.ids = np.empty(0, np.int32)
        self.table = WordRows(self._encode_words, limit=KNOWN_WORDS)

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Start and length of each word's ids in ``self.ids``; a word begins with a blank."""
        if self.table.filled == 0:
            self.ids = np.empty(0, np.int32)
        pieces = self.pieces
        codes = np.frombuffer((BLANK + BLANK.join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        # A word is divided where no piece spans two neighbouring characters.
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(pieces.spanned, pairs), len(pieces.spanned) - 1)
        cut = np.concatenate([[True], pieces.spanned[at] != pairs])
        word_starts = np.cumsum(sizes) - sizes
        cut[word_starts] = True
        starts = np.flatnonzero(cut)
        symbols, counts = pieces.merge(pieces.symbol_of[codes], np.diff(np.append(starts, len(codes))))
        lengths = np.add.reduceat(counts, np.searchsorted(starts, word_starts))
        symbols, lengths = self._with_bytes(symbols, lengths)
        begin = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, symbols])
        return np.stack([begin, lengths], axis=1)

    def _with_bytes(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the pieces of their bytes."""
        strange = np.flatnonzero(symbols >= self.pieces.count)
        if not len(strange):
            return symbols, lengths
        coded = [chr(c).encode() for c in (symbols[strange] - self.pieces.count).tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[strange] = [len(c) for c in coded]
        word = np.repeat(np.arange(len(lengths)), lengths)
        wide = np.repeat(symbols, widths)
        wide[wide >= self.pieces.count] = np.frombuffer(b"".join(coded), np.uint8).astype(np.int32) + self.pieces.first_byte
        return wide, np.bincount(word, widths, len(lengths)).astype(np.int64)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids; NULL and empty texts have none."""
        codes, counts = self.table.lookup(t.replace(BLANK, " ").split(" ") if t else [] for t in texts)
        if not len(codes):
            return [np.empty(0, np.int32) for _ in counts]
        starts, lengths = self.table.rows[codes].T
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return np.split(*self._joined_blanks(ids, cuts))

    def _joined_blanks(self, ids: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Single blanks in a row become the longest pieces of blanks, from the left; texts stay apart at ``cuts``."""
        blank = ids == self.pieces.blank
        begins = blank & np.concatenate([[True], ~blank[:-1]])
        begins[cuts[:-1][cuts[:-1] < len(ids)]] |= blank[cuts[:-1][cuts[:-1] < len(ids)]]
        at = np.flatnonzero(blank)
        if not len(at):
            return ids, cuts[1:-1]
        blanks = self.pieces.blanks
        inside = at - np.maximum.accumulate(np.where(begins[at], at, 0))
        heads = np.flatnonzero(inside % (len(blanks) - 1) == 0)
        for missing in np.flatnonzero(blanks[1:] < 0)[::-1] + 1:
            # A number of blanks without a piece is the next smaller piece and what remains.
            part = np.flatnonzero(blanks[:missing] >= 0)[-1]
            heads = np.sort(np.append(heads, heads[np.diff(heads, append=len(at)) == missing] + part))
        ids[at[heads]] = blanks[np.diff(heads, append=len(at))]
        kept = ~blank
        kept[at[heads]] = True
        return ids[kept], np.concatenate([[0], np.cumsum(kept)])[cuts[1:-1]]

    def decode(self, texts: Sequence[np.ndarray]) -> list[str]:
        """The text of each sequence of ids; bytes that are no UTF-8 become replacement characters."""
        pieces = self.pieces
        ids = np.concatenate([*texts, np.empty(0, np.int32)]).astype(np.int64)
        sizes = pieces.sizes[ids]
        ends = np.cumsum(sizes)
        data = pieces.text[np.repeat(pieces.starts[ids] - ends + sizes, sizes) + np.arange(int(sizes.sum()))].tobytes()
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])].tolist()
        decoded = []
        for ids_, begin, end in zip(texts, cuts, cuts[1:], strict=False):
            # The blank in front is not part of the text.
            begin += bool(pieces.blank_first[next((i for i in ids_.tolist() if pieces.sizes[i]), 0)])
            decoded.append(data[begin:end].decode("utf-8", "replace_each_byte"))
        return decoded


def piece_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: piece ids of every whole text and the text decoded from them.

    NULL and empty texts have no ids and an empty text.  Repeated rows and rows without
    ``doc_id`` stay; other columns are ignored; an empty table gives an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(model.value)
        for batch in small_batches(batches):
            ids = tokenizer.encode(batch["text"].to_pylist())
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)]))
            )
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(tokenizer.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number and checksum of the piece ids of ``documents``, and checksum of the text they decode to.

    ``model_file`` defaults to the piece model in the folder named by ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return piece_ids(read_table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
