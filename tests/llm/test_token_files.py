import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logtally.llm import token_files
from logtally.llm.token_files import VOCABULARY, WordTokenizer, compress, decompress, read_tokens, token_table, write_tokens

from .helpers import documents, prose

# Odd texts made up for the test.
TEXTS = [
    "The dog's x.. (end). 12ab3 ½", "", None, "ΑΣ. İstanbul éa ﬁ ǅ ß", "한국어 日本語。 a\tb  c\r\nd", "...", "<|endoftext|> x",
    *(prose(i, 300) for i in range(30)),
]


def test_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = documents(spark, TEXTS).selectExpr("*", "1 AS part", "2 AS ids")
    write_tokens(docs, f"{scratch}/tokens", path, shard_tokens=2000)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["ids"] for r in read_tokens(spark, f"{scratch}/tokens").collect()} == expected
    start = 0
    for row in token_table(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = expected[row["doc_id"]]
        assert row.asDict() == {
            "doc_id": row["doc_id"], "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes()),
        }
        start += len(ids)


def test_any_range_is_decoded_alone():
    ids = np.random.default_rng(1).choice([3, 4, 5, 6], 5000, p=[0.6, 0.2, 0.1, 0.1]).astype(np.uint32)
    packed = compress(ids, 10, min_count=5)
    assert len(packed[0]) < len(ids) / 2
    assert np.array_equal(decompress(*packed, 10), ids)
    for a, b in [(0, 1), (17, 18), (100, 999), (4990, 6000), (7, 7)]:
        assert np.array_equal(decompress(*packed, 10, a, b), ids[a:b])
    for short in (ids[:0], ids[:1], ids[:2]):
        assert np.array_equal(decompress(*compress(short, 10, min_count=1), 10), short)


def test_empty_table(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(documents(spark, ["a"]).limit(0), f"{scratch}/none", path)
    assert token_table(spark, f"{scratch}/none").count() == 0


def test_repeated_rows_and_missing_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (4, "x y z"), (4, "x y z"), (4, "")], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/tokens", path)
    rows = token_table(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 4, 4, 4]
    assert sorted(r["n_tokens"] for r in rows) == [1, 2, 3, 4, 4]
    assert [r["start"] for r in rows] == [*np.cumsum([0] + [r["n_tokens"] for r in rows[:-1]])]


class Counted:
    """Passes texts on to a tokenizer and keeps them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, []

    def encode_batch_fast(self, texts, **options):
        self.words += [word for text in texts for word in text.split()]
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_each_word_is_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    plain, full = tokenizer.plain, tokenizer.full
    tokenizer.plain, tokenizer.full = Counted(plain), Counted(full)
    # Letters whose lower case or normal form is special, made up for the test.
    texts = ["Lomi kasab, LOMI. Tu", None, "", "kasab! tu\tLomi,", "ΟΔΟΣ, οδοσ H\u0331a İx \ufb1d \ua7dc. \u1112\u1161\u11ab. 3.5, it's"]

    def check():
        for text in texts * 2:
            ids, counts = tokenizer.encode(pa.array([text, text], pa.string()))
            expected = full.encode(text or "", add_special_tokens=False).ids
            assert ids.tolist() == expected * 2 and counts.tolist() == [len(expected)] * 2

    check()
    words = tokenizer.plain.words
    assert len(words) == len(set(words)) and {"lomi", "kasab", "tu", ",", ".", "!", "οδοσ", "한"} <= set(words)
    # Results stay the same where words have to be forgotten.
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 4)
    check()


def test_compression_does_not_depend_on_the_size_of_symbols():
    ids = np.random.default_rng(2).choice([3, 4, 5, 6], 3000, p=[0.6, 0.2, 0.1, 0.1]).astype(np.uint32)
    small, large = compress(ids, 10), compress(ids + 2**30, 10 + 2**30)
    assert np.array_equal(small[0] + 2**30, large[0]) and np.array_equal(small[1] + 2**30, large[1]) and np.array_equal(small[2], large[2])
