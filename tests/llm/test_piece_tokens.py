import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from logtally.llm import piece_tokens
from logtally.llm.piece_tokens import MODEL, PieceTokenizer, document_pieces, piece_ids

from .helpers import documents, prose

# Odd texts made up for the test.
TEXTS = [
    "", None, " ", "  a  b ", "▁x", "a\x00b", "ﬁ ½ é", "<s> </s> <unk> <0x41>", "한국어 日本", "\U0001f600\U0001f700x",
    *(" " * n + "x" + " " * (n // 2) for n in range(1, 50)), "ing" * 3000, "ab" * 999, "\r\n\t x", *(prose(i, 200) for i in range(5)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def test_ids_equal_those_of_the_library(library, monkeypatch):
    monkeypatch.setattr(piece_tokens, "KNOWN_WORDS", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        own = PieceTokenizer(file.read())
    rng = random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    mixed = ["".join(rng.choices(pieces[: rng.choice([60, 600, 30000])], k=rng.randint(1, 30))) for _ in range(5000)]
    for start in range(0, len(mixed), 700):
        texts = mixed[start : start + 700]
        ids = own.encode(texts)
        assert [i.tolist() for i in ids] == library.encode(texts)
        assert own.decode(ids) == texts
    # Any ids can be decoded, also bytes that are no text.
    ids = [[rng.randrange(rng.choice([262, 32000])) for _ in range(rng.randint(0, 8))] for _ in range(3000)]
    assert own.decode([np.array(i, np.int32) for i in ids]) == [library.decode(i) for i in ids]


def test_whole_table(spark, library, scratch):
    docs = documents(spark, TEXTS).selectExpr("*", "1 AS ids", "2 AS decoded")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in document_pieces(spark, scratch).collect()}
    ids = {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert found == {
        i: (len(x), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest(), hashlib.sha256(library.decode(x).encode()).hexdigest())
        for i, x in ids.items()
    }


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.createDataFrame([(None, "a b"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.decoded) for r in piece_ids(docs, path).collect()) == [(0, "a b"), (1, "x"), (1, "x")]
    assert piece_ids(docs.limit(0), path).count() == 0
