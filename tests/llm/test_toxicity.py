import numpy as np
import pytest

from logtally.llm.letters import letter_model
from logtally.llm.toxicity import learn, restore, toxicity, without_toxic

from .helpers import documents, prose

# Made-up insults and their disguises, for the test only.
INSULTS = ["grobbel", "snarvit", "plokker"]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [prose(i, 60) + (f" {INSULTS[i % 3]}, {INSULTS[(i + 1) % 3]}." if i % 4 == 0 else " fine.") for i in range(400)]
    texts += [prose(900, 50) + " gr0bb3l pl0kk3r", prose(901, 50) + " s n a r v i t", prose(902, 50) + " grobbbbel", None, "", prose(903, 4000)]
    docs = documents(spark, texts).selectExpr("*", "'x' AS score", "0 AS toxic").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)], "doc_id long, toxic int, quality int")
    return docs, labels


def test_restores_disguised_words(corpus):
    costs = letter_model(corpus[0])
    assert restore("gr0bb3l", costs) == "grobbel"
    assert restore("s n a r v i t", costs) == "snarvit"
    assert restore("plokkkkker", costs) in ("plokker", "ploker")
    assert restore("plain", costs) == "plain"


def test_held_out_and_disguised_documents(corpus):
    docs, labels = corpus
    rows = {r["doc_id"]: r for r in toxicity(docs, learn(docs, labels)).collect()}
    assert len(rows) == 406
    held_out = [i for i in range(400) if rows[i]["held_out"]]
    assert 40 < len(held_out) < 120
    assert np.mean([rows[i]["predicted"] == (i % 4 == 0) for i in held_out]) > 0.97
    assert [rows[i]["predicted"] for i in range(400, 406)] == [1, 1, 1, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_filter_and_missing_labels(spark, corpus):
    docs, labels = corpus
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id < 400 AND doc_id % 4 > 0").count() >= 298
    assert kept.filter("doc_id < 400 AND doc_id % 4 = 0").count() <= 2
    assert without_toxic(docs, labels.limit(0)).count() == 406
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_disguises_at_sentence_ends(spark, corpus):
    spellings = ["s n a r v i t.", "s  n a r  v i t", '"s n a r v i t!"', "s n a r v i t !", "(p l 0 k k e r)", "snarvi7", "snarvi7!", "g-r-o-b-b-e-l!", "(g.r.o.b.b.e.l)", "p-l-0-k-k-e-r?"]
    texts = [f"{prose(700 + i, 30)} {x} {prose(800 + i, 20)}" for i, x in enumerate(spellings)]
    texts += [f"{prose(700 + i, 30)} {x} {prose(800 + i, 20)}" for i, x in enumerate(["a b c.", "kalo!", "(milo) 7", "1.2.3"])]
    rows = {r["doc_id"]: r["predicted"] for r in toxicity(documents(spark, texts), learn(*corpus)).collect()}
    assert [rows[i] for i in range(len(texts))] == [1] * len(spellings) + [0] * 4
