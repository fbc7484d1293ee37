from collections import Counter, defaultdict
from math import log

from pyspark.sql import functions as F

from logtally.llm.mixing import mixed_documents, mixture

from .helpers import documents, prose


def corpus(spark):
    texts = [prose(i, 10 + i % 7) for i in range(400)]
    return documents(spark, texts).withColumn(
        "source", F.expr("CASE WHEN doc_id < 300 THEN 'big' WHEN doc_id < 380 THEN 'mid' WHEN doc_id < 395 THEN NULL ELSE 'tiny' END")
    )


def test_every_document_is_read_and_none_too_often(spark):
    rows = mixture(corpus(spark), max_repeats=3).collect()
    times = Counter(r["doc_id"] for r in rows)
    assert set(times) == set(range(400))
    assert all(times[i] == 1 for i in range(300))
    read, own = defaultdict(int), defaultdict(int)
    for r in rows:
        read[r["source"]] += r["n_tokens"]
        own[r["source"]] += r["n_tokens"] if r["epoch"] == 0 else 0
    assert 2.5 < read["tiny"] / own["tiny"] <= 3
    weights = {r["source"]: r["weight"] for r in rows}
    budget = read["big"] / weights["big"]
    assert all(0 <= weights[s] * budget - read[s] <= 17 for s in read)  # within one document


def test_entropy_and_budget(spark):
    rows = mixture(corpus(spark), target_entropy=0.9, budget=1000).collect()
    weights = {r["source"]: r["weight"] for r in rows}
    assert abs(-sum(w * log(w) for w in weights.values()) / log(4) - 0.9) < 1e-3
    assert 1000 - 4 * 17 <= sum(r["n_tokens"] for r in rows) <= 1000


def test_mixed_documents_repeat_whole_rows(spark):
    docs = corpus(spark).withColumn("_copy", F.lit("kept"))
    mixed = mixed_documents(docs, max_repeats=2)
    assert mixed.columns == docs.columns
    assert mixed.distinct().count() == 400
    assert 400 < mixed.count() < 800


def test_odd_rows(spark):
    docs = documents(spark, [None, "", " ", "a b c"])
    assert sorted((r["doc_id"], r["n_tokens"]) for r in mixture(docs).collect()) == [(0, 1), (1, 1), (2, 1), (3, 3)]
    assert mixture(docs.limit(0)).count() == 0
