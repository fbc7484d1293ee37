import random
import re
from collections import Counter
from math import floor, log

import pytest

from logtally.llm.lexical_search import best_documents

from .helpers import prose


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, best):
    """Every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // length
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)))
            scores += [(-score, doc is None, doc or 0)] if score > 0 else []
        found += [(item, rank, None if last else doc, -s) for rank, (s, last, doc) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize(("signature", "query_bytes"), [(2048, 1 << 20), (64, 900)])
def test_equals_scoring_every_document(spark, signature, query_bytes):
    """Signatures of few bits exclude less and change nothing, as do several passes."""
    rng = random.Random(2)
    docs = [(i, prose(i % 150, rng.randint(1, 60))) for i in range(400)] + [(7000 + i, "KA lo; Mi-mi") for i in range(90)]
    docs += [(None, "ka lo É"), (1, None), (2, ""), (3, "..."), (4, "é É 1٣x"), (5, prose(1, 5000)), (5, prose(1, 5000))]
    items = [(i, prose(i, 25)) for i in range(20)] + [(50, "ka LO mi"), (51, "É?"), (52, "nothing like it"), (53, None), (54, ""), (55, "ka"), (55, "ka")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS score").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")
    found = best_documents(table, asked, 10, query_bytes, signature, block_rows=37).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(docs, items, 10))


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, item_id long, text string"), spark.createDataFrame([(1, 1, "a")], "doc_id long, item_id long, text string")
    assert best_documents(none, one).count() == best_documents(one, none).count() == best_documents(none, none).count() == 0
