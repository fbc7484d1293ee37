from collections import Counter

from logtally.llm.shards import shard_by_size

from .helpers import documents, prose


def totals(rows):
    size, count = Counter(), Counter()
    for r in rows:
        size[r["shard"]] += r["n_bytes"]
        count[r["shard"]] += 1
    return size, count


def test_shards_fit_and_split_only_where_needed(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + [None, "", prose(1, 2000)]
    docs = documents(spark, texts).selectExpr("*", "1 AS hash", "2 AS shard", "3 AS row")
    rows = shard_by_size(docs, max_bytes=3000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["text"] == texts[r["doc_id"]] and r["n_bytes"] == len((r["text"] or "").encode()) for r in rows)
    size, count = totals(rows)
    assert all(s <= 3000 or count[k] == 1 for k, s in size.items())
    for name in size:  # a shard and what lies beside it would be too large together
        if len(name) > 1:
            assert sum(s for k, s in size.items() if k.startswith(name[:-1])) > 3000


def test_copies_of_one_key_are_spread(spark):
    docs = documents(spark, [prose(7, 20)]).selectExpr("*", "explode(sequence(1, 200)) AS n").drop("n")
    rows = shard_by_size(docs.unionByName(documents(spark, [None, "x"])), max_bytes=2000).collect()
    size, count = totals(rows)
    assert len(rows) == 202
    assert all(s <= 2000 or count[k] == 1 for k, s in size.items())


def test_empty_table(spark):
    assert shard_by_size(documents(spark, ["a"]).limit(0)).count() == 0
