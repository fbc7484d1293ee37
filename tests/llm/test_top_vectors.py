import numpy as np

from logtally.llm import top_vectors as tv


def expected(vectors, queries, k):
    rows = []
    for q, v in queries:
        ranked = sorted(((-int(np.dot(v, w)), i) for i, w in vectors if i != q))[:k]
        rows += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    return sorted(rows)


def test_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(tv, "BLOCK_ROWS", 100)
    monkeypatch.setattr(tv, "QUERY_GROUP", 7)
    monkeypatch.setattr(tv, "SCORED", 3)
    rng = np.random.default_rng(3)
    values = rng.integers(-90, 90, (330, 5))
    values[50:120] = values[50]  # many ties
    values[:, 3] = 4
    vectors = [(3 * i, [int(x) for x in v]) for i, v in enumerate(values)]
    frame = spark.createDataFrame(vectors, "vec_id long, v array<int>")
    queries = [x for x in vectors if x[0] % 10 == 0] + [(10_000, [0] * 5)]
    asked = spark.createDataFrame(queries, "vec_id long, v array<int>")
    rows = tv.top_vectors(frame, asked, 5).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, rows)) == expected(vectors, queries, 5)


def test_integer_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [0.25, 1.0]), (3, None), (4, [nan, 0.0]), (5, [None, 1.0]), (6, [inf, 0.0]), (7, [1.0]), (8, []), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = tv.integer_vectors(frame.unionByName(frame.filter("vec_id = 1")))
    assert sorted((r["vec_id"], r["v"]) for r in vectors.collect()) == [(1, [128, -1]), (2, [64, 256]), (7, [256])]
    found = tv.top_vectors(vectors, vectors, 5).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == [(1, 2, 7936), (2, 1, 7936)]
    none = tv.integer_vectors(frame.limit(0))
    assert tv.top_vectors(none, none, 5).count() == 0


def test_large_components_and_several_lengths(spark, monkeypatch):
    """Scores are exact up to 64 bits and in the right order beyond."""
    monkeypatch.setattr(tv, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=3 if i % 3 else 2) * (1e9 if i % 7 == 0 else 1)]) for i in range(90)]
    rows += [(200, [3e38, 1.0]), (201, [-3e38, 1.0])]
    vectors = tv.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    values = {r.vec_id: r.v for r in vectors.collect()}
    assert values[200] == [2**61, 256] and values[201] == [-(2**61), 256]
    expected = []
    for q, v in values.items():
        scores = {i: sum(a * b for a, b in zip(v, w)) for i, w in values.items() if i != q and len(w) == len(v)}
        scores = {i: max(-(2**63), min(2**63 - 1, s)) for i, s in scores.items()}
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:4])]
    found = [tuple(r) for r in tv.top_vectors(vectors, vectors, 4).collect()]
    assert [(q, n, s) for q, n, _, s in sorted(found)] == [(q, n, s) for q, n, _, s in sorted(expected)]
    # Which of several vectors beyond 64 bits comes first is settled by their true scores inside a block.
    inside = [r for r in sorted(found) if abs(r[3]) < 2**63 - 1]
    assert inside == [r for r in sorted(expected) if abs(r[3]) < 2**63 - 1]


def test_queries_are_not_gathered_on_the_driver(spark, capsys):
    vectors = tv.integer_vectors(spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>"))
    tv.top_vectors(vectors, vectors, 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
