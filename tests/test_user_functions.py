"""Aggregates and table functions written in Python."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import types as T

from logtally.operators import aggregator
from logtally.operators.aggregator import Aggregator, aggregate
from logtally.plans.errors import register_stack_frames, stack_frames


class Commonest(Aggregator):
    """The value that occurs most often; the smallest on a tie."""

    result_type = T.LongType()

    def zero(self):
        return Counter()

    def reduce(self, state, values: pa.Array):
        state.update(values.drop_null().to_pylist())
        return state

    def merge(self, state, other):
        return state + other

    def finish(self, state):
        return min(state, key=lambda v: (-state[v], v), default=None)


def test_aggregate_equals_brute_force_on_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(aggregator, "MAX_STATES", 20)
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 40 + [*"abcdefgh", None]), rng.choice([2**60 + 1, 2**60 + 2, None]), rng.choice([1, 2, 3, 4, None])) for _ in range(30_000)]
    rows += [("only nulls", 1, None)]
    groups = defaultdict(list)
    for a, b, v in rows:
        groups[a, b].append(v)
    expected = {k: Commonest().finish(Counter(x for x in v if x is not None)) for k, v in groups.items()}
    frame = spark.createDataFrame(rows, "a string, b long, v long").repartition(9)
    found = aggregate(frame, ["a", "b"], "v", Commonest(), "usual")
    assert found.columns == ["a", "b", "usual"]
    got = found.collect()
    assert len(got) == len(expected) and {(r.a, r.b): r.usual for r in got} == expected
    assert aggregate(frame.limit(0), ["a"], "v", Commonest(), "usual").count() == 0


def test_stack_frames_by_name_in_sql(spark):
    details = ["boom\n  at f.g(A.java:1)\n\tat h(B(2))  \nat broken", "at (x)", "", None, "at f.g(A.java:1)"]
    frame = spark.createDataFrame(list(enumerate(details)), "id int, detail string")
    frame.createOrReplaceTempView("traces")
    register_stack_frames(spark, "frames_of_trace")
    rows = spark.sql("SELECT id, f.* FROM traces, LATERAL frames_of_trace(detail) f").collect()
    assert sorted(map(tuple, rows)) == [(0, 1, "f.g", "A.java:1"), (0, 2, "h", "B(2)"), (1, 1, "", "x"), (4, 1, "f.g", "A.java:1")]
    same = stack_frames(frame).select("position", "function", "file").collect()
    assert sorted(map(tuple, same)) == sorted(tuple(r)[1:] for r in rows)
