"""Aggregates written in Python whose partial results can be merged.

Grouped pandas functions receive a whole group at once, so a group that holds a third
of all rows must fit one task.  An ``Aggregator`` reduces rows where they are read: each
task keeps one small state per group, and only these states are shuffled and merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

MAX_STATES = 50_000


class Aggregator:
    """A user's aggregate; a state is any small value that can be pickled.

    States are merged in no fixed order.  Methods may change and return the state they get.
    """

    result_type: T.DataType = T.DoubleType()

    def zero(self) -> Any:
        """The state of a group without rows."""
        raise NotImplementedError

    def reduce(self, state: Any, values: pa.Array) -> Any:
        """Add values of one group, NULLs included."""
        raise NotImplementedError

    def merge(self, state: Any, other: Any) -> Any:
        raise NotImplementedError

    def finish(self, state: Any) -> Any:
        """The result, or None for NULL."""
        raise NotImplementedError


def aggregate(rows: DataFrame, keys: Sequence[str], column: str, how: Aggregator, name: str) -> DataFrame:
    """``keys`` and ``name``: the aggregate of ``column`` in each group; NULL keys form groups.

    There is at least one key, of any type but floating-point and nested ones.  A task passes its states on
    when it holds ``MAX_STATES`` of them, so its memory does not grow with the number of
    groups; merging holds one state at a time.
    """
    keys = list(keys)
    names = [f"k{i}" for i in range(len(keys))]
    fields = [T.StructField(n, rows.schema[k].dataType) for n, k in zip(names, keys, strict=True)]
    result = to_arrow_type(how.result_type)

    def table(types: list[pa.DataType], groups: list[tuple], last: str, values: pa.Array) -> pa.RecordBatch:
        columns = [pa.array([g[i] for g in groups], t) for i, t in enumerate(types)]
        return pa.RecordBatch.from_arrays([*columns, values], [*names, last])

    def reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        types: list[pa.DataType] = []

        def flushed() -> pa.RecordBatch:
            batch = table(types, [*states], "state", pa.array(map(pickle.dumps, states.values()), pa.binary()))
            states.clear()
            return batch

        for batch in batches:
            types = [batch.schema.field(n).type for n in names]
            grouped = pa.Table.from_batches([batch]).group_by(names).aggregate([("value", "list")])
            groups = zip(*(grouped[n].to_pylist() for n in names), strict=True)
            for group, values in zip(groups, grouped["value_list"], strict=True):
                states[group] = how.reduce(states[group] if group in states else how.zero(), values.values)
            if len(states) >= MAX_STATES:
                yield flushed()
        if states:
            yield flushed()

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, types = None, None, []
        for batch in batches:
            types = [batch.schema.field(n).type for n in names]
            done, results = [], []
            for group, part in zip(zip(*(batch[n].to_pylist() for n in names), strict=True), batch["state"], strict=True):
                if group == current:
                    state = how.merge(state, pickle.loads(part.as_py()))
                    continue
                if current is not None:
                    done.append(current)
                    results.append(how.finish(state))
                current, state = group, pickle.loads(part.as_py())
            yield table(types, done, "result", pa.array(results, result))
        if current is not None:
            yield table(types, [current], "result", pa.array([how.finish(state)], result))

    source = rows.select(*(F.col(k).alias(n) for k, n in zip(keys, names, strict=True)), F.col(column).alias("value"))
    states = source.mapInArrow(reduced, T.StructType([*fields, T.StructField("state", T.BinaryType())]))
    sorted_states = states.repartition(*names).sortWithinPartitions(*names)
    results = sorted_states.mapInArrow(merged, T.StructType([*fields, T.StructField("result", how.result_type)]))
    return results.toDF(*keys, name)
