"""A user's own rolling reduce over a stream.

State lives in Spark's state store under the query's checkpoint, so a
restarted query continues from the last committed micro-batch; with an
append-mode file sink every output row is written exactly once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def running_reduce_stream(
    stream: DataFrame,
    fn,
    value: str,
    order_by: str,
    keys: list[str],
    out: str,
    return_type: str,
) -> DataFrame:
    """A user's rolling reduce over a stream: per key, the first value seeds
    the state and each later value is folded in with ``fn(state, value)``, in
    ``order_by`` order within a micro-batch and arrival order across them.
    One output row per input row; the state (pickled) survives restarts.
    """
    fields = [stream.schema[c] for c in [*keys, order_by, value]]
    out_schema = T.StructType(fields + [T.StructField(out, T.DataType.fromDDL(return_type))])

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        acc = pickle.loads(state.get[0]) if state.exists else None
        seeded = state.exists
        rows = pd.concat(list(batches), ignore_index=True).sort_values(order_by, kind="stable")
        running = []
        for v in rows[value].tolist():
            acc = fn(acc, v) if seeded else v
            seeded = True
            running.append(acc)
        state.update((pickle.dumps(acc),))
        rows = rows[[*keys, order_by, value]].copy()
        rows[out] = running
        yield rows

    return stream.select(*keys, order_by, value).groupBy(*keys).applyInPandasWithState(
        update, out_schema, "acc binary", "append", GroupStateTimeout.NoTimeout
    )
