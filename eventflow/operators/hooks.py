"""Hooks for user-written functions: scalar maps, table functions, process
functions, running reduces, mergeable aggregates and whole-window functions.

Built-in expressions are the fast path and cover every job of this package;
these hooks exist so that users can plug in logic of their own.  All of
them move data to Python in Arrow batches, never row by row through the
JVM, and none of them gathers a whole key or table into one task unless
the function's own semantics demand it (see :func:`running_reduce`).
"""

from __future__ import annotations

import datetime as dt
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Protocol, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventflow.operators.ranges import RANGE, with_ranges


#: Output rows, or groups with their accumulators, that a task holds before it hands them on.
HELD = 10_000


def _parallelism(df: DataFrame) -> int:
    """Partitions for a Python stage: the shuffle parallelism, fixed so that
    adaptive execution does not merge a CPU-bound stage into a few tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


# --- scalar map -----------------------------------------------------------


def map_values(
    df: DataFrame, fn: Callable[[Any], Any], column: str, out: str, return_type: T.DataType | str
) -> DataFrame:
    """Add ``out = fn(column)`` for every row; a null input stays null.

    ``fn`` takes one Python value and returns one value of ``return_type``.
    It runs as an Arrow-batched Python UDF.
    """

    def call(value):
        return None if value is None else fn(value)

    udf = F.udf(call, returnType=return_type, useArrow=True)
    return df.withColumn(out, udf(F.col(column)))


# --- table function -------------------------------------------------------


def flat_map(
    df: DataFrame,
    fn: Callable[[Any], Iterable[Any]],
    column: str,
    out: str,
    return_type: str,
    keep: Sequence[str],
) -> DataFrame:
    """One output row per value ``fn(column)`` yields, joined to its input row.

    ``fn`` is a generator over one input value; a null input yields nothing.
    It runs as a Python table function in a lateral join.
    """

    class _Emit:
        def eval(self, value):
            if value is None:
                return
            for item in fn(value):
                yield (item,)

    table_fn = F.udtf(_Emit, returnType=f"{out} {return_type}", useArrow=True)
    return df.select(*keep, column).lateralJoin(table_fn(F.col(column).outer())).select(*keep, out)


# --- process function -----------------------------------------------------


@dataclass(frozen=True)
class RecordContext:
    """What a process function may know about the record it sees."""

    partition_id: int
    stage_id: int
    attempt: int


def process_records(
    df: DataFrame,
    fn: Callable[[dict, RecordContext], Iterable[dict | tuple]],
    schema: T.StructType | str,
) -> DataFrame:
    """Call ``fn(record, context)`` for every row; it yields any number of
    output rows (dicts or tuples in ``schema`` order)."""
    out_schema = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
    names = out_schema.fieldNames()
    arrow_schema = to_arrow_schema(out_schema)

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays(
            [pa.array(col, type=field.type) for col, field in zip(columns, arrow_schema)], schema=arrow_schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tc = TaskContext.get()
        ctx = RecordContext(
            tc.partitionId() if tc else 0, tc.stageId() if tc else 0, tc.attemptNumber() if tc else 0
        )
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                for item in fn(record, ctx):
                    rows.append(tuple(item[n] for n in names) if isinstance(item, dict) else item)
                    if len(rows) == HELD:
                        yield batch_of(rows)
                        rows = []
            yield batch_of(rows)

    return df.mapInArrow(run, out_schema)


# --- running reduce -------------------------------------------------------


def running_reduce(
    df: DataFrame,
    fn: Callable[[Any, Any], Any],
    value: str,
    order_by: Sequence[str],
    keys: Sequence[str],
    out: str,
    return_type: str,
    ranges: int | None = None,
) -> DataFrame:
    """Rolling reduce per key in ``order_by`` order: the first value of a key
    seeds its state and every later value is folded in with ``fn(state, v)``.

    ``fn`` must be associative (as a sum, max or concatenation is): the input
    is cut into ordered ranges, each (key, range) is folded in its own task,
    the per-range results are folded in range order into offsets (a table of
    ranges times keys), and each range is folded again seeded by its offset.
    A null key is a key like any other.
    """
    keys = list(keys)
    order_by = list(order_by)
    ranged = with_ranges(df, F.col(order_by[0]), ranges)
    group = [*keys, RANGE]

    def total(key: Tuple, batch: pd.DataFrame) -> pd.DataFrame:
        ordered = batch.sort_values(order_by, kind="stable")
        state = None
        first = True
        for v in ordered[value].tolist():
            state = v if first else fn(state, v)
            first = False
        return pd.DataFrame([(*key, pickle.dumps(state))], columns=[*group, "_total"])

    key_fields = [ranged.schema[k] for k in group]
    total_schema = T.StructType(key_fields + [T.StructField("_total", T.BinaryType())])
    totals = ranged.select(*group, *order_by, value).groupBy(*group).applyInPandas(total, total_schema)

    def offsets(key: Tuple, batch: pd.DataFrame) -> pd.DataFrame:
        ordered = batch.sort_values(RANGE)
        state, seeds = None, []
        for i, blob in enumerate(ordered["_total"].tolist()):
            seeds.append(pickle.dumps(state) if i else None)
            v = pickle.loads(blob)
            state = v if i == 0 else fn(state, v)
        return pd.DataFrame({**{k: ordered[k] for k in group}, "_seed": seeds})

    seed_schema = T.StructType(key_fields + [T.StructField("_seed", T.BinaryType())])
    seeds = totals.groupBy(*keys).applyInPandas(offsets, seed_schema) if keys else (
        totals.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
            lambda k, b: offsets((), b.drop(columns=["_all"])), seed_schema
        )
    )

    result_schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out, T.DataType.fromDDL(return_type))])
    columns = result_schema.fieldNames()

    def fold(key: Tuple, batch: pd.DataFrame) -> pd.DataFrame:
        ordered = batch.sort_values(order_by, kind="stable")
        blob = ordered["_seed"].iloc[0]
        seeded = blob is not None
        state = pickle.loads(blob) if seeded else None
        running = []
        for v in ordered[value].tolist():
            state = fn(state, v) if seeded else v
            seeded = True
            running.append(state)
        ordered = ordered.drop(columns=["_seed"])
        ordered[out] = running
        return ordered[columns]

    # Null keys are keys: compare them as equal.
    named = seeds.select(*[F.col(g).alias(f"_of_{g}") for g in group], "_seed")
    match = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group])
    joined = ranged.join(named, match).drop(*[f"_of_{g}" for g in group])
    return joined.groupBy(*group).applyInPandas(fold, result_schema).drop(RANGE)


# --- mergeable aggregate --------------------------------------------------


class UserAggregate(Protocol):
    """An incremental aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> value``."""

    def create(self) -> Any: ...

    def add(self, acc: Any, row: dict) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> Any: ...


def aggregate_with(
    df: DataFrame,
    agg: UserAggregate,
    group: Column,
    inputs: Sequence[str],
    out: str,
    return_type: str,
) -> DataFrame:
    """Aggregate rows per ``group`` value with a user aggregate; output ``out`` only.

    Each task folds its own rows into one accumulator per group (partial
    step), only those accumulators are shuffled, and each group merges them
    (final step).  A group with many rows therefore moves a handful of
    accumulators, not its rows.
    """
    staged = df.select(group.alias("_group"), *inputs)
    group_type = staged.schema["_group"].dataType
    partial_schema = T.StructType([T.StructField("_group", group_type), T.StructField("_acc", T.BinaryType())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}

        def folded() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"_group": g, "_acc": pickle.dumps(a)} for g, a in accs.items()],
                schema=to_arrow_schema(partial_schema),
            )

        for batch in batches:
            for record in batch.to_pylist():
                g = record.pop("_group")
                acc = accs.get(g)
                accs[g] = agg.add(agg.create() if acc is None else acc, record)
                if len(accs) == HELD:
                    yield folded()
                    accs.clear()
        if accs:
            yield folded()

    partials = staged.mapInArrow(partial, partial_schema)

    out_field = T.StructField(out, T.DataType.fromDDL(return_type))
    out_schema = T.StructType([out_field])
    arrow_out = to_arrow_schema(out_schema)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, current, acc = [], None, None
        started = False
        for batch in batches:
            groups = batch.column("_group").to_pylist()
            accs = batch.column("_acc").to_pylist()
            for g, blob in zip(groups, accs):
                part = pickle.loads(blob)
                if started and g == current:
                    acc = agg.merge(acc, part)
                    continue
                if started:
                    results.append(agg.result(acc))
                current, acc, started = g, part, True
            if len(results) >= HELD:
                yield pa.RecordBatch.from_pylist([{out: r} for r in results], schema=arrow_out)
                results = []
        if started:
            results.append(agg.result(acc))
        if results:
            yield pa.RecordBatch.from_pylist([{out: r} for r in results], schema=arrow_out)

    merged = partials.repartition(_parallelism(df), "_group").sortWithinPartitions("_group")
    return merged.mapInArrow(final, out_schema)


# --- whole-window function ------------------------------------------------


@dataclass(frozen=True)
class TimeWindow:
    """Bounds of a window; ``end`` is exclusive."""

    start: dt.datetime
    end: dt.datetime


def apply_to_windows(
    df: DataFrame,
    fn: Callable[[tuple, TimeWindow, Iterator[pa.RecordBatch]], Iterable[dict]],
    time_col: str,
    size: str,
    schema: T.StructType | str,
    keys: Sequence[str] = (),
    slide: str | None = None,
) -> DataFrame:
    """Call ``fn(key, window, rows)`` once per (key, window) holding rows.

    ``rows`` is an iterator of Arrow record batches holding that window's rows
    (zero-copy slices of the partition's batches), so a window larger than
    memory streams through; ``fn`` yields output rows as dicts keyed by the
    names of ``schema``.  Rows are shuffled by (key, window) and sorted within
    partitions on the JVM side; one Python call handles a whole partition.
    """
    keys = list(keys)
    window = F.window(F.col(time_col), size, slide) if slide else F.window(F.col(time_col), size)
    groups = [f"_key_{k}" for k in keys]
    staged = df.withColumn("_window", window).select(
        *[F.col(k).alias(g) for k, g in zip(keys, groups)], F.col("_window.start").alias("_start"), F.col("_window.end").alias("_end"), *df.columns
    )
    out_schema = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
    arrow_out = to_arrow_schema(out_schema)
    group_cols = [*groups, "_start", "_end"]
    n_keys = len(keys)
    body_cols = list(df.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        produced: list[dict] = []
        for key, pieces in itertools.groupby(_slices(batches, group_cols, body_cols), key=lambda kp: kp[0]):
            bounds = TimeWindow(key[n_keys], key[n_keys + 1])
            produced.extend(fn(tuple(key[:n_keys]), bounds, (piece for _, piece in pieces)))
            if len(produced) >= 10_000:
                yield pa.RecordBatch.from_pylist(produced, schema=arrow_out)
                produced = []
        if produced:
            yield pa.RecordBatch.from_pylist(produced, schema=arrow_out)

    grouped = staged.repartition(_parallelism(df), *group_cols).sortWithinPartitions(*group_cols)
    return grouped.mapInArrow(run, out_schema)


def _slices(batches: Iterator[pa.RecordBatch], group_cols: list[str], body_cols: list[str]):
    """Cut batches sorted by ``group_cols`` into (key, slice) runs of one group.

    Consecutive slices may share a key (a group spanning batches); callers
    merge them with ``itertools.groupby``, which stays lazy.  Boundaries are
    found with vectorized comparisons, one pass per batch.
    """
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in group_cols]
        changed = np.zeros(n, dtype=bool)
        changed[0] = True
        for values in columns:
            if values.dtype.kind == "f":
                same = (values[1:] == values[:-1]) | (np.isnan(values[1:]) & np.isnan(values[:-1]))
            else:
                same = values[1:] == values[:-1]
            changed[1:] |= ~same
        body = batch.select(body_cols)
        starts = np.flatnonzero(changed).tolist() + [n]
        keys = [batch.column(c).take(pa.array(starts[:-1])).to_pylist() for c in group_cols]
        for i, (a, b) in enumerate(zip(starts, starts[1:])):
            yield tuple(k[i] for k in keys), body.slice(a, b - a)
