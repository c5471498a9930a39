"""Ordered running aggregates that scale past hot keys.

``prefix_scan`` computes, for every row, an aggregate over the rows of the
same key that come before it (or up to it) in a given order: running sums,
row numbers, running maxima.  It works in three steps:

1. rows are cut into ranges along the order (:mod:`eventflow.operators.ranges`);
2. inside each (key, range) a window function computes the local running value;
3. per (key, range) totals are combined over earlier ranges into an offset
   (a small table: ranges times keys) and joined back.

Only the small offset table is shuffled a second time; the rows move once.
Any associative aggregate works: ``sum``, ``max`` and ``min``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.ranges import RANGE, null_safe_keys, with_ranges

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, offset: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(offset, local)
    return F.least(offset, local)


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[str, Column]],
    keys: Sequence[str] = (),
    strictly_before: bool = False,
    range_value: Column | None = None,
    ranges: int | None = None,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry of ``aggregates``.

    ``aggregates`` maps an output name to ``(kind, expression)`` with kind
    ``sum``, ``max`` or ``min``.  The running value of a row covers rows of
    the same ``keys`` up to and including it in ``order_by`` order, or, with
    ``strictly_before``, rows whose single numeric ``order_by`` column is
    smaller (ties excluded).  ``order_by`` should make rows unique within a
    key unless ``strictly_before`` is used.  A null key is a key like any other.

    Ranges are cut along ``range_value`` (default: the first order column),
    at quantiles taken from ``cuts_from`` when given (see
    :func:`eventflow.operators.ranges.with_ranges`).
    """
    order_by = list(order_by)
    df, keys = null_safe_keys(df, list(keys))
    for kind, _ in aggregates.values():
        if kind not in _AGG:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    if strictly_before and len(order_by) != 1:
        raise ValueError("strictly_before needs exactly one numeric order column")

    value = range_value if range_value is not None else F.col(order_by[0])
    ranged = with_ranges(df, value, ranges, cuts_from=cuts_from)

    local_w = Window.partitionBy(*keys, RANGE).orderBy(*order_by)
    if strictly_before:
        local_w = local_w.rangeBetween(Window.unboundedPreceding, -1)
    else:
        local_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns(
        {f"_local_{name}": _AGG[kind](expr).over(local_w) for name, (kind, expr) in aggregates.items()}
    )

    totals = ranged.groupBy(*keys, RANGE).agg(
        *[_AGG[kind](expr).alias(f"_total_{name}") for name, (kind, expr) in aggregates.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        RANGE,
        *[
            _AGG[kind](F.col(f"_total_{name}")).over(earlier).alias(f"_offset_{name}")
            for name, (kind, _) in aggregates.items()
        ],
    )

    joined = local.join(offsets, on=[*keys, RANGE], how="inner")
    result = joined.withColumns(
        {
            name: _combine(kind, F.col(f"_offset_{name}"), F.col(f"_local_{name}"))
            for name, (kind, _) in aggregates.items()
        }
    )
    helpers = [RANGE, *keys] + [f"_{p}_{name}" for name in aggregates for p in ("local", "offset")]
    return result.drop(*helpers)
