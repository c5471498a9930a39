"""The next row of the same key, without one task per key.

``lead`` over a key sorts all rows of that key in one task.  That suits most
keys.  Rows of the few busy ones are cut into ranges along the order
(:mod:`eventflow.operators.ranges`); each (busy key, range) is handled by
itself, and its last row takes the first row of the key's next range from a
small table of first rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventflow.config import default_ranges
from eventflow.operators.ranges import RANGE, null_safe_keys, with_ranges


def busy_keys(df: DataFrame, key_hash: Column, ranges: int) -> list[int]:
    """Hashes of the keys that hold more than one of ``ranges`` even shares of the rows, so fewer than ``ranges``.

    One distributed aggregate with mergeable sketches, which find every such key.
    """
    tracked = min(1_000_000, max(10_000, 20 * ranges))
    top = F.call_function("approx_top_k", key_hash, F.lit(min(ranges, tracked)), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count("*").alias("rows")).first()
    return [key["item"] for key in found["top"] if key["count"] > found["rows"] / ranges]


def _next_row(values: Sequence[str], within: WindowSpec) -> Column:
    """``values`` of the next row, each on its own, so that no copies of them are shuffled."""
    following = F.struct(*[F.lead(value).over(within).alias(value) for value in values])
    return F.when(F.lead(F.lit(True)).over(within), following)


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    range_value: Column,
    out: str = "next",
    ranges: int | None = None,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add struct ``out``: ``values`` of the key's next row in ``order_by`` order, null for its last row.

    ``range_value`` is a number that rises with the first order column; rows
    must be unique in ``order_by`` within a key.  A null key is a key like any
    other.  ``cuts_from``, a cheaper DataFrame with the same keys and order
    column, tells which keys to cut and where; it never changes the result.
    """
    n = ranges or default_ranges(df.sparkSession)
    source = df if cuts_from is None else cuts_from
    key_hash = F.xxhash64(*keys)
    busy = busy_keys(source, key_hash, n)
    if not busy:
        return df.withColumn(out, _next_row(values, Window.partitionBy(*keys).orderBy(*order_by)))
    is_busy = key_hash.isin(busy)
    df, groups = null_safe_keys(df, list(keys))
    ranged = with_ranges(df, range_value, n, cuts_from=source.where(is_busy))
    ranged = ranged.withColumn(RANGE, F.when(is_busy, F.col(RANGE)).otherwise(0))
    inside = _next_row(values, Window.partitionBy(*groups, RANGE).orderBy(*order_by))
    first = F.min_by(F.struct(*values), F.struct(*order_by)).alias("_first")
    firsts = ranged.where(is_busy).groupBy(*groups, RANGE).agg(first)
    beyond = F.lead("_first").over(Window.partitionBy(*groups).orderBy(RANGE))
    following = firsts.select(*groups, RANGE, beyond.alias("_beyond"))
    # The rows are already dealt and sorted for a merge join, which needs no broadcast.
    joined = ranged.withColumn("_inside", inside).join(following.hint("merge"), [*groups, RANGE], "left")
    return joined.withColumn(out, F.coalesce("_inside", "_beyond")).drop("_inside", "_beyond", RANGE, *groups)
