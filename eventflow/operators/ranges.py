"""Split an ordered input into contiguous ranges of about equal row count.

Running totals, count triggers, watermarks and sessions all depend on the
order of rows.  A plain ``Window.partitionBy(key).orderBy(order)`` sends a
whole key to one task, and an unkeyed one sends the whole table to one task.
Instead the order column is cut at approximate quantiles: each row gets a
range number that rises with the order, ranges hold similar row counts, and
per-range work runs in parallel.  Only the cut points (one number per range)
reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.config import default_ranges

RANGE = "_range"
_VALUE = "_range_value"


def cut_points(df: DataFrame, value: Column, ranges: int, accuracy: int | None = None) -> list[float]:
    """Approximate ``1/ranges .. (ranges-1)/ranges`` quantiles of ``value``.

    One distributed aggregate with mergeable sketches; the result has at most
    ``ranges - 1`` numbers, so it is safe to bring to the driver.  The sketch's
    rank error (rows / accuracy) is kept at a twentieth of a range or finer,
    so ranges stay even when there are thousands of them.
    """
    if ranges <= 1:
        return []
    if accuracy is None:
        accuracy = max(10_000, 20 * ranges)
    probs = [i / ranges for i in range(1, ranges)]
    row = df.select(F.percentile_approx(value.cast("double"), probs, accuracy).alias("q")).first()
    points = row["q"] if row is not None else None
    return sorted({float(p) for p in (points or []) if p is not None})


def with_ranges(
    df: DataFrame,
    value: Column,
    ranges: int | None = None,
    out: str = RANGE,
    cuts_from: DataFrame | None = None,
) -> DataFrame:
    """Add column ``out``: a range number that never decreases as ``value`` grows.

    ``value`` must be numeric and not null.  Rows with equal ``value`` always
    share a range, so ties in the order never straddle two ranges.

    Cut points only decide how evenly rows spread, never the result, so they
    may come from ``cuts_from``: a cheaper DataFrame with the same column,
    typically the raw scan before a dedupe or a join, which spares the
    quantile pass from recomputing a shuffle.
    """
    n = ranges or default_ranges(df.sparkSession)
    points = cut_points(cuts_from if cuts_from is not None else df, value, n)
    if not points:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + points + [float("inf")]
    staged = df.withColumn(_VALUE, value.cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=_VALUE, outputCol=out, handleInvalid="keep").transform(
        staged
    )
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(_VALUE)


_DEFAULTS = {
    T.StringType: "",
    T.BooleanType: False,
    T.ByteType: 0,
    T.ShortType: 0,
    T.IntegerType: 0,
    T.LongType: 0,
    T.FloatType: 0.0,
    T.DoubleType: 0.0,
    T.DecimalType: 0,
    T.DateType: 0,
    T.TimestampType: 0,
    T.TimestampNTZType: 0,
}


def null_safe_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for ``keys``: an is-null flag and the value with
    nulls replaced by a typed default.  Joining and partitioning on the
    stand-ins keeps rows with null keys (one group per key, null included)
    while the join stays a plain equi-join on already partitioned columns.
    Returns the widened DataFrame and the stand-in column names.
    """
    names: list[str] = []
    for key in keys:
        data_type = df.schema[key].dataType
        default = _DEFAULTS.get(type(data_type))
        if default is None:
            raise ValueError(f"key {key!r} of type {data_type.simpleString()} is not supported")
        if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            filler = F.lit(0).cast("timestamp").cast(data_type)
        else:
            filler = F.lit(default).cast(data_type)
        df = df.withColumns(
            {f"_null_{key}": F.col(key).isNull(), f"_value_{key}": F.coalesce(F.col(key), filler)}
        )
        names += [f"_null_{key}", f"_value_{key}"]
    return df, names
