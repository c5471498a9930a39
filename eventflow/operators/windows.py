"""Event-time windows: tumbling, sliding, peak search.

Windows are epoch-aligned ``[start, end)`` intervals.  A window exists only
when at least one input row falls in it; gaps are never filled.  The same
functions accept batch and streaming DataFrames (on a stream, set a
watermark first with :func:`eventflow.streaming.windows.with_event_time`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _flatten(grouped: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = [c for c in grouped.columns if c not in keys and c != "window"]
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *measures,
    )


def tumbling(
    df: DataFrame, time_col: str, size: str, aggs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows per key and tumbling window of ``size`` (e.g. ``"3 seconds"``).

    Output: keys, window_start, window_end, then one column per aggregate.
    """
    keys = list(keys)
    grouped = df.groupBy(*keys, F.window(F.col(time_col), size).alias("window")).agg(*aggs)
    return _flatten(grouped, keys)


def sliding(
    df: DataFrame,
    time_col: str,
    size: str,
    slide: str,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows per key and sliding window; each row is in size/slide windows."""
    keys = list(keys)
    grouped = df.groupBy(*keys, F.window(F.col(time_col), size, slide).alias("window")).agg(*aggs)
    return _flatten(grouped, keys)


def peak_windows(windowed: DataFrame, measure: str, k: int = 1) -> DataFrame:
    """The ``k`` windows with the largest ``measure``; ties go to the earliest start.

    A distributed top-k (each task keeps its own best ``k``); empty input gives
    no rows.
    """
    return windowed.orderBy(F.col(measure).desc(), F.col("window_start").asc()).limit(k)


def top_per_window(
    windowed: DataFrame, measure: str, tie_break: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the ``k`` best rows of every window, ranked 1..k by ``measure`` desc.

    Spark limits each window group before the shuffle (group limit), so a
    window with many candidates still moves only ``k`` rows per task.
    """
    w = Window.partitionBy("window_start").orderBy(F.col(measure).desc(), F.col(tie_break).asc())
    ranked = windowed.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k)
