"""Gap-based sessions, keyed or not, without funnelling a key into one task.

A session is a maximal run of rows (per key, in time order) whose
consecutive times are at most ``gap`` apart; exactly ``gap`` apart stays in
the session.  Its start is the first row's time and its end the last row's
time plus ``gap``.

Spark's own ``session_window`` sorts each key in one task (and the whole
table when there is no key).  Here rows are cut into time ranges of about
equal size (:mod:`eventflow.operators.ranges`); each (key, range) finds its
inner session starts, and a small table of per-range first and last times
links sessions across range edges.  A session may span any number of
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.ranges import RANGE, null_safe_keys, with_ranges

_T = "_session_t"
_END = "_session_reach"


def sessions(
    df: DataFrame,
    time_col: str,
    gap_seconds: float,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    ranges: int | None = None,
    cuts_from: DataFrame | None = None,
    last_col: str | None = None,
) -> DataFrame:
    """Group rows into sessions closed by ``gap_seconds`` of silence.

    Rows with a null time are ignored; a null key is a key like any other.  Output: keys,
    session_start, session_end, then one column per aggregate.  Time ranges
    are cut at quantiles of ``time_col`` in ``cuts_from`` when given (a
    cheaper source of the same times, such as the raw scan).

    With ``last_col`` a row stands for an interval from ``time_col`` to
    ``last_col`` (a partial session), and a row joins the session before it
    when it starts within ``gap`` of the latest end seen so far.
    """
    shown = list(keys)
    gap = int(round(gap_seconds * 1_000_000))
    df, keys = null_safe_keys(df, shown)
    timed = df.where(F.col(time_col).isNotNull()).withColumn(_T, F.unix_micros(F.col(time_col)))
    timed = timed.withColumn(_END, F.unix_micros(F.col(last_col)) if last_col else F.col(_T))
    source = None
    if cuts_from is not None:
        source = cuts_from.where(F.col(time_col).isNotNull()).select(F.unix_micros(F.col(time_col)).alias(_T))
    ranged = with_ranges(timed, F.col(_T), ranges, cuts_from=source)

    w = Window.partitionBy(*keys, RANGE).orderBy(_T, _END)
    along = Window.partitionBy(*keys).orderBy(RANGE)
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(_END).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if last_col:
        # An interval from an earlier range may reach past rows of this one,
        # so every row also sees the furthest end of all earlier ranges.
        before = (
            ranged.groupBy(*keys, RANGE)
            .agg(F.max(_END).alias("_range_reach"))
            .select(*keys, RANGE, F.max("_range_reach").over(earlier).alias("_prev_reach"))
        )
        ranged = ranged.join(before, on=[*keys, RANGE], how="inner")
        reach = F.greatest(reach, F.col("_prev_reach"))
        starts = reach.isNull() | ((F.col(_T) - reach) > gap)
    else:
        starts = reach.isNotNull() & ((F.col(_T) - reach) > gap)
    marked = ranged.withColumn("_inner_start", F.when(starts, F.col(_T))).withColumn(
        "_open_start",
        F.max("_inner_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    per_range = marked.groupBy(*keys, RANGE).agg(
        F.min(_T).alias("_first"), F.max(_END).alias("_reach"), F.max("_inner_start").alias("_last_inner")
    )
    linked = (
        per_range.withColumn("_prev_reach_all", F.max("_reach").over(earlier))
        .withColumn(
            "_first_start",
            F.when(
                F.col("_prev_reach_all").isNull() | ((F.col("_first") - F.col("_prev_reach_all")) > gap),
                F.col("_first"),
            ),
        )
        .withColumn("_range_last_start", F.coalesce("_last_inner", "_first_start"))
        .withColumn("_inherited", F.max("_range_last_start").over(earlier))
        .select(*keys, RANGE, F.coalesce("_first_start", "_inherited").alias("_entry_start"))
    )

    assigned = marked.join(linked, on=[*keys, RANGE], how="inner").withColumn(
        "_start", F.coalesce("_open_start", "_entry_start")
    )
    grouped = assigned.groupBy(*keys, "_start").agg(
        *[F.first(k).alias(k) for k in shown], F.max(_END).alias("_end"), *aggs
    )
    measures = [c for c in grouped.columns if c not in keys and c not in shown and c not in ("_start", "_end")]
    return grouped.select(
        *shown,
        F.timestamp_micros(F.col("_start")).alias("session_start"),
        F.timestamp_micros(F.col("_end") + F.lit(gap)).alias("session_end"),
        *measures,
    )
