"""Row-level fan-out: fixed pairs and variable ranges, as built-in generators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_pairs(df: DataFrame, value: Column, keep: list[str]) -> DataFrame:
    """Two rows per non-null ``value``: slot 0 holds it, slot 1 its successor."""
    pairs = F.array(
        F.struct(F.lit(0).alias("slot"), value.alias("value")),
        F.struct(F.lit(1).alias("slot"), (value + F.lit(1)).alias("value")),
    )
    return df.where(value.isNotNull()).select(*keep, F.inline(pairs))


def expand_below(df: DataFrame, n: Column, keep: list[str], out: str = "value") -> DataFrame:
    """One row per integer 1 .. n - 1; ``n`` below 2 or null gives no row.

    The guard matters: ``sequence(1, 0)`` would count down.
    """
    values = F.when(n >= 2, F.sequence(F.lit(1).cast("long"), n - F.lit(1)))
    return df.select(*keep, F.explode(values).alias(out))
