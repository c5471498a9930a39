"""Arithmetic and labelling expressions on integer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_times(n: Column, factor: int) -> Column:
    """``n * factor`` that fails on bigint overflow instead of wrapping.

    Independent of the session's ANSI setting: an overflow raises an error,
    a null input gives null.
    """
    product = F.try_multiply(n, F.lit(factor))
    return F.when(n.isNotNull() & product.isNull(), F.raise_error(F.lit("bigint overflow"))).otherwise(
        product
    )


def is_even(n: Column) -> Column:
    """True when ``n`` is divisible by 2 (zero and negative even numbers too)."""
    return F.pmod(n, F.lit(2)) == 0


def fizzbuzz(n: Column) -> Column:
    """First-match labels: fizzbuzz (by 3 and 5), fizz (by 3), buzz (by 5),
    else the decimal text of ``n``."""
    return (
        F.when(F.pmod(n, F.lit(15)) == 0, F.lit("fizzbuzz"))
        .when(F.pmod(n, F.lit(3)) == 0, F.lit("fizz"))
        .when(F.pmod(n, F.lit(5)) == 0, F.lit("buzz"))
        .otherwise(n.cast("string"))
    )
