"""Time arithmetic that does not depend on the session time zone.

Buckets are computed from microseconds since the Unix epoch, so an hour or
a day is a UTC hour or day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    size = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds (bigint)."""
    return F.unix_millis(later) - F.unix_millis(earlier)
