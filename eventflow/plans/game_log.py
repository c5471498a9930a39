"""Shared reading of the game server event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.game import invalid_reason
from eventflow.sources.schemas import GAME_EVENTS, REGISTRATION
from eventflow.sources.tables import load_table


def distinct_events(
    spark: SparkSession, base_dir: str, columns: Sequence[str], timed: bool = True
) -> DataFrame:
    """One row per event_id of the log, keeping ``columns``.

    Redelivered copies are identical rows, so removing them is a plain
    ``distinct`` over the kept columns: a hash aggregation that drops most
    copies inside each task before the shuffle.  With ``timed``, rows without
    an event_time are dropped first (the filter reaches the Parquet scan).
    Columns are pruned before the shuffle.
    """
    cols = list(dict.fromkeys(["event_id", *columns]))
    log = load_table(spark, base_dir, "game_events")
    if timed:
        log = log.where(F.col("event_time").isNotNull())
    return log.select(*cols).distinct()


def raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log as stored, copies included: a cheap source of cut points."""
    return load_table(spark, base_dir, "game_events")


def is_registration() -> Column:
    """True for a registration: the tag exactly as written, case and spaces kept."""
    return F.col("event_type") == F.lit(REGISTRATION)


def registration_flag() -> Column:
    """1 for a registration, else 0 (null tags count as 0)."""
    return F.when(is_registration(), F.lit(1)).otherwise(F.lit(0))


COLUMNS = GAME_EVENTS.fieldNames()


def checked_log(log: DataFrame) -> DataFrame:
    """The log with a ``reason`` column: null for a valid row."""
    return log.withColumn("reason", invalid_reason())


def clean_events(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid rows, one per event_id, source columns unchanged.

    Copies are identical rows, so a ``distinct`` (hash aggregation, combined
    inside each task before the shuffle) removes them.  With ``columns`` only
    those (and event_id) are kept: validation still reads what it needs from
    the scan, but only the kept columns are shuffled.
    """
    kept = COLUMNS if columns is None else list(dict.fromkeys(["event_id", *columns]))
    return checked_log(log).where(F.col("reason").isNull()).select(*kept).distinct()


def quarantined_events(log: DataFrame) -> DataFrame:
    """Invalid rows with the reason they were refused."""
    return checked_log(log).where(F.col("reason").isNotNull())
