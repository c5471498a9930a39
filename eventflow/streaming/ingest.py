"""Continuous ingest of the raw game server log.

Valid rows go to the clean table, partitioned by UTC event date; invalid rows
go to a quarantine table with the reason.  One query writes both.
A redelivered copy has the event date of its original, so each micro-batch
looks for its event ids only in the folders of the dates that it brings rows
for.  Files may land in any order and however late, and a micro-batch that is
repeated after a crash adds only what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.functions.time import utc_day
from eventflow.plans.game_log import COLUMNS, checked_log
from eventflow.sources.messages import parsed_messages
from eventflow.sources.schemas import GAME_EVENTS
from eventflow.streaming.runner import run_available
from eventflow.streaming.tables import BATCH, exists, without, write_batch

DAY = "event_date"
#: Events of a day that one task writes, about.
PIECE = 250_000
CLEAN = T.StructType([*GAME_EVENTS, T.StructField(DAY, T.DateType())])


def clean_table(spark: SparkSession, path: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The clean events in ``path``, or those of some ``days``, whose folders alone are then listed."""
    folders = [path] if days is None else [f"{path}/{DAY}={day}" for day in days]
    there = [folder for folder in folders if exists(spark, folder)]
    if not there:
        return spark.createDataFrame([], CLEAN)
    return spark.read.schema(CLEAN).option("basePath", path).parquet(*there)


def once_by_day(events: DataFrame, pieces: int) -> DataFrame:
    """``events`` without copies, each day in up to ``pieces`` tasks.

    Rows are shuffled once: copies meet in the piece of their day that is then written as one file.
    """
    dealt = events.withColumn("_piece", F.pmod(F.xxhash64("event_id"), F.lit(pieces)))
    return dealt.repartition(DAY, "_piece").distinct().drop("_piece")


def event_day() -> Column:
    """The day that an event is kept under; without a time it is the first of 1970."""
    return F.coalesce(utc_day(F.col("event_time")), F.lit(dt.date(1970, 1, 1)))


def day_figures(day: Column) -> list[Column]:
    """Aggregates of a micro-batch: its days, and the one with most rows with their number."""
    return [F.collect_set(day).alias("days"), F.call_function("approx_top_k", day, F.lit(1)).alias("largest")]


def add_new_events(batch: DataFrame, path: str, figures: Mapping[str, Any] | None = None) -> list[dt.date]:
    """Add the valid events of a micro-batch that the clean table lacks; returns the days of the batch.

    ``figures`` are its :func:`day_figures`; if they are not given, the batch is read once more for them.
    """
    dated = batch.withColumn(DAY, event_day())
    if figures is None:
        figures = dated.agg(*day_figures(F.col(DAY))).first().asDict()
    days, most = figures["days"], sum(day["count"] for day in figures["largest"])
    if exists(batch.sparkSession, path):
        dated = without(dated, clean_table(batch.sparkSession, path, days), ["event_id"])
    once_by_day(dated, most // PIECE + 1).write.mode("append").partitionBy(DAY).parquet(path)
    return days


def valid_events(log: DataFrame) -> DataFrame:
    """Valid rows of the log, copies included."""
    return checked_log(log).where(F.col("reason").isNull()).select(*COLUMNS)


def ingest_writer(checked: DataFrame, refused: list[str], folder: str) -> DataStreamWriter:
    """Write each valid event of ``checked`` once to ``folder/clean``, and columns ``refused`` of others to ``folder/quarantine``.

    ``checked`` has a ``reason`` column, null for valid rows.  The days of the
    valid ones are counted while the others are written.
    """
    is_valid = F.col("reason").isNull()

    def process(batch: DataFrame, number: int) -> None:
        seen, counted = Observation(), batch
        # A repeated micro-batch is compared with what is there; Spark may plan that without the counts.
        repeated = exists(batch.sparkSession, f"{folder}/quarantine/{BATCH}={number}")
        if not repeated:
            counted = batch.observe(seen, *day_figures(F.when(is_valid, event_day())))
        write_batch(counted.where(~is_valid).select(*refused), f"{folder}/quarantine", number)
        figures = None if repeated else seen.get
        add_new_events(batch.where(is_valid).select(*COLUMNS), f"{folder}/clean", figures)

    return checked.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoints/clean")


def ingest_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Load all JSON messages that the stream ``messages`` (value) holds now; return every event loaded so far.

    Invalid messages go to ``folder/quarantine`` with their text and a reason.
    """
    run_available(ingest_writer(parsed_messages(messages), ["message", "reason"], folder))
    return clean_table(messages.sparkSession, f"{folder}/clean").select(*COLUMNS)
