"""A report with one row per day, corrected by every micro-batch of the log.

A micro-batch adds its new events to the clean table and then counts the days
it brought rows for anew, from that table.  A repeated batch thus gives the same
rows.  Each batch reads its days once more, so let batches be few (an hour of
the log, say) where days are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.sources.schemas import PLAYER_EVENT_TYPES
from eventflow.streaming.ingest import DAY, add_new_events, clean_table, valid_events
from eventflow.streaming.tables import newest_rows, write_batch

#: Counted event type of each column but active_players.
COUNTS = {
    "registrations": "PlayerRegistered",
    "game_requests": "PlayerIsLookingForAGame",
    "games_started": "GameStarted",
    "games_finished": "GameFinished",
}
MEASURES = ["registrations", "active_players", "game_requests", "games_started", "games_finished"]
REPORT = T.StructType([T.StructField("day", T.DateType()), *[T.StructField(m, T.LongType()) for m in MEASURES]])


def report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The report as it is now."""
    return newest_rows(spark, f"{folder}/report", REPORT, ["day"])


def daily_counts(events: DataFrame) -> DataFrame:
    """The report of clean ``events``.  Players are counted after one row per day, type and player is left."""
    active = F.when(F.col("event_type").isin(*PLAYER_EVENT_TYPES), F.col("player_id"))
    pairs = events.groupBy(F.col(DAY).alias("day"), "event_type", active.alias("player")).agg(F.count("*").alias("n"))
    counts = {
        name: F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("n"))), F.lit(0)) for name, kind in COUNTS.items()
    } | {"active_players": F.count_distinct("player")}
    return pairs.groupBy("day").agg(*[counts[m].cast("long").alias(m) for m in MEASURES])


def activity_updates(log: DataFrame, folder: str) -> DataStreamWriter:
    """Keep the daily report below ``folder`` up to date with ``log``."""

    def process(batch: DataFrame, number: int) -> None:
        days = add_new_events(batch, f"{folder}/events")
        events = clean_table(log.sparkSession, f"{folder}/events", days)
        write_batch(daily_counts(events), f"{folder}/report", number)

    return valid_events(log).writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")
