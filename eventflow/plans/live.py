"""Jobs that follow the live game log: a matchmaker and a board of current figures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.config import job_dir
from eventflow.operators.hooks import TimeWindow, apply_to_windows
from eventflow.plans.game_log import is_registration
from eventflow.sources.tables import stream_table
from eventflow.streaming.ingest import valid_events
from eventflow.streaming.runner import run_together
from eventflow.streaming.tables import newest_rows
from eventflow.streaming.upserts import changed_rows
from eventflow.streaming.window_functions import finished_windows

#: Players in a game of each type.
GAME_SIZES = {"OneVsOne": 2, "TwoVsTwo": 4, "ThreeVsThree": 6, "FourVsFour": 8}
LOBBY = "game_type string, window_start timestamp, window_end timestamp, lobby int, player_ids array<string>"


def fill_lobbies(key: tuple, window: TimeWindow, requests: Iterator[pa.RecordBatch]) -> Iterable[dict]:
    """Put the players who ask for a game into full games, first come first served; each player counts once."""
    first: dict[str, tuple] = {}
    for batch in requests:
        for player, *asked in zip(*(batch.column(c).to_pylist() for c in ("player_id", "event_time", "seq", "event_id"))):
            first[player] = min(tuple(asked), first.get(player, tuple(asked)))
    players, size = sorted(first, key=first.get), GAME_SIZES[key[0]]
    for lobby in range(len(players) // size):
        yield {
            "game_type": key[0], "window_start": window.start, "window_end": window.end,
            "lobby": lobby + 1, "player_ids": players[lobby * size : (lobby + 1) * size],
        }


def matchmaking_lobbies(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Full games of players who look for one within the same ten minutes, as the log streams in."""
    log = valid_events(stream_table(spark, base_dir, "game_events")).where(F.col("event_type") == "PlayerIsLookingForAGame")
    return finished_windows(
        log.select("event_id", "seq", "event_time", "game_type", "player_id"),
        lambda requests: apply_to_windows(requests, fill_lobbies, "event_time", "10 minutes", LOBBY, keys=["game_type"]),
        "event_time", "10 minutes", folder or job_dir(spark, "matchmaking_lobbies"),
    )


FIGURE = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("value", T.LongType()),
    ]
)


def board_figures(log: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The board's figures by name, each as a streaming aggregation and its output mode.

    A copy of an event comes right after it, so events are told apart for an hour
    of the log's own clock; by that clock nothing comes late.
    """
    events = log.withWatermark("received_at", "1 hour").dropDuplicatesWithinWatermark(["event_id"])
    no_type, no_window = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    count = F.count("*").alias("value")
    windows = events.where(is_registration()).groupBy(F.window("event_time", "2 seconds", "1 second").alias("window")).agg(count)
    return {
        "events": (events.groupBy().agg(count).select(no_type.alias("event_type"), no_window.alias("window_start"), "value"), "complete"),
        "events_by_type": (events.groupBy("event_type").agg(count).select("event_type", no_window.alias("window_start"), "value"), "update"),
        "busiest_registrations": (
            windows.select(no_type.alias("event_type"), F.col("window.start").alias("window_start"), "value")
            .orderBy(F.desc("value"), "window_start")
            .limit(1),
            "complete",
        ),
    }


def live_game_board(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """All events, events per type and the busiest 2 seconds of registrations, kept current by one job.

    Each figure is an output of its own; if one fails, all stop.
    """
    folder = folder or job_dir(spark, "live_game_board")
    figures = board_figures(stream_table(spark, base_dir, "game_events"))
    run_together(
        [changed_rows(rows, f"{folder}/{name}/rows", f"{folder}/{name}/checkpoint", mode) for name, (rows, mode) in figures.items()]
    )
    boards = []
    for name in figures:
        keys = ["event_type"] if name == "events_by_type" else []
        rows = newest_rows(spark, f"{folder}/{name}/rows", FIGURE, keys).where("value IS NOT NULL")
        boards.append(rows.select(F.lit(name).alias("output"), *FIGURE.names))
    return boards[0].union(boards[1]).union(boards[2])
