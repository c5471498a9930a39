"""What players do over time: outcomes of game requests, time online, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import job_dir
from eventflow.functions.time import MICROS_PER_DAY, utc_day
from eventflow.operators.neighbours import with_next
from eventflow.plans.game_log import raw_log
from eventflow.plans.game_events import clean_log
from eventflow.sources.schemas import PLAYER_EVENT_TYPES
from eventflow.sources.tables import stream_table
from eventflow.streaming.activity import activity_updates, report_table
from eventflow.streaming.runner import run_available

REQUEST = "PlayerIsLookingForAGame"
ORDER = ["event_time", "seq", "event_id"]


def _in_time(events: DataFrame, log: DataFrame, values: list[str]) -> DataFrame:
    """Every event with ``values`` of its player's next one; ``log`` holds the same events, copies and invalid ones included."""
    at = F.unix_micros("event_time")
    timed = log.where(F.col("event_time").isNotNull())
    return with_next(events, ["player_id"], ORDER, values, at, cuts_from=timed)


def _request_events(log: DataFrame) -> DataFrame:
    """Requests for a game and what can end them, a row for every player of each."""
    events = log.where(F.col("event_type").isin(REQUEST, "PlayerOffline", "GameStarted"))
    players = F.when(F.col("event_type") == "GameStarted", F.array_distinct("player_ids")).otherwise(F.array("player_id"))
    return events.withColumn("player_id", F.explode(players)).drop("player_ids")


def matchmaking_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What came of every request for a game, and after how long.

    The player's next event decides: a game with them in it started, they asked
    again, or they left; without one they are still waiting.
    """
    columns = [*ORDER, "event_type", "player_id", "player_ids", "game_id", "game_type"]
    events = _request_events(clean_log(spark, base_dir, columns))
    followed = _in_time(events, _request_events(raw_log(spark, base_dir)), ["event_type", "event_time", "game_id"])
    kind = F.col("next.event_type")
    outcome = (
        F.when(kind == "GameStarted", "started").when(kind == REQUEST, "asked_again")
        .when(kind == "PlayerOffline", "left").otherwise("waiting")
    )
    waited = F.unix_micros("next.event_time") - F.unix_micros("event_time")
    return followed.where(F.col("event_type") == REQUEST).select(
        "event_id",
        "player_id",
        "game_type",
        F.col("event_time").alias("requested_at"),
        outcome.alias("outcome"),
        F.when(kind == "GameStarted", F.col("next.game_id")).alias("game_id"),
        F.col("next.event_time").alias("ended_at"),
        F.floor(waited / 1000).alias("wait_ms"),
    )


def player_online_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Milliseconds that each player was online on each UTC day.

    A stay runs from an online event to the player's next online or offline
    event; a stay past midnight counts for each of its days.
    """
    on_or_off = F.col("event_type").isin("PlayerOnline", "PlayerOffline")
    events = clean_log(spark, base_dir, [*ORDER, "event_type", "player_id"]).where(on_or_off)
    stays = _in_time(events, raw_log(spark, base_dir).where(on_or_off), ["event_time"]).where(
        (F.col("event_type") == "PlayerOnline") & F.col("next").isNotNull()
    )
    start, end = F.col("event_time"), F.col("next.event_time")
    days = stays.select(
        "player_id",
        F.unix_micros(start).alias("start"),
        F.unix_micros(end).alias("end"),
        F.explode(F.sequence(utc_day(start), utc_day(end))).alias("day"),
    )
    midnight = F.unix_date("day").cast("long") * MICROS_PER_DAY
    inside = F.least(F.col("end"), midnight + MICROS_PER_DAY) - F.greatest(F.col("start"), midnight)
    online = days.groupBy("player_id", "day").agg(F.sum(inside).alias("micros")).where(F.col("micros") > 0)
    return online.select("player_id", "day", (F.col("micros") / 1000).alias("online_ms"))


def player_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the players who registered on a day, how many were active on each later day.

    Events shrink to one row per player and day inside each task before they
    are shuffled.  Copies of events change nothing, so they need no dedupe.
    """
    events = clean_log(spark, base_dir, ["event_type", "player_id", "event_time"]).where(
        F.col("event_type").isin(*PLAYER_EVENT_TYPES)
    )
    days = events.groupBy("player_id", utc_day(F.col("event_time")).alias("day")).agg(
        F.max(F.col("event_type") == "PlayerRegistered").alias("registered")
    )
    players = days.groupBy("player_id").agg(
        F.min(F.when(F.col("registered"), F.col("day"))).alias("registered_on"), F.collect_set("day").alias("days")
    )
    active = (
        players.where(F.col("registered_on").isNotNull())
        .select("registered_on", F.explode("days").alias("day"))
        .where(F.col("day") >= F.col("registered_on"))
        .groupBy("registered_on", F.date_diff("day", "registered_on").alias("days_after"))
        .agg(F.count("*").alias("active"))
    )
    sizes = active.where(F.col("days_after") == 0).select("registered_on", F.col("active").alias("registered"))
    return active.join(sizes, "registered_on").select("registered_on", "days_after", "registered", "active")


def daily_activity_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Registrations, active players and games per UTC day, kept current as the log streams in.

    Late events correct the day they belong to.  A ``folder`` given again
    resumes the job that was started there.
    """
    folder = folder or job_dir(spark, "daily_activity_report")
    run_available(activity_updates(stream_table(spark, base_dir, "game_events"), folder))
    return report_table(spark, folder)
