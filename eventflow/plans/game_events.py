"""Jobs over the cleaned game event table: ingest, entities, sessions,
game durations, matchmaking, regional activity, lateness and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import job_dir
from eventflow.functions.game import entity_id
from eventflow.functions.time import MICROS_PER_MS, floor_to, millis_between, utc_day
from eventflow.operators.scan import prefix_scan
from eventflow.operators.sessions import sessions
from eventflow.operators.windows import tumbling
from eventflow.plans.game_log import COLUMNS, checked_log, clean_events, quarantined_events
from eventflow.sources.schemas import PLAYER_EVENT_TYPES
from eventflow.sources.tables import load_table, stream_table
from eventflow.streaming.ingest import clean_table, ingest_writer
from eventflow.streaming.runner import run_available


def clean_log(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean event table computed in one batch: valid rows, copies removed,
    optionally only ``columns`` of it (see :func:`clean_events`)."""
    return clean_events(load_table(spark, base_dir, "game_events"), columns)


def ingest_log(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """Run the continuous ingest over everything ``log`` holds now.

    Clean rows land in ``folder/clean`` partitioned by event_date, refused
    rows with their reason in ``folder/quarantine``; the job resumes from its
    checkpoint.  Returns the clean table as read back (source columns only).
    """
    run_available(ingest_writer(checked_log(log), [*COLUMNS, "reason"], folder))
    return clean_table(spark, f"{folder}/clean").select(*COLUMNS)


def game_event_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Ingest the raw log as a stream into a clean table partitioned by event
    date and a quarantine table; return the clean table.  A ``folder`` given
    again resumes the job that was started there."""
    folder = folder or job_dir(spark, "game_event_ingest")
    return ingest_log(spark, stream_table(spark, base_dir, "game_events"), folder)


def game_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid rows of the raw log (every copy) with the reason they were refused."""
    return quarantined_events(load_table(spark, base_dir, "game_events"))


def entity_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity key of every clean event."""
    events = clean_log(spark, base_dir, ["event_type", "game_id", "player_id", "nickname"])
    return events.select("event_id", entity_id().alias("entity_id"))


def player_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-player activity sessions over player events, closed by a 10-minute gap.

    A very active player (a load-test bot) is sessionized across ordered time
    ranges instead of in one task.
    """
    players = clean_log(spark, base_dir, ["event_type", "player_id", "event_time"]).where(
        F.col("event_type").isin(*PLAYER_EVENT_TYPES)
    )
    return sessions(
        players.select("player_id", "event_time"),
        "event_time",
        10 * 60.0,
        [F.count("*").alias("events")],
        keys=["player_id"],
        cuts_from=load_table(spark, base_dir, "game_events").where(F.col("event_type").isin(*PLAYER_EVENT_TYPES)),
    )


def game_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start and finish of every game that has both, and how long it lasted.

    One aggregation per game picks the earliest start row as a whole and the
    earliest finish.  A redelivered copy cannot change them, so the log needs no
    separate dedupe and no join.
    """
    valid = checked_log(load_table(spark, base_dir, "game_events")).where(F.col("reason").isNull())
    games = valid.where(F.col("event_type").isin("GameStarted", "GameFinished"))
    started = F.col("event_type") == "GameStarted"
    finished = F.col("event_type") == "GameFinished"
    start = F.struct("event_time", "game_type", "map_id", "region_id")
    paired = games.groupBy("game_id").agg(
        F.min(F.when(started, start)).alias("start"),
        F.min(F.when(finished, F.col("event_time"))).alias("finished_at"),
    )
    both = paired.where(F.col("start").isNotNull() & F.col("finished_at").isNotNull())
    return both.select(
        "game_id",
        "start.game_type",
        "start.map_id",
        "start.region_id",
        F.col("start.event_time").alias("started_at"),
        "finished_at",
        millis_between(F.col("finished_at"), F.col("start.event_time")).alias("duration_ms"),
    )


def matchmaking_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct players looking for a game, per game type and minute."""
    looking = clean_log(spark, base_dir, ["event_type", "event_time", "game_type", "player_id"]).where(
        F.col("event_type") == "PlayerIsLookingForAGame"
    )
    return tumbling(
        looking,
        "event_time",
        "1 minute",
        [F.count("*").alias("requests"), F.countDistinct("player_id").alias("players")],
        keys=["game_type"],
    )


def games_by_region_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games started and player slots per UTC day, region (trimmed, lower case) and game type."""
    started = clean_log(spark, base_dir, ["event_type", "event_time", "region_id", "game_type", "player_ids"]).where(
        F.col("event_type") == "GameStarted"
    )
    keyed = started.select(
        utc_day(F.col("event_time")).alias("day"),
        F.lower(F.trim(F.col("region_id"))).alias("region_id"),
        "game_type",
        F.size("player_ids").alias("_slots"),
    )
    return keyed.groupBy("day", "region_id", "game_type").agg(
        F.count("*").alias("games"), F.sum("_slots").cast("long").alias("slots")
    )


def lateness_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail arrival delay (received_at - event_time, ms) per UTC hour.

    Quantiles come from mergeable sketches (rank error about 1/accuracy of the
    hour's events), so an hour with many events needs no sort of its delays.
    """
    log = load_table(spark, base_dir, "game_events").where(F.col("event_time").isNotNull())
    events = log.select("event_id", "event_time", "received_at").distinct()
    delays = events.select(
        floor_to(F.col("event_time"), 3600).alias("hour_start"),
        ((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(float(MICROS_PER_MS))).alias("delay_ms"),
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    per_hour = delays.groupBy("hour_start").agg(F.count("*").alias("events"), q.alias("_q"))
    return per_hour.select(
        "hour_start",
        "events",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def approx_distinct_players_hourly(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct active players per UTC hour from HLL sketches.

    Each hour keeps one sketch of 2^lg_k registers (relative error about
    1/sqrt(2^lg_k)), exact while an hour has few players; sketches merge, so
    hours roll up into days without rereading events.  Copies need no dedupe:
    a distinct count ignores them.
    """
    log = load_table(spark, base_dir, "game_events").where(
        F.col("event_time").isNotNull()
        & F.col("player_id").isNotNull()
        & F.col("event_type").isin(*PLAYER_EVENT_TYPES)
    )
    hourly = log.groupBy(floor_to(F.col("event_time"), 3600).alias("hour_start"))
    return hourly.agg(F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k)).cast("double").alias("players"))


def game_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games in progress, per UTC minute in which a game started or finished.

    A game counts as in progress over [started_at, finished_at); only games
    with both a start and a finish take part.  Starts and finishes become +1
    and -1 steps, summed per instant; an unkeyed ordered prefix scan turns the
    steps into the level after each instant, without sorting the whole log in
    one task.  Per minute: starts, finishes, the level when the minute began
    (``in_progress_at_start``) and the highest level reached in it
    (``peak_in_progress``).
    """
    games = game_durations(spark, base_dir)
    steps = games.select(
        F.explode(
            F.array(
                F.struct(F.col("started_at").alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col("finished_at").alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("step")
    ).select("step.*")
    instants = steps.groupBy("ts").agg(
        F.sum("delta").cast("long").alias("delta"),
        F.count_if(F.col("delta") > 0).alias("starts"),
        F.count_if(F.col("delta") < 0).alias("finishes"),
    )
    levels = prefix_scan(
        instants.withColumn("_t", F.unix_micros("ts")),
        order_by=["_t"],
        aggregates={"level": ("sum", F.col("delta"))},
        cuts_from=load_table(spark, base_dir, "game_events")
        .where(F.col("event_time").isNotNull() & F.col("event_type").isin("GameStarted", "GameFinished"))
        .select(F.unix_micros("event_time").alias("_t")),
    )
    per_minute = levels.groupBy(floor_to(F.col("ts"), 60).alias("minute_start")).agg(
        F.sum("starts").cast("long").alias("starts"),
        F.sum("finishes").cast("long").alias("finishes"),
        F.min_by(F.col("level") - F.col("delta"), F.col("_t")).alias("in_progress_at_start"),
        F.max("level").alias("peak_in_progress"),
    )
    return per_minute.select(
        "minute_start",
        "starts",
        "finishes",
        "in_progress_at_start",
        F.greatest("peak_in_progress", "in_progress_at_start").alias("peak_in_progress"),
    )


FUNNEL_MINUTES = 10


def player_event_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration funnel per UTC hour of registration.

    For each registration at time t: did the player come online within
    [t, t + 10 min] (first PlayerOnline at or after t), and did they then look
    for a game by t + 10 min (first PlayerIsLookingForAGame at or after that
    online time)?  One row per hour with registrations: hour_start,
    registrations, went_online, looked_for_game.

    Time is cut into blocks of 10 minutes.  Events are copied to the block
    before their own, so each (player, block) holds all that its registrations
    need, one shuffle suffices, and a very active player is spread over many
    groups.  Only distinct instants are kept, so copies need no dedupe.
    """
    events = checked_log(load_table(spark, base_dir, "game_events")).where(F.col("reason").isNull())
    kind, span = F.col("event_type"), FUNNEL_MINUTES * 60 * 1_000_000
    registered = kind == "PlayerRegistered"
    at = F.unix_micros("event_time")
    block = F.floor(at / span)
    near = events.where(kind.isin("PlayerRegistered", "PlayerOnline", "PlayerIsLookingForAGame")).select(
        "player_id", "event_type", at.alias("t"),
        F.explode(F.when(registered, F.array(block)).otherwise(F.array(block - 1, block))).alias("block"),
    )
    instants = lambda name: F.array_sort(F.collect_set(F.when(kind == name, F.col("t"))))
    grouped = near.groupBy("player_id", "block").agg(
        instants("PlayerRegistered").alias("registered"),
        instants("PlayerOnline").alias("online"),
        instants("PlayerIsLookingForAGame").alias("looking"),
    )
    within = lambda times, start: F.get(F.filter(times, lambda x: x.between(start, F.col("t") + span)), F.lit(0))
    steps = (
        grouped.select(F.explode("registered").alias("t"), "online", "looking")
        .withColumn("came", within("online", F.col("t")))
        .withColumn("looked", within("looking", F.col("came")))
    )
    return steps.groupBy(floor_to(F.timestamp_micros("t"), 3600).alias("hour_start")).agg(
        F.count("*").alias("registrations"),
        F.count("came").alias("went_online"),
        F.count("looked").alias("looked_for_game"),
    )
