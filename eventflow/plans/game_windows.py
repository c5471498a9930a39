"""Event-time window jobs over the game server log.

All of them count each event once (redelivered copies removed by event_id),
ignore events without an event_time, and treat a registration as the tag
``PlayerRegistered`` exactly as written.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import job_dir
from eventflow.functions.time import MICROS_PER_MS
from eventflow.operators.hooks import TimeWindow, aggregate_with, apply_to_windows
from eventflow.operators.scan import prefix_scan
from eventflow.operators.sessions import sessions
from eventflow.operators.windows import peak_windows, sliding, tumbling
from eventflow.plans.game_log import distinct_events, is_registration, raw_log, registration_flag
from eventflow.sinks.text import read_lines, write_lines
from eventflow.sources.schemas import REGISTRATION

TUMBLE = "3 seconds"


def tumbling_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per 3-second window; a window with only other events reports 0."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return tumbling(events, "event_time", TUMBLE, [F.count_if(is_registration()).alias("registrations")])


def tumbling_rows_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event_type (as written, null is one group) per 3-second window."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return tumbling(events, "event_time", TUMBLE, [F.count("*").alias("events")], keys=["event_type"])


def tumbling_registrations_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations among each type's events per window: the registration count
    for ``PlayerRegistered`` and 0 for every other type present in the window."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return tumbling(
        events,
        "event_time",
        TUMBLE,
        [F.count_if(is_registration()).alias("registrations")],
        keys=["event_type"],
    )


def sliding_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations in 3-second windows starting every second; each event is in three."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return sliding(
        events, "event_time", "3 seconds", "1 second", [F.count_if(is_registration()).alias("registrations")]
    )


def session_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed sessions over all events, closed by more than 1 second of silence."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return sessions(
        events,
        "event_time",
        1.0,
        [F.count("*").alias("events"), F.sum(registration_flag()).cast("long").alias("registrations")],
        cuts_from=raw_log(spark, base_dir),
    )


def session_registrations_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions built over registration events only (filter first, then sessionize)."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"]).where(is_registration())
    return sessions(
        events,
        "event_time",
        1.0,
        [F.count("*").alias("registrations")],
        cuts_from=raw_log(spark, base_dir).where(is_registration()),
    )


def peak_registration_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2-second window (sliding by 1 second) with most registrations; earliest wins ties."""
    registrations = distinct_events(spark, base_dir, ["event_time", "event_type"]).where(is_registration())
    counted = sliding(registrations, "event_time", "2 seconds", "1 second", [F.count("*").alias("registrations")])
    return peak_windows(counted, "registrations", 1)


def window_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text line per 3-second window: ``Window [S - E]: N registrations`` in epoch ms.

    The lines are written to a text output in the job folder and read back.
    """
    path = f"{job_dir(spark, 'window_report_lines')}/lines"
    lines = report_lines(tumbling_registrations(spark, base_dir))
    write_lines(lines, F.col("line"), path)
    return read_lines(spark, path).select(F.col("value").alias("line"))


REPORT_LINE = "event_type string, window_start timestamp, window_end timestamp, line string"


def report_line(key, window, rows):
    """A user function: gets a type, a window's bounds and all of the type's events in it, and writes a report line."""
    registered = sum(pc.sum(pc.equal(b.column("event_type"), REGISTRATION)).as_py() or 0 for b in rows)
    start, end = (round(t.timestamp() * 1000) for t in (window.start, window.end))
    name = "null" if key[0] is None else key[0]
    text = f"Key: {name}, Window [{start} - {end}]: {registered} registrations"
    yield {"event_type": key[0], "window_start": window.start, "window_end": window.end, "line": text}


def window_lines_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """A report line per event type and 3-second window, written by a user function."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return apply_to_windows(events, report_line, "event_time", TUMBLE, REPORT_LINE, keys=["event_type"])


def report_lines(windowed: DataFrame) -> DataFrame:
    return windowed.select(
        F.format_string(
            "Window [%d - %d]: %d registrations",
            F.unix_millis("window_start"),
            F.unix_millis("window_end"),
            F.col("registrations"),
        ).alias("line")
    )


WATERMARK_DELAY_MS = 500
WINDOW_MS = 3_000


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that a 500 ms out-of-orderness watermark would drop as late.

    Reading the log in seq order, the watermark before an event is the largest
    earlier event_time minus 500 ms; the event is late when the end of its
    3-second window is at or before that watermark.  The running maximum is an
    ordered prefix scan, so no task sees the whole log.
    """
    events = distinct_events(spark, base_dir, ["seq", "event_time"])
    scanned = prefix_scan(
        events.withColumn("_t", F.unix_micros("event_time")),
        order_by=["seq"],
        aggregates={"_max_before": ("max", F.col("_t"))},
        strictly_before=True,
        cuts_from=raw_log(spark, base_dir),
    )
    delay = WATERMARK_DELAY_MS * MICROS_PER_MS
    size = WINDOW_MS * MICROS_PER_MS
    window_end = F.col("_t") - F.pmod(F.col("_t"), F.lit(size)) + F.lit(size)
    watermark = F.col("_max_before") - F.lit(delay)
    late = scanned.where(F.col("_max_before").isNotNull() & (window_end <= watermark))
    return late.select(
        "event_id",
        "seq",
        "event_time",
        F.timestamp_micros(watermark).alias("watermark"),
        F.floor((F.col("_max_before") - F.col("_t")) / F.lit(MICROS_PER_MS)).cast("long").alias("behind_ms"),
    )


FIRE_EVERY = 10


def _numbered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct event (any type, any time) numbered 1, 2, ... in seq order,
    with the running number of registrations."""
    events = distinct_events(spark, base_dir, ["seq", "event_type"], timed=False)
    return prefix_scan(
        events.withColumn("_reg", registration_flag()),
        order_by=["seq", "event_id"],
        aggregates={"events_seen": ("sum", F.lit(1).cast("long")), "registrations": ("sum", F.col("_reg").cast("long"))},
        cuts_from=raw_log(spark, base_dir),
    )


def count_trigger_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """A global window fired every 10th event, never cleared: cumulative registrations."""
    numbered = _numbered_events(spark, base_dir)
    return numbered.where(F.col("events_seen") % FIRE_EVERY == 0).select("events_seen", "registrations")


def count_trigger_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations in consecutive complete blocks of 10 events (window cleared at each firing)."""
    numbered = _numbered_events(spark, base_dir)
    block = F.floor((F.col("events_seen") - 1) / FIRE_EVERY).cast("long") + 1
    blocks = numbered.groupBy(block.alias("block")).agg(
        F.count("*").alias("_size"), F.sum("_reg").cast("long").alias("registrations")
    )
    return blocks.where(F.col("_size") == FIRE_EVERY).select("block", "registrations")


class RegistrationCount:
    """A user's incremental aggregate: starts at 0, adds 1 per registration,
    merges partial counts by addition."""

    def create(self) -> int:
        return 0

    def add(self, acc: int, row: dict) -> int:
        return acc + (1 if row["event_type"] == REGISTRATION else 0)

    def merge(self, a: int, b: int) -> int:
        return a + b

    def result(self, acc: int) -> int:
        return acc


def registrations_aggregate(events: DataFrame) -> DataFrame:
    """Registrations per 3-second window through the mergeable-aggregate hook, without window bounds."""
    window_start = F.window(F.col("event_time"), TUMBLE).start
    return aggregate_with(events, RegistrationCount(), window_start, ["event_type"], "registrations", "bigint")


def tumbling_registrations_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3-second registration count as a mergeable user aggregate."""
    return registrations_aggregate(distinct_events(spark, base_dir, ["event_time", "event_type"]))


def count_registrations(key: tuple, window: TimeWindow, rows):
    """A user's window process function: reads the bounds from its context and
    counts registrations chunk by chunk."""
    n = 0
    for chunk in rows:
        n += pc.sum(pc.equal(chunk.column("event_type"), REGISTRATION)).as_py() or 0
    yield {"window_start": window.start, "window_end": window.end, "registrations": n}


def tumbling_registrations_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 3-second registration count through the whole-window function hook."""
    events = distinct_events(spark, base_dir, ["event_time", "event_type"])
    return apply_to_windows(
        events,
        count_registrations,
        "event_time",
        TUMBLE,
        "window_start timestamp, window_end timestamp, registrations bigint",
    )
