"""Unkeyed event-time sessions over a stream, found on all tasks.

Spark's own session windows bring all sessions of an unkeyed stream together in one
task.  Here every micro-batch is handled as a batch job: its events and the sessions
still open are merged by :func:`eventflow.operators.sessions.sessions`, which cuts
them into ranges of time.  A table carries sessions from one batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.sessions import sessions
from eventflow.plans.game_log import registration_flag
from eventflow.streaming.runner import run_available
from eventflow.streaming.tables import after, last_batch, move_mark, read_batch, read_batches, without, write_batch
from eventflow.streaming.windows import DELAY

SESSION = T.StructType(
    [
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("registrations", T.LongType()),
    ]
)
#: Sessions as a micro-batch leaves them.
FOUND = T.StructType([*SESSION, T.StructField("open", T.BooleanType())])
SEEN = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("event_time", T.TimestampType())])


def sessions_so_far(stream: DataFrame, folder: str, gap_seconds: float = 1, delay: str = DELAY) -> DataFrame:
    """Start, end, events and registrations of all closed and open sessions, after all available input.

    Copies of an event count once.  An event older than the watermark is late
    and dropped, even if its session is still open.
    """
    spark, marks, found, seen = stream.sparkSession, f"{folder}/marks", f"{folder}/sessions", f"{folder}/seen"
    gap = F.expr(f"INTERVAL {gap_seconds} seconds")

    def process(batch: DataFrame, number: int) -> None:
        before, now = move_mark(batch, "event_time", delay, marks, number)
        known = read_batch(batch.sparkSession, seen, SEEN, number - 1)
        in_time = batch.where(after(F.col("event_time"), before))
        once = in_time.dropDuplicates(["event_id"])
        if number:
            once = without(once, known, ["event_id"])
        events = once.select(
            F.col("event_time").alias("first"), F.col("event_time").alias("last"),
            F.lit(1).cast("long").alias("events"), F.col("registered").cast("long").alias("registrations"),
        )
        kept = read_batch(batch.sparkSession, found, FOUND, number - 1).where("open").select(
            F.col("session_start").alias("first"), (F.col("session_end") - gap).alias("last"), "events", "registrations"
        )
        merged = sessions(
            events.unionByName(kept), "first", gap_seconds,
            [F.sum("events").alias("events"), F.sum("registrations").alias("registrations")],
            cuts_from=batch.select(F.col("event_time").alias("first")), last_col="last",
        )
        write_batch(merged.withColumn("open", after(F.col("session_end"), now)), found, number)
        # A copy that comes later than this is late itself.
        recent = in_time.select(*SEEN.names).unionByName(known).where(after(F.col("event_time"), now)).distinct()
        write_batch(recent, seen, number)

    events = stream.where(F.col("event_time").isNotNull()).select("event_id", "event_time", registration_flag().alias("registered"))
    run_available(events.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(process))
    last = last_batch(spark, marks)
    return read_batches(spark, found, FOUND).where(~F.col("open") | (F.col("batch") == last)).select(*SESSION.names)
