"""Streaming jobs run over a folder of Parquet log files.

Each function starts the job on ``base_dir`` (files named after the table are
read as they land), processes everything available and returns the job's
result so far, windows still open included.  Work, checkpoints and output live
in ``folder``.  Calling a job again with the same folder goes on with it, open
windows too; without one it starts afresh under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.config import job_dir
from eventflow.functions.numbers import fizzbuzz, is_even
from eventflow.operators.hooks import apply_to_windows
from eventflow.operators.words import word_totals
from eventflow.plans.game_log import distinct_events
from eventflow.plans.game_windows import REPORT_LINE, TUMBLE, registrations_aggregate, report_line
from eventflow.sources.tables import load_table, stream_table
from eventflow.streaming.late import run_counting_late
from eventflow.streaming.replay import replayed
from eventflow.streaming.runner import read_parquet_output, run_available, settings, to_parquet
from eventflow.streaming.scans import FIRED, count_trigger_updates, running_sum_updates
from eventflow.streaming.sessions import sessions_so_far
from eventflow.streaming.tables import newest_rows, read_batches
from eventflow.streaming.upserts import CART_CONTENTS, WORD_TOTALS, cart_totals, changed_rows
from eventflow.streaming.window_functions import finished_windows
from eventflow.streaming.windows import windows_so_far, with_event_time

#: Micro-batches of a log that is replayed to find late rows.  The watermark moves once per batch.
SLICES = 12

#: A batch refuses rows by the watermark of the one before, not of the last but one, as a single stateful operator may.
#: Without empty batches the watermark moves alike whether or not the job is stopped in between.
PROMPT_WATERMARK = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "game_events")


def stream_tumbling_registrations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Registrations per 3-second window."""
    folder = folder or job_dir(spark, "stream_tumbling_registrations")
    return windows_so_far(_log(spark, base_dir), folder, "3 seconds").select("window_start", "window_end", "registrations")


def stream_tumbling_rows_by_type(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Events per type per 3-second window."""
    folder = folder or job_dir(spark, "stream_tumbling_rows_by_type")
    counts = windows_so_far(_log(spark, base_dir), folder, "3 seconds", keys=["event_type"])
    return counts.select("event_type", "window_start", "window_end", "events")


def stream_sliding_registrations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Registrations per 3-second window sliding by 1 second."""
    folder = folder or job_dir(spark, "stream_sliding_registrations")
    counts = windows_so_far(_log(spark, base_dir), folder, "3 seconds", "1 second")
    return counts.select("window_start", "window_end", "registrations")


def stream_session_registrations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Unkeyed 1-second-gap sessions with event and registration counts."""
    return sessions_so_far(_log(spark, base_dir), folder or job_dir(spark, "stream_session_registrations"))


def late_data_report(events: DataFrame, folder: str) -> DataFrame:
    """Tumbling 3-second counts per type with a 500 ms watermark over a stream of ``events`` without copies.

    One row per closed window, with the number of late rows dropped since the
    job first ran as ``late_rows_dropped``.
    """
    spark = events.sparkSession
    window = F.window("event_time", "3 seconds").alias("window")
    counts = with_event_time(events).groupBy("event_type", window).agg(F.count("*").alias("events"))
    result = counts.select(
        "event_type", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
    )
    with settings(spark, PROMPT_WATERMARK):
        dropped = run_counting_late(spark, to_parquet(result, folder), f"{folder}/late")
    closed = read_parquet_output(spark, f"{folder}/output", result.schema)
    return closed.withColumn("late_rows_dropped", F.lit(dropped).cast("long"))


def stream_late_data(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Windowed counts with late rows dropped, and the number dropped.

    The log, its copies removed, is replayed in the order of its arrival, in
    SLICES micro-batches.
    """
    folder = folder or job_dir(spark, "stream_late_data")
    events = distinct_events(spark, base_dir, ["seq", "event_type", "event_time"])
    return late_data_report(replayed(events, "seq", folder, SLICES), folder)


def stream_running_sum_by_parity(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Running sum per parity, one row per number, over the numbers as a stream.

    Each micro-batch is scanned on all tasks and seeded with the parity
    totals of the batches before it (see :mod:`eventflow.streaming.scans`).
    """
    folder = folder or job_dir(spark, "stream_running_sum_by_parity")
    numbers = stream_table(spark, base_dir, "number_feed")
    keyed = numbers.where(F.col("n").isNotNull()).select("seq", is_even(F.col("n")).alias("is_even"), "n")
    run_available(running_sum_updates(keyed, "n", ["is_even"], "seq", "running_sum", folder))
    schema = T.StructType([*keyed.schema.fields, T.StructField("running_sum", T.LongType())])
    return read_batches(spark, f"{folder}/output", schema).select(*schema.names)


def stream_count_trigger_registrations(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Cumulative registrations at every 10th distinct event of the log stream,
    each micro-batch counted on all tasks."""
    folder = folder or job_dir(spark, "stream_count_trigger")
    run_available(count_trigger_updates(_log(spark, base_dir), folder))
    return read_batches(spark, f"{folder}/output", FIRED).select(*FIRED.names)


def fizzbuzz_file_sink(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Numbers labelled fizzbuzz, written as UTF-8 lines to part files, read back."""
    folder = folder or job_dir(spark, "fizzbuzz_file_sink")
    numbers = stream_table(spark, base_dir, "number_feed")
    kept = numbers.where(F.col("n").isNotNull() & (fizzbuzz(F.col("n")) == "fizzbuzz"))
    writer = (
        kept.select(F.col("n").cast("string").alias("value"))
        .writeStream.format("text")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .option("path", f"{folder}/output")
    )
    run_available(writer)
    return spark.read.text(f"{folder}/output").select(F.col("value").cast("long").alias("number"))


def word_count_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Word totals over lines arriving as a stream; every micro-batch writes those that changed."""
    folder = folder or job_dir(spark, "word_count_stream")
    totals = word_totals(stream_table(spark, base_dir, "text_lines"))
    run_available(changed_rows(totals, f"{folder}/totals", f"{folder}/checkpoint"))
    return newest_rows(spark, f"{folder}/totals", WORD_TOTALS, ["word"])


def cart_contents(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Net quantity per user and sku, upserted from the cart event stream."""
    folder, keys = folder or job_dir(spark, "cart_contents"), ["user_id", "sku"]
    totals = cart_totals(stream_table(spark, base_dir, "cart_events"))
    run_available(changed_rows(totals, f"{folder}/contents", f"{folder}/checkpoint"))
    return newest_rows(spark, f"{folder}/contents", CART_CONTENTS, keys)


def stream_window_lines_by_type(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """A user function over all events of a type in each 3-second window of the log stream."""
    folder = folder or job_dir(spark, "stream_window_lines_by_type")
    return finished_windows(
        _log(spark, base_dir).select("event_id", "event_type", "event_time"),
        lambda events: apply_to_windows(events, report_line, "event_time", TUMBLE, REPORT_LINE, keys=["event_type"]),
        "event_time", TUMBLE, folder,
    )


def stream_registrations_aggregate(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Registrations per 3-second window of the log stream, counted by a mergeable user aggregate."""
    folder = folder or job_dir(spark, "stream_registrations_aggregate")
    events = _log(spark, base_dir).select("event_id", "event_type", "event_time")
    return finished_windows(events, registrations_aggregate, "event_time", TUMBLE, folder)
