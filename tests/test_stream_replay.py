"""Stream jobs called while their input grows: each call goes on where the last one stopped."""

import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventflow.functions.numbers import is_even
from eventflow.operators.words import word_totals
from eventflow.plans import game_events, game_windows, numbers, players, streams, text
from eventflow.plans.game_log import distinct_events
from eventflow.sources.tables import load_table, stream_table
from eventflow.streaming.ingest import once_by_day
from eventflow.streaming.runner import run_appended, run_together
from eventflow.streaming.sessions import sessions_so_far
from eventflow.streaming.state import running_reduce_stream
from eventflow.streaming.tables import newest_rows
from eventflow.streaming.upserts import WORD_TOTALS, changed_rows

ORDER = {"cart_events": "event_id"}


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=str)


def _grown(base, name, folder, cuts=(0, 0.5, 1)):
    """Let a table's rows land in ``folder`` file by file, in order; yields after each file."""
    table = pq.read_table(f"{base}/{name}.parquet").sort_by(ORDER.get(name, "seq"))
    os.makedirs(f"{folder}/{name}.parquet")
    for start, stop in zip(cuts, cuts[1:]):
        a, b = int(start * table.num_rows), int(stop * table.num_rows)
        pq.write_table(table.slice(a, b - a), f"{folder}/{name}.parquet/part-{a:09}.parquet")
        time.sleep(0.01)
        yield


def _called_twice(job, spark, base, name, scratch):
    """The result of a job that is called when half of its table is there, and again with all of it."""
    for _ in _grown(base, name, f"{scratch}/in"):
        result = job(spark, f"{scratch}/in", f"{scratch}/job")
        result.count()
    return result


@pytest.fixture(scope="module")
def late_windows(spark, small_dir):
    """Start of the 3-second window of each late event."""
    late = game_windows.late_rows_report(spark, small_dir)
    return {r[0] for r in late.select(F.window("event_time", "3 seconds").start).collect()}


@pytest.mark.parametrize(
    "stream, batch, start, value",
    [
        (streams.stream_tumbling_registrations, game_windows.tumbling_registrations, "window_start", "registrations"),
        (streams.stream_tumbling_rows_by_type, game_windows.tumbling_rows_by_type, "window_start", "events"),
        (streams.stream_window_lines_by_type, game_windows.window_lines_by_type, "window_start", "line"),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_open_windows_go_on(spark, small_dir, scratch, late_windows, stream, batch, start, value):
    """After half the log, and after all of it, results differ from the batch job's only in windows of late events."""
    for _ in _grown(small_dir, "game_events", f"{scratch}/in"):
        got = set(map(str, stream(spark, f"{scratch}/in", f"{scratch}/job").collect()))
        expected = {str(r): r[start] for r in batch(spark, f"{scratch}/in").collect()}
        missing = {expected[r] for r in expected.keys() - got}
        assert missing <= late_windows and len(got) >= 0.9 * len(expected)


def test_sliding_windows_sessions_and_aggregates_go_on(spark, small_dir, scratch):
    """Counted events stay within what may be late."""
    events = distinct_events(spark, small_dir, ["event_time"]).count()
    late = game_windows.late_rows_report(spark, small_dir).count()
    total = lambda df, column: df.agg(F.sum(column)).first()[0]
    sessions = _called_twice(streams.stream_session_registrations, spark, small_dir, "game_events", f"{scratch}/a")
    assert events - 2 * late <= total(sessions, "events") <= events
    registrations = total(game_windows.tumbling_registrations(spark, small_dir), "registrations")
    sliding = _called_twice(streams.stream_sliding_registrations, spark, small_dir, "game_events", f"{scratch}/b")
    assert 3 * (registrations - late) <= total(sliding, "registrations") <= 3 * registrations
    counted = _called_twice(streams.stream_registrations_aggregate, spark, small_dir, "game_events", f"{scratch}/c")
    assert registrations - late <= total(counted, "registrations") <= registrations


def test_whole_log_at_once_equals_the_batch_aggregate(spark, small_dir):
    stream = streams.stream_registrations_aggregate(spark, small_dir)
    assert _rows(stream) == _rows(game_windows.tumbling_registrations_aggregate(spark, small_dir))


def test_only_rows_of_open_windows_are_kept(spark, small_dir, scratch):
    """Rows of windows that close at once never enter a state store."""
    streams.stream_registrations_aggregate(spark, small_dir, scratch).count()
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    waiting = spark.read.parquet(f"{scratch}/waiting")
    newest = load_table(spark, small_dir, "game_events").agg(F.max("event_time")).first()[0]
    assert 0 < waiting.count() == waiting.where(F.col("event_time") > F.lit(newest) - F.expr("INTERVAL 4 seconds")).count()


def test_sessions_go_on_over_batches(spark, scratch):
    """Made-up events, in seconds: a session grows in the next batch, a copy counts once, a late event is dropped."""
    batches = [[("a", 10.0), ("b", 20.0), ("c", 20.8)], [("c", 20.8), ("d", 21.5), ("e", 11.0), ("f", 30.0)]]
    for events in batches:
        rows = spark.createDataFrame([(i, t, "PlayerRegistered") for i, t in events], "event_id string, t double, event_type string")
        rows.withColumn("event_time", F.timestamp_micros((F.col("t") * 1_000_000).cast("long"))).drop("t").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("event_id string, event_type string, event_time timestamp").parquet(f"{scratch}/in")
        found = sessions_so_far(stream, f"{scratch}/job")
    seconds = [F.unix_millis(c) / 1000 for c in ("session_start", "session_end")]
    assert _rows(found.select(*seconds, "events", "registrations")) == [(10.0, 11.0, 1, 1), (20.0, 22.5, 3, 3), (30.0, 31.0, 1, 1)]
    assert not os.path.exists(f"{scratch}/job/checkpoint/state")


def test_ingested_events_are_shuffled_once(spark, small_dir):
    log = load_table(spark, small_dir, "game_events").withColumn("event_date", F.to_date("event_time"))
    once = once_by_day(log.union(log), 3)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert once.count() == log.distinct().count()


def test_one_failing_output_stops_all(spark, small_dir, scratch):
    log = stream_table(spark, small_dir, "game_events")

    def fail(rows, _):
        raise ValueError("no room")

    failing = log.writeStream.foreachBatch(fail).option("checkpointLocation", f"{scratch}/a")
    slow = log.writeStream.foreachBatch(lambda rows, _: time.sleep(5)).option("checkpointLocation", f"{scratch}/b")
    with pytest.raises(StreamingQueryException, match="no room"):
        run_together([slow, failing])
    assert not spark.streams.active


def test_user_reduce_on_a_stream_equals_the_batch_sum(spark, small_dir, scratch):
    for _ in _grown(small_dir, "number_feed", f"{scratch}/in"):
        stream = stream_table(spark, f"{scratch}/in", "number_feed")
        keyed = stream.where(F.col("n").isNotNull()).withColumn("is_even", is_even(F.col("n")))
        reduced = running_reduce_stream(keyed, lambda a, b: a + b, "n", "seq", ["is_even"], "running_sum", "bigint")
        out = run_appended(reduced, f"{scratch}/job")
    cols = ("seq", "is_even", "n", "running_sum")
    assert _rows(out, *cols) == _rows(numbers.running_sum_by_parity(spark, small_dir), *cols)


def test_word_totals_follow_a_running_stream(spark, small_dir, scratch):
    landing = _grown(small_dir, "text_lines", f"{scratch}/in")
    next(landing)
    totals = word_totals(stream_table(spark, f"{scratch}/in", "text_lines"))
    query = changed_rows(totals, f"{scratch}/totals", f"{scratch}/checkpoint").start()
    try:
        query.processAllAvailable()
        assert newest_rows(spark, f"{scratch}/totals", WORD_TOTALS, ["word"]).count() > 0
        next(landing)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    totals = newest_rows(spark, f"{scratch}/totals", WORD_TOTALS, ["word"])
    assert _rows(totals) == _rows(text.word_count_batch(spark, small_dir))


def test_stream_jobs_run_from_any_thread(spark, small_dir):
    """A new thread has no active session; jobs use the one they are given."""
    with ThreadPoolExecutor(1) as pool:
        rows = pool.submit(lambda: streams.fizzbuzz_file_sink(spark, small_dir).count()).result()
    assert rows == load_table(spark, small_dir, "number_feed").where("n % 15 = 0").count()
