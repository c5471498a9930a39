"""Streams over tables that are folders of part files, one file per micro-batch and in any order."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from eventflow.plans import game_events, game_log, streams
from eventflow.sources.schemas import GAME_EVENTS
from eventflow.sources.tables import load_table, stream_table

TABLES = ["game_events", "number_feed", "text_lines", "cart_events"]


@pytest.fixture(scope="module")
def parts(small_dir):
    """The small tables, each as a folder of four part files."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        os.makedirs(f"{base}/{name}.parquet")
        size = -(-table.num_rows // 4)
        for i in range(4):
            pq.write_table(table.slice(i * size, size), f"{base}/{name}.parquet/part-{i}.parquet")
    return base


JOBS = [
    streams.stream_tumbling_registrations, streams.stream_tumbling_rows_by_type, streams.stream_sliding_registrations,
    streams.stream_session_registrations, streams.stream_running_sum_by_parity, streams.stream_count_trigger_registrations,
    streams.fizzbuzz_file_sink, streams.word_count_stream, streams.cart_contents, game_events.game_event_ingest,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows_from_a_folder(spark, small_dir, parts, job):
    rows = lambda base: sorted(map(str, job(spark, base).collect()))
    assert rows(parts) == rows(small_dir) != []


def test_ingest_keeps_files_that_land_late(spark, parts):
    log = stream_table(spark, parts, "game_events", max_files_per_trigger=1)
    got = game_events.ingest_log(spark, log, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    expected = game_log.clean_events(load_table(spark, parts, "game_events"))
    assert sorted(r[0] for r in got.select("event_id").collect()) == sorted(r[0] for r in expected.select("event_id").collect())


def test_known_late_row_is_counted(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    for i, seconds in enumerate([[0, 1, 60], [61], [2, 62], [63]]):  # second 2 comes too late
        rows = [(f"{i}-{s}", s, start, start + dt.timedelta(seconds=s), "PlayerOnline", *[None] * 7) for s in seconds]
        spark.createDataFrame(rows, GAME_EVENTS).coalesce(1).write.mode("append").parquet(f"{folder}/game_events.parquet")
        log = stream_table(spark, folder, "game_events", max_files_per_trigger=1)
        found = streams.late_data_report(log, f"{folder}/job").collect()
    assert {(r["events"], r["late_rows_dropped"]) for r in found} == {(2, 1)}
