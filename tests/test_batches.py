"""Tables written batch by batch: repeated batches, later loads, files in blocks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import game_events, players, streams, text
from eventflow.sources.messages import parsed_messages
from eventflow.sources.tables import load_table, stream_table
from eventflow.streaming.activity import activity_updates, report_table
from eventflow.streaming.ingest import add_new_events, clean_table, ingest_writer, valid_events
from eventflow.streaming.runner import run_available
from eventflow.streaming.sales_files import load_sales_files
from eventflow.streaming.tables import newest_rows, read_batch, read_batches, write_batch

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_repeated_batch_adds_only_what_is_missing(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], SCHEMA)
    write_batch(rows.where("v < 3").distinct(), f"{scratch}/t", 0)  # as far as a first run came
    write_batch(rows, f"{scratch}/t", 0)
    write_batch(rows, f"{scratch}/t", 0)
    assert _rows(read_batches(spark, f"{scratch}/t", SCHEMA)) == _rows(rows.withColumn("batch", F.lit(0)))
    assert read_batch(spark, f"{scratch}/t", SCHEMA, 1).count() == 0


def test_newest_rows_of_changed_keys(spark, scratch):
    expected = {}
    assert newest_rows(spark, f"{scratch}/t", SCHEMA, ["k"]).count() == 0
    for batch in range(5):
        changed = {None: batch, f"k{batch % 3}": batch}
        expected |= changed
        write_batch(spark.createDataFrame(list(changed.items()), SCHEMA), f"{scratch}/t", batch)
    assert dict(_rows(newest_rows(spark, f"{scratch}/t", SCHEMA, ["k"]))) == expected


def test_events_are_added_once_even_after_half_a_batch(spark, small_dir, scratch):
    events = valid_events(load_table(spark, small_dir, "game_events"))
    add_new_events(events.where("seq % 3 = 0"), f"{scratch}/clean")
    for _ in range(2):
        add_new_events(events, f"{scratch}/clean")
    assert clean_table(spark, f"{scratch}/clean").count() == events.distinct().count()
    assert all(name.startswith("event_date=") for name in os.listdir(f"{scratch}/clean") if name[0] not in "._")


@pytest.mark.parametrize("refused", [[], ["no object", "no object", ""]])
def test_messages_are_read_twice_and_kept_once(spark, scratch, refused):
    # Messages made up for the test: a copy, events of two days and one without a time.
    sent = [
        '{"event_id": "m1", "event_time": "2031-05-02T08:15:00Z", "player_ids": ["u", null]}',
        '{"event_id": "m1", "event_time": "2031-05-02T08:15:00Z", "player_ids": ["u", null]}',
        '{"event_id": "m2", "event_time": "2031-05-03T00:00:00Z"}',
        '{"event_id": "m3"}',
    ]
    spark.createDataFrame([(m,) for m in [*sent, *refused]], "value string").write.text(f"{scratch}/in")
    read = spark.sparkContext.accumulator(0)

    def seen(message):
        read.add(1)
        return message

    messages = spark.readStream.text(f"{scratch}/in").select(F.udf(seen, "string").asNondeterministic()("value").alias("value"))
    writer = ingest_writer(parsed_messages(messages), ["message", "reason"], f"{scratch}/job")
    run_available(writer)
    assert read.value == 2 * len([*sent, *refused])
    run_available(writer.option("checkpointLocation", f"{scratch}/again"))  # the same micro-batch once more
    days = {(r["event_id"], str(r["event_date"])) for r in clean_table(spark, f"{scratch}/job/clean").collect()}
    assert days == {("m1", "2031-05-02"), ("m2", "2031-05-03"), ("m3", "1970-01-01")}
    assert clean_table(spark, f"{scratch}/job/clean").count() == 3
    kept = spark.read.schema("message string, reason string").parquet(f"{scratch}/job/quarantine").collect()
    assert sorted(r["message"] for r in kept) == sorted(refused) and all(r["reason"] for r in kept)


def test_log_is_read_twice_and_all_refused_rows_are_kept(spark, small_dir, scratch):
    read = spark.sparkContext.accumulator(0)

    def seen(event_id):
        read.add(1)
        return event_id

    log = stream_table(spark, small_dir, "game_events").withColumn("event_id", F.udf(seen, "string").asNondeterministic()("event_id"))
    clean = game_events.ingest_log(spark, log, f"{scratch}/job")
    assert read.value == 2 * load_table(spark, small_dir, "game_events").count()
    assert _rows(clean) == _rows(game_events.clean_log(spark, small_dir))
    refused = game_events.game_event_quarantine(spark, small_dir)
    assert refused.count() > 0
    assert _rows(spark.read.parquet(f"{scratch}/job/quarantine").drop("batch")) == _rows(refused)


def test_job_called_again_with_its_folder_adds_nothing_twice(spark, small_dir, scratch):
    for job in (streams.word_count_stream, players.daily_activity_report):
        folder = os.path.join(scratch, job.__name__)
        first = _rows(job(spark, small_dir, folder))
        assert _rows(job(spark, small_dir, folder)) == first
    assert _rows(streams.word_count_stream(spark, small_dir)) == _rows(text.word_count_batch(spark, small_dir))


def test_daily_report_is_the_same_however_the_log_is_cut(spark, small_dir, scratch):
    log = load_table(spark, small_dir, "game_events")
    log.repartition(4, "event_type", "seq").write.parquet(f"{scratch}/game_events.parquet")
    stream = stream_table(spark, scratch, "game_events", max_files_per_trigger=1)
    run_available(activity_updates(stream, f"{scratch}/job"))
    assert _rows(report_table(spark, f"{scratch}/job")) == _rows(players.daily_activity_report(spark, small_dir))


def test_sales_files_keep_line_numbers_across_blocks(spark, scratch):
    # Sales lines made up for the test.
    good = "{},2031-05-06,c-{},Other,,Garden,2,3.5,7.0"
    os.makedirs(f"{scratch}/in/new shop+1")
    lines = ["", *[good.format(i, i) for i in range(2000)], "x,y", good.format(9, 9) + "\r"]
    with open(f"{scratch}/in/new shop+1/a.csv", "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        load_sales_files(spark, f"{scratch}/in", f"{scratch}/job")
        with open(f"{scratch}/in/b.csv", "w") as out:
            out.write(good.format(5, 5))
        got = load_sales_files(spark, f"{scratch}/in", f"{scratch}/job").select("file_name", "line_no", "transaction_id")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = [("new shop+1/a.csv", i + 2, i) for i in range(2000)] + [("new shop+1/a.csv", 2003, 9), ("b.csv", 1, 5)]
    assert _rows(got) == sorted(expected, key=str)
    refused = spark.read.parquet(f"{scratch}/job/quarantine").drop("batch")
    assert _rows(refused) == [("new shop+1/a.csv", 2002, "x,y", "expected 9 fields, got 2")]
