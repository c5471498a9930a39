"""Text and CSV files read from disk, and JSON messages."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eventflow.operators.words import word_totals
from eventflow.sources.lines import read_text_lines
from eventflow.sources.messages import parsed_messages
from eventflow.sources.schemas import SALES_HEADER
from eventflow.streaming.sales_files import load_sales_files


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_word_count_of_text_files(spark):
    folder = _folder()
    with open(os.path.join(folder, "words.txt"), "wb") as f:
        f.write(b"rain over hills\r\nrain\r\nno rain over the bay")
    counts = {r["word"]: r["count"] for r in word_totals(read_text_lines(spark, folder)).collect()}
    assert counts == {"rain": 3, "over": 2, "hills": 1, "no": 1, "the": 1, "bay": 1}


def test_csv_files_bind_by_position(spark):
    folder = _folder()
    # Invented for this test: a complete row, one without gender, one with a word as age.
    rows = [
        SALES_HEADER,
        "9041,2031-05-02,shopper-x,Female,71,Garden,7,1.25,8.75",
        "9017,2030-12-31,shopper-q,,19,Toys,4,6,24",
        "9102,2031-08-19,shopper-m,Female,unknown,Books,2,11,22",
    ]
    with open(os.path.join(folder, "sales.csv"), "w", newline="") as f:
        f.write("\r\n".join(rows))
    job = _folder()
    got = {r["transaction_id"]: r for r in load_sales_files(spark, folder, job).collect()}
    assert sorted(got) == [9017, 9041]
    assert got[9041]["total_amount"] == 8.75 and got[9041]["line_no"] == 2
    assert got[9017]["gender"] is None and got[9017]["file_name"] == "sales.csv"
    refused = spark.read.parquet(f"{job}/quarantine").collect()
    assert [(r["line_no"], r["reason"]) for r in refused] == [(4, "bad age")]


def test_messages_are_typed_or_refused(spark):
    # Messages made up for the test.
    good = {
        "{}": (None, None),
        ' {"seq": 3, "event_time": "2031-05-02T08:15:00.25+01:00"} ': (3, dt.datetime(2031, 5, 2, 7, 15, 0, 250_000)),
        '{"seq": 4, "event_time": "2031-05-02T08:15:00Z", "new": [1]}': (4, dt.datetime(2031, 5, 2, 8, 15)),
    }
    bad = ["", None, '"x"', '[{"seq": 1}]', '{"seq": 1} x', '{"seq": 1}, {"seq": 2}', '{"seq": 1', '{"seq": "one"}']
    bad += ['{"event_time": "2031-13-01T00:00:00Z"}', '{"event_time": "today"}']
    rows = spark.createDataFrame([(m,) for m in [*good, *bad]], "value string")
    utc = F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("event_time")
    found = parsed_messages(rows).select("message", "seq", utc, "reason").collect()
    kept = {r["message"]: (r["seq"], r["event_time"]) for r in found if r["reason"] is None}
    assert kept == {m: (seq, at and at.strftime("%Y-%m-%d %H:%M:%S.%f")) for m, (seq, at) in good.items()}
    assert len(found) == len(good) + len(bad)
