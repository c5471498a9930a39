"""The next row of a key, compared with plain Python."""

import pytest
from pyspark.sql import functions as F

from eventflow.operators.neighbours import busy_keys, with_next

SCHEMA = "key string, at long, id long, value string"


def _rows():
    # Half of the rows have one key and a sixth have none; times repeat and some values are missing.
    names = ["often", "often", "often", None, "a", "b"]
    return [(names[i % 6] if i % 7 else f"k{i}", i * 37 % 211, i, None if i % 5 == 0 else f"v{i}") for i in range(600)]


@pytest.mark.parametrize("ranges", [1, 6, 10])
def test_next_row_of_busy_and_other_keys(spark, ranges):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    found = with_next(df, ["key"], ["at", "id"], ["id", "value"], F.col("at"), ranges=ranges).collect()
    expected, last = {}, {}
    for key, _, number, value in sorted(_rows(), key=lambda r: r[1:3], reverse=True):
        expected[number] = last.get(key)
        last[key] = (number, value)
    assert len(found) == len(expected)
    assert {r["id"]: r["next"] and tuple(r["next"]) for r in found} == expected


def test_only_keys_with_more_than_a_share_are_busy(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    hashes = {r["key"]: r["hash"] for r in df.select("key", F.xxhash64("key").alias("hash")).collect()}
    assert busy_keys(df, F.xxhash64("key"), 6) == [hashes["often"]]
    assert set(busy_keys(df, F.xxhash64("key"), 10)) == {hashes[k] for k in ("often", None, "a", "b")}
    assert busy_keys(df.where("false"), F.xxhash64("key"), 6) == []


def test_rows_are_shuffled_once_without_busy_keys(spark):
    df = spark.createDataFrame([(f"k{i % 100}", i, i, "v") for i in range(600)], SCHEMA)
    followed = with_next(df, ["key"], ["at", "id"], ["id", "value"], F.col("at"))
    assert followed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
