"""Tokenizer edge cases and the approximate distinct count."""

from pyspark.sql import functions as F

from eventflow.functions.tokens import tokenize
from eventflow.plans import text


def _split(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(tokenize(F.col("line")).alias("t")).first()["t"]


def test_java_split_rules(spark):
    assert _split(spark, " a b ") == ["", "a", "b"]
    assert _split(spark, "") == [""]
    assert _split(spark, "  ") == []
    assert _split(spark, "\t\r") == []
    assert _split(spark, "low tide\r") == ["low", "tide"]
    assert _split(spark, "a\x0bb") == ["a", "b"]
    assert _split(spark, "a b c") == ["a b", "c"]
    assert _split(spark, "a  \t b") == ["a", "b"]
    assert _split(spark, None) is None


def test_approx_distinct_within_two_percent(spark, mid_dir):
    exact = text.word_count_batch(spark, mid_dir).count()
    approx = text.approx_distinct_words(spark, mid_dir).first()["distinct_words"]
    assert abs(approx - exact) <= 0.02 * exact


def test_global_count_on_empty_input(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet").where("false")
    assert lines.agg(F.count("*").alias("records")).first()["records"] == 0
