"""Word-count jobs over lines of text files.

Tokens follow :mod:`eventflow.functions.tokens`; they compare exactly, so
case, punctuation and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.scan import prefix_scan
from eventflow.operators.words import tokens, word_totals
from eventflow.sources.tables import load_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "text_lines")


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with the seq of its line and its 0-based position."""
    return tokens(_lines(spark, base_dir), keep=["seq"]).select(
        "seq", F.col("position").cast("int").alias("position"), "token"
    )


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count of every token over all lines, as a one-shot batch job."""
    return word_totals(_lines(spark, base_dir))


def word_count_batch_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The streaming word-count pipeline run over the bounded table.

    The same :func:`word_totals` the stream uses; on bounded input only the
    final totals come out.
    """
    return word_totals(_lines(spark, base_dir))


def word_count_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token occurrence with that token's running count in
    (seq, position) order.  A very frequent word is split across ordered
    ranges of lines rather than counted in one task."""
    occurrences = tokens(_lines(spark, base_dir), keep=["seq"]).select(
        "seq", F.col("position").cast("int").alias("position"), F.col("token").alias("word")
    )
    scanned = prefix_scan(
        occurrences,
        order_by=["seq", "position"],
        aggregates={"running_count": ("sum", F.lit(1).cast("long"))},
        keys=["word"],
        cuts_from=_lines(spark, base_dir),
    )
    return scanned.select("seq", "position", "word", "running_count")


TOP = 100


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ranked by count then by code point order."""
    best = word_count_batch(spark, base_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(TOP)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int")
    )
    return ranked.select("rank", "word", "count")


def global_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of lines in one global window (0 on empty input)."""
    return _lines(spark, base_dir).agg(F.count("*").alias("records"))


def approx_distinct_words(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimate of the number of distinct tokens from one HLL sketch of 2^lg_k
    registers (relative error about 0.4% at the default), in fixed memory."""
    words = tokens(_lines(spark, base_dir)).select("token")
    # The sketch passes over empty strings, which are tokens like others.
    empty = F.coalesce(F.max((F.col("token") == "").cast("int")), F.lit(0))
    return words.agg((F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)) + empty).cast("double").alias("distinct_words"))
