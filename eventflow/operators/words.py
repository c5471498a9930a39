"""Token and word-count operators over any DataFrame with a text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.tokens import tokenize


def tokens(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based) and ``token``."""
    return lines.select(*keep, F.posexplode(tokenize(F.col(line))).alias("position", "token"))


def word_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct token: ``word``, ``count``.

    Works on batch and streaming DataFrames.  Counting is combined inside
    each task before the shuffle, so a very frequent word moves one partial
    count per task.
    """
    words = lines.select(F.explode(tokenize(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))
