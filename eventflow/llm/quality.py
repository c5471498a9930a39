"""Keep documents that read like a trusted set.

Single tokens and pairs of neighbours are hashed into a fixed number of bins.
Two multinomials over the bins, one of trusted documents and one of the whole
corpus, give each bin a log-likelihood ratio; a document's score is the mean
ratio of its n-grams, so length does not matter, and every document at or above
one fixed threshold passes.  A few plain counts reject the rest beforehand.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import GAP, SPACES, carried, let, read, restored

BINS = 1 << 15
#: Trusted documents to fit on, at most; the corpus side always counts every document.
MOST_TRUSTED = 20_000
#: Mean log-likelihood ratio per n-gram below which a document is rejected.
THRESHOLD = -0.6
#: Added to each bin's count, as a share of an even spread.
SMOOTHING = 1.0

#: A run of letters and digits, or a run of other visible characters.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
SYMBOLS = "[^#*$%&|<>]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The words of ``text``; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words stand in a window of ``size`` words that the text has twice or more.

    Each window becomes one number: its hash above, its position in the low
    bits.  Sorted, equal windows are neighbours.
    """
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")

    def count(words: Column, bits: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        starts = F.slice(words, 1, F.size(words) - (size - 1))

        def code(word: Column, i: Column) -> Column:
            hashed = F.xxhash64(word, *[F.get(words, i + k) for k in range(1, size)])
            return hashed.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))

        def twice(codes: Column) -> Column:
            same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(0, low), F.lit(False))
            found = F.filter(codes, lambda c, i: same(c, F.get(codes, i - 1)) | same(c, F.get(codes, i + 1)))
            return F.array_sort(F.transform(found, lambda c: c.bitwiseAND(low)))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda p, i: F.least(F.lit(size).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(size).cast("long"))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return let(F.sort_array(F.transform(starts, code)), lambda codes: let(twice(codes), covered))

    return F.when(F.size(words) < size, F.lit(0).cast("long")).otherwise(let(bits, lambda b: count(words, b)))


def with_counts(df: DataFrame) -> DataFrame:
    """Add the plain counts that the first rules use to ``df`` (column text; null has no words)."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words")
        )

    def dup_lines(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return (
        df.withColumn("_stats", let(words_of(F.col("text")), stats))
        .withColumns(
            {
                "n_words": F.col("_stats.n_words"),
                "word_chars": F.length(F.regexp_replace(text, GAP, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"),
                "n_dup_lines": let(lines, dup_lines),
                "n_repeat_words": F.col("_stats.n_repeat_words"),
            }
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50),
        )
        .drop("_stats")
    )


def bins_of(text: Column, bins: int = BINS) -> Column:
    """The bin of every token of ``text`` and of every pair of neighbouring tokens."""

    def both(tokens: Column) -> Column:
        return F.flatten(
            F.transform(
                tokens,
                lambda t, i: F.array(
                    F.pmod(F.xxhash64(t), F.lit(bins)), F.pmod(F.xxhash64(t, F.get(tokens, i + 1)), F.lit(bins))
                ),
            )
        )

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), both)


def fit(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", bins: int = BINS, most: int = MOST_TRUSTED) -> list[float]:
    """The log-likelihood ratio of each bin, trusted documents against all of ``docs``.

    ``trusted`` holds keys; at most ``most`` of them are used, picked by hash,
    which bounds what is broadcast.  Without trusted documents every ratio is 0.
    """
    picked = trusted.select(F.col(key).alias("_trusted")).distinct().orderBy(F.xxhash64("_trusted"), "_trusted").limit(most)
    counted = (
        docs.select(F.col(key), "text")
        .join(F.broadcast(picked), F.col(key) == F.col("_trusted"), "left")
        .select(F.col("_trusted").isNotNull().cast("long").alias("own"), F.explode(bins_of(F.col("text"), bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("own").alias("own"))
        .collect()
    )
    raw, own = [SMOOTHING] * bins, [SMOOTHING] * bins
    for row in counted:
        raw[row["bin"]] += row["raw"]
        own[row["bin"]] += row["own"]
    if sum(own) == bins * SMOOTHING:
        return [0.0] * bins
    shift = math.log(sum(raw)) - math.log(sum(own))
    return [math.log(o) - math.log(r) + shift for o, r in zip(own, raw)]


def score(text: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the n-grams of ``text``; 0 for text without tokens."""
    table = F.from_json(F.lit(json.dumps([round(r, 5) for r in ratios])), "array<double>")
    bins = bins_of(text, len(ratios))
    total = lambda found: F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(table, b.cast("int"))) / F.greatest(
        F.size(found), F.lit(1)
    )
    return let(bins, total)


def rated(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """Add the plain counts, ``base_failed``, ``score`` and ``kept`` to ``docs``.

    Every row is judged alone, so equal rows fare alike; null, empty and very
    short texts fail the plain rules.  Columns with those names are replaced.
    """
    ratios = fit(docs, trusted, key)
    judged = with_counts(carried(docs, "text")).withColumn(
        "score", F.when(~F.col("base_failed"), score(F.col("text"), ratios))
    )
    verdict = ~F.col("base_failed") & F.coalesce(F.col("score") >= threshold, F.lit(False))
    return restored(judged.withColumn("kept", verdict), *COUNTS, "base_failed", "score", "kept")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of documents that reviewers found good and not toxic."""
    return read(spark, base_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts, score and verdict of every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return rated(docs, trusted_documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
