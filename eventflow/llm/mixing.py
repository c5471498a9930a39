"""Mix sources to target shares by systematic sampling.

Every document of a source expects the same number of copies: the source's
target divided by its size.  Documents are put in order of size, the expected
copies are summed along that order, one random offset is added, and a document
is taken once for each whole number its own step crosses.  Since neighbours in
the order have almost the same size, the words taken stay within about one
large document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import WORD, carried, read, restored, saved
from eventflow.operators.scan import prefix_scan

#: Random offsets to choose from, per source.
OFFSETS = 16


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has columns source and size.  Sources, in code point order with
    null last, take the ``weights`` in turn and share the total size by them.
    No target exceeds ``most`` times its source's size; what is over goes to
    the others by weight.  With level L, target = min(cap, L * weight): sources
    reach their caps in the order of cap / weight, so one running sum finds L.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    held = by_source.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    levels = held.withColumn("_level", left / F.sum("_weight").over(after))
    free = F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), "_level"))
    level = F.min(free).over(everything)["_level"]
    return levels.withColumn("_free", level).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("_cap"), F.col("_free") * F.col("_weight")), F.col("_cap")).alias("target"),
    )


def with_copies(
    df: DataFrame,
    key: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``df``: its key, text_hash, source, size, source_size, target, copies.

    ``df`` needs columns source, text and the key.  Rows without words belong
    to their source like others and take part in the order; they weigh nothing.
    Equal rows are separate documents.  The same rows and seed always give the
    same copies.  An empty table gives an empty result.
    """
    rows = saved(
        df.select(key, F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size")),
        "mix-sizes",
    )
    rates = targets(rows, weights, most).withColumnRenamed("source", "_source")
    # A fraction from the hash breaks ties in size, so that equal sizes still spread over many tasks.
    fraction = F.pmod(F.xxhash64(F.lit(seed), key, "text_hash"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    ordered = prefix_scan(
        rows.withColumn("_order", F.col("size") + fraction),
        ["_order", key, "text_hash"],
        {"_rank": ("sum", F.lit(1).cast("long"))},
        keys=["source"],
    )
    joined = saved(ordered.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-order")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))

    def copies(offset: Column) -> Column:
        rank = F.col("_rank")
        return (F.floor(offset + rate * rank) - F.floor(offset + rate * (rank - 1))).cast("long")

    # Of a few random offsets, each source uses the one whose words come nearest to its target.
    draws = [((seed * 40503 + i * 26544357) % (1 << 20)) / (1 << 20) for i in range(OFFSETS)]
    misses = joined.groupBy(F.col("source").alias("_source")).agg(
        *[F.abs(F.sum(copies(F.lit(u)) * F.col("size")) - F.max("target")).alias(f"_miss{i}") for i, u in enumerate(draws)]
    )
    best = F.array_min(F.array(*[F.struct(F.col(f"_miss{i}").alias("miss"), F.lit(u).alias("offset")) for i, u in enumerate(draws)]))
    chosen = misses.select("_source", best["offset"].alias("_offset"))
    return joined.join(chosen, F.col("source").eqNullSafe(F.col("_source"))).select(
        key, "text_hash", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")
    )


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    return with_copies(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mixed(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, with the columns of ``df``."""
    taken = with_copies(df, key, **options).where("copies > 0")
    # Rows equal in key and text are interchangeable: one of them stands for all of their copies.
    pooled = taken.groupBy(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).agg(F.sum("copies").alias("_copies"))
    rows = carried(df, key, "text").withColumn("_text", F.xxhash64("text")).drop("text").dropDuplicates([key, "_text"])
    joined = rows.join(pooled, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text") == F.col("_hash")))
    return restored(joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))))
