"""Spread documents over shards by jump consistent hashing.

A document's shard depends on its key and the number of shards alone.  There
is no ring or assignment table to keep: the key seeds a stream of random
jumps over the shard numbers, and the last shard reached below the shard count
is the answer.  Appending a shard moves only the rows that jump into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.config import default_ranges
from eventflow.llm.common import carried, read, restored

#: A key jumps about ln(shards) times; practically all keys end within this many jumps.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``; a null key is a key like any other.

    Jump number i goes from shard b to floor((b + 1) / r), where r in (0, 1] is
    drawn from the hash of the key and i.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def walk(jumps: Column, start: Column) -> Column:
        def step(at: Column, i: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(2.0**31)
            landed = F.floor((at["next"] + 1) / draw)
            return F.when(
                at["next"] < shards, F.struct(at["next"].alias("shard"), landed.alias("next"))
            ).otherwise(at)

        return F.aggregate(jumps, start, step)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = walk(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start)
    if shards <= USUAL_JUMPS:
        return usual["shard"].cast("int")
    # The few keys that are still jumping walk on; no key needs more jumps than there are shards.
    rest = F.sequence(F.lit(USUAL_JUMPS + 1), F.lit(shards))
    return (
        F.element_at(
            F.transform(
                F.array(usual),
                lambda at: F.when(at["next"] >= shards, at).otherwise(walk(rest, at)),
            ),
            1,
        )["shard"].cast("int")
    )


def with_shards(df: DataFrame, key: str, shards: int, slot: bool = True) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (the shard once one more is appended) and ``slot``.

    ``slot`` numbers the rows of each shard from 0 without gaps, by key order
    inside hash cells.  Cells keep any task small however few shards there are:
    a shard's rows are numbered in many cells at once, and each cell adds the
    number of rows in the cells before it.  Rows with equal keys share a shard;
    columns that already have one of these names are replaced.
    """
    placed = carried(df, key).withColumns(
        {"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)}
    )
    if not slot:
        return restored(placed, "shard", "grown_shard")
    cells = max(16, default_ranges(df.sparkSession))
    cell = F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(cells)).cast("int")
    held = placed.withColumn("_cell", cell)
    numbered = held.withColumn(
        "_at", F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(key)) - 1
    )
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        held.groupBy("shard", "_cell")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    filled = numbered.join(starts, ["shard", "_cell"]).withColumn("slot", F.col("_start") + F.col("_at"))
    return restored(filled, "shard", "grown_shard", "slot")


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size and the checksum of its text.

    ``size`` is the UTF-8 length of the text plus 1 (null text: 1) and
    ``text_crc32`` its CRC-32 (null text: 0), for checking shards once written.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return with_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
