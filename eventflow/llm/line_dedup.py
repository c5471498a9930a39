"""Drop lines that many documents share.

Line keys are hashed, range-partitioned by hash and sorted by document and
position, so the first occurrence in each document is a comparison with the
row before.  Counting those gives each key's number of documents.  The answer
is a compressed bitmap per document, not its text: one 64-bit word for every
62 lines, present only where a line goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.config import default_ranges
from eventflow.llm.common import SPACES, carried, let, read, restored, saved

#: Lines per bitmap word.
BITS = 62
#: Occurrences of one line are dealt over this many groups, so a line that a third of all documents holds is spread.
SALTS = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of ``text``, split at line feeds; null and empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at the ends and ASCII case do not count."""
    plain = F.length(line) == F.octet_length(line)
    lowered = F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))
    return F.btrim(lowered, F.lit(SPACES))


def _rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``_row``, which stands for a document: the hash of its key and its text."""
    return df.withColumn("_row", F.xxhash64(F.col(key).isNull(), key, "text"))


def drop_bitmaps(df: DataFrame, key: str = "doc_id", min_docs: int = 10) -> DataFrame:
    """Bitmaps of the lines to drop: columns ``key``, ``_row`` and ``words``.

    A line goes, wherever it stands, if its key has at least one character and
    is found in ``min_docs`` documents or more.  ``words`` maps a word number to
    its bits; bit b of word w stands for line w * 62 + b.  Documents that keep
    every line have no row.  Equal rows count as one document.
    """
    lines = (
        _rows(df, key)
        .select(F.col(key).alias("_key"), "_row", F.posexplode(lines_of(F.col("text"))).alias("_pos", "_line"))
        .withColumn("_line", line_key(F.col("_line")))
        .where("_line != ''")
        .select(
            "_key",
            "_row",
            "_pos",
            F.xxhash64("_line").alias("_h1"),
            F.xxhash64(F.lit(1), "_line").alias("_h2"),
            F.pmod("_row", F.lit(SALTS)).cast("int").alias("_salt"),
        )
    )
    lines = saved(lines, "line-hashes")
    same = ["_h1", "_h2", "_salt"]
    by_hash = lines.repartitionByRange(default_ranges(df.sparkSession), *same)
    last = F.lag("_row").over(Window.partitionBy(*same).orderBy("_row", "_pos"))
    firsts = by_hash.withColumn("_first", last.isNull() | (last != F.col("_row")))
    shared = (
        firsts.groupBy(*same)
        .agg(F.sum(F.col("_first").cast("long")).alias("_docs"))
        .groupBy("_h1", "_h2")
        .agg(F.sum("_docs").alias("_docs"))
        .where(F.col("_docs") >= min_docs)
        .select("_h1", "_h2", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    )
    word = F.floor(F.col("_pos") / BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, _pos % {BITS})")
    return (
        lines.join(shared, same)
        .groupBy("_key", "_row", word.alias("_word"))
        .agg(F.bit_or(bit).alias("_bits"))
        .groupBy("_key", "_row")
        .agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("words"))
        .withColumnRenamed("_key", key)
    )


def with_kept_lines(df: DataFrame, key: str = "doc_id", min_docs: int = 10) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to ``df``; its rows and other columns stay.

    A document that loses every line keeps the empty text.
    """
    bitmaps = drop_bitmaps(df, key, min_docs).select(F.col(key).alias("_key"), F.col("_row").alias("_of"), "words")
    joined = _rows(carried(df, key, "text"), key).join(
        bitmaps, (F.col("_row") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_key")), "left"
    )

    def kept(lines: Column) -> Column:
        last_word = F.floor((F.size(lines) - 1) / BITS).cast("int")
        dense = F.transform(F.sequence(F.lit(0), last_word), lambda w: F.coalesce(F.element_at("words", w), F.lit(0)))
        return let(
            dense,
            lambda bits: F.filter(
                lines, lambda _, i: F.getbit(F.get(bits, F.floor(i / BITS).cast("int")), (i % BITS).cast("int")) == 0
            ),
        )

    lines = lines_of(F.col("text"))
    left = F.when(F.col("words").isNull(), lines).otherwise(let(lines, kept))
    counted = (
        joined.withColumn("_left", left)
        .withColumns(
            {
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": (F.size(lines) - F.size("_left")).cast("long"),
                "kept_text": F.array_join("_left", "\n"),
            }
        )
    )
    return restored(counted, "n_lines", "n_dropped", "kept_text")


def dedup_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped as shared by ten documents or more, and the rest's SHA-256."""
    rows = with_kept_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
