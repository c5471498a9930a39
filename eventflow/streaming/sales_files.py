"""CSV sales exports loaded once each, as they land in a folder.

Typed rows keep their file and line number; lines that do not parse go to a
quarantine table with the reason.  Spark reads a large file in blocks, each in
order, so a line's number is its place in the block plus the lines of the
file's earlier blocks: files of any size are numbered without sorting lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.sources.sales import invalid_lines, parse_sales_lines, valid_orders
from eventflow.sources.schemas import SALES_ORDER
from eventflow.streaming.runner import run_available
from eventflow.streaming.tables import read_batches, write_batch

PLACE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
TYPED = T.StructType([*PLACE, *SALES_ORDER.fields])
REFUSED = T.StructType([*PLACE, T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def numbered_lines(blocks: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of text read block by block.

    ``blocks`` holds file_name, block (its start in the file) and line, in the
    order of reading.
    """
    placed = blocks.withColumn("_id", F.monotonically_increasing_id())
    starts = placed.groupBy("file_name", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return placed.join(starts, ["file_name", "block"]).select("file_name", number.cast("int").alias("line_no"), "line")


def sales_file_updates(spark: SparkSession, inbox: str, folder: str) -> DataStreamWriter:
    """Load the files below ``inbox``, named by their path in it, to ``folder/typed`` and ``folder/quarantine``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(inbox).toUri().getPath()
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True).text(inbox)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    blocks = lines.select(
        F.regexp_replace(path, f"^.*?{re.escape(root)}/+", "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    place = [field.name for field in PLACE]

    def process(batch: DataFrame, number: int) -> None:
        parsed = parse_sales_lines(numbered_lines(batch))
        write_batch(valid_orders(parsed, keep=place).select(*TYPED.names), f"{folder}/typed", number)
        write_batch(invalid_lines(parsed).select(*REFUSED.names), f"{folder}/quarantine", number)

    return blocks.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")


def load_sales_files(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Load all files that ``inbox`` holds now and return every typed row loaded so far."""
    run_available(sales_file_updates(spark, inbox, folder))
    return read_batches(spark, f"{folder}/typed", TYPED).select(*TYPED.names)
