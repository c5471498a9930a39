"""Plain UTF-8 text output, one line per row."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.streaming.tables import exists


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    writers: int | None = None,
    overwrite: bool = False,
) -> None:
    """Write ``line`` (cast to text) as one UTF-8 line per row into folder ``path``.

    ``writers`` sets the number of part files (one writer when 1); upstream
    work keeps its own parallelism because rows are shuffled to the writers
    rather than coalesced.  Writing fails if the folder exists.  With
    ``overwrite`` an earlier output there makes room: it is kept beside the new one,
    as ``<path>.replaced-<id>``.  A folder that is no complete output is refused.
    """
    out = df.select(line.cast("string").alias("value"))
    if writers:
        out = out.repartition(int(writers))
    if overwrite and exists(df.sparkSession, f"{path}/_SUCCESS"):
        place = df.sparkSession._jvm.org.apache.hadoop.fs.Path
        files = place(path).getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
        files.rename(place(path), place(f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"))
    out.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file in ``path`` (column ``value``); order is open."""
    return spark.read.text(path)


def lines_as(spark: SparkSession, path: str, name: str, data_type: str) -> DataFrame:
    """Read lines back and parse them as ``data_type`` into column ``name``."""
    return read_lines(spark, path).select(F.col("value").cast(data_type).alias(name))
