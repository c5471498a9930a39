"""Plain Parquet tables that a stream writes batch by batch, each row once.

Every micro-batch appends to a folder of its own, ``batch=<number>``.  Spark
repeats a micro-batch that was cut short; the repetition makes the same rows and
adds only those that are not there yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The micro-batch that wrote a row; a partition column of the table.
BATCH = "batch"


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def without(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` whose keys no row of ``others`` has; null keys are equal to each other."""
    named = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys])
    return rows.join(named, same, "left_anti")


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add ``rows`` as micro-batch ``batch`` of the table in ``path``."""
    folder = f"{path}/{BATCH}={batch}"
    if exists(rows.sparkSession, folder):
        rows = rows.exceptAll(rows.sparkSession.read.schema(rows.schema).parquet(folder))
    rows.write.mode("append").parquet(folder)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch: int) -> DataFrame:
    """The rows of one micro-batch; none if it was never written."""
    folder = f"{path}/{BATCH}={batch}"
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows, with the micro-batch that wrote each."""
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(whole).parquet(path) if exists(spark, path) else spark.createDataFrame([], whole)


def newest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The last row written for each key: the present state of a table whose batches hold changed rows."""
    row = F.max_by(F.struct(*schema.names), BATCH).alias("_row")
    return read_batches(spark, path, schema).groupBy(*keys).agg(row).select("_row.*")


MARK = T.StructType([T.StructField("mark", T.LongType())])


def move_mark(batch: DataFrame, time_col: str, delay: str, path: str, number: int) -> tuple[int | None, int | None]:
    """The watermark before and after micro-batch ``number``, ``delay`` behind the largest time seen, in microseconds.

    It is kept in the table in ``path``, one row a batch; None as long as no time was seen.
    """
    row = read_batch(batch.sparkSession, path, MARK, number - 1).first()
    before = row[0] if row else None
    newest = F.unix_micros(F.max(time_col) - F.expr(f"INTERVAL {delay}"))
    now = batch.select(F.col(time_col)).agg(F.greatest(newest, F.lit(before).cast("long"))).first()[0]
    write_batch(batch.sparkSession.createDataFrame([(now,)], MARK), path, number)
    return before, now


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest micro-batch with rows in the table; -1 if there is none."""
    return read_batches(spark, path, T.StructType()).agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def after(time: Column, mark: int | None) -> Column:
    """Whether ``time`` lies behind the watermark ``mark``."""
    return F.lit(True) if mark is None else F.unix_micros(time) > mark
