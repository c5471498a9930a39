"""What the corpus operators share: word rules, saved intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.config import job_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read(spark, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``base_dir``, with the schema stored in its files."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from those files: they are not computed again, and
    a lost executor costs only the tasks it was running.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def carried(df: DataFrame, *names: str) -> DataFrame:
    """``df`` packed in one column, ``carried``, beside the columns ``names`` that an operator works on.

    Whatever the other columns are called, they cannot clash with the operator's own.
    """
    return df.select(F.struct(*df.columns).alias("carried"), *names)


def restored(df: DataFrame, *new: str) -> DataFrame:
    """The columns packed by :func:`carried`, followed by ``new`` ones, which replace columns of the same name."""
    old = [c for c in df.schema["carried"].dataType.names if c not in new]
    return df.select(*[F.col("carried")[c].alias(c) for c in old], *new)


#: Bytes that a table may take to be sent to every executor.
SMALL = 32 << 20


def small_or_plain(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """``df`` marked for a broadcast join if its rows, measured by ``row_bytes``, fit in SMALL; as it is otherwise."""
    measure = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    return F.broadcast(df) if (df.agg(F.sum(measure)).first()[0] or 0) <= SMALL else df
