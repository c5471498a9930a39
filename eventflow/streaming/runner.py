"""Running streaming queries over everything available, one alone or several as one job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventflow.streaming.tables import exists


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside the block."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_together(writers: Sequence[DataStreamWriter]) -> list[StreamingQuery]:
    """Run several outputs as one job over all input present at the start.

    If one fails to start or to run, the others are stopped and its error is
    raised.  Each goes on from its own checkpoint when the job is run again.
    """
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(0.1)]
    finally:
        for query in queries:
            query.stop()
    return queries


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Run one output over all input present at the start (and the empty batch
    that lets the watermark close windows)."""
    return run_together([writer])[0]


def to_parquet(result: DataFrame, folder: str) -> DataStreamWriter:
    """Write an append-mode stream to Parquet in ``folder/output``."""
    writer = result.writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", f"{folder}/checkpoint").option("path", f"{folder}/output")


def read_parquet_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job's Parquet output read with its schema; empty when nothing was written."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def run_appended(result: DataFrame, folder: str) -> DataFrame:
    """Run an append-mode stream over all available input and return all that it
    has emitted so far; run again with the same folder, it goes on."""
    run_available(to_parquet(result, folder))
    return read_parquet_output(result.sparkSession, f"{folder}/output", result.schema)
