"""Keyed tables that a stream keeps up to date.

Totals live in Spark's own state; every micro-batch writes the rows that changed
(see :mod:`eventflow.streaming.tables`), and the newest row of a key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.plans.shop import cart_delta
from eventflow.streaming.tables import write_batch

WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])

CART_CONTENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("net_quantity", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("last_event_time", T.TimestampType()),
    ]
)


def changed_rows(totals: DataFrame, path: str, checkpoint: str, mode: str = "update") -> DataStreamWriter:
    """Write the rows of the streaming aggregation ``totals`` that each micro-batch changes to the table in ``path``."""
    writer = totals.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda rows, batch: write_batch(rows, path, batch))


def cart_totals(events: DataFrame) -> DataFrame:
    """Net quantity, event count and last event time per (user, sku)."""
    return events.groupBy("user_id", "sku").agg(
        F.sum(cart_delta(F.col("event_type"), F.col("quantity"))).cast("long").alias("net_quantity"),
        F.count("*").alias("events"),
        F.max("event_time").alias("last_event_time"),
    )
