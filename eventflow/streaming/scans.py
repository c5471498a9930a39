"""Per-record running results over a stream, computed in parallel per micro-batch.

A state-store operator sends each key's part of a micro-batch to one task, and
an unkeyed counter the whole batch.  Here every micro-batch is handled as a
batch job instead: the ordered prefix scan computes running values on all
tasks, and a small table of totals carries them from one batch to the next.
Both tables are written as described in :mod:`eventflow.streaming.tables`, so a
restart neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from eventflow.operators.scan import prefix_scan
from eventflow.sources.schemas import REGISTRATION
from eventflow.streaming.tables import read_batch, write_batch


def running_sum_updates(
    stream: DataFrame, value: str, keys: Sequence[str], order_by: str, out: str, folder: str
) -> DataStreamWriter:
    """Running sum of ``value`` per key in ``order_by`` order, one row per input, in ``folder/output``.

    Input must arrive in ``order_by`` order across micro-batches.  Keys
    must not be null.
    """
    keys = list(keys)
    schema = T.StructType([*[stream.schema[k] for k in keys], T.StructField("_total", T.LongType())])

    def process(batch: DataFrame, number: int) -> None:
        before = read_batch(stream.sparkSession, f"{folder}/totals", schema, number - 1)
        scanned = prefix_scan(batch, order_by=[order_by], aggregates={out: ("sum", F.col(value))}, keys=keys)
        seeded = scanned.join(before, on=keys, how="left").withColumn(
            out, (F.coalesce("_total", F.lit(0)) + F.col(out)).cast("long")
        )
        write_batch(seeded.drop("_total"), f"{folder}/output", number)
        added = batch.select(*keys, F.col(value).cast("long").alias("_total"))
        after = before.unionByName(added).groupBy(*keys).agg(F.sum("_total").alias("_total"))
        write_batch(after, f"{folder}/totals", number)

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")


COUNTER = T.StructType(
    [
        T.StructField("seen", T.LongType()),
        T.StructField("registrations", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_ids", T.ArrayType(T.StringType())),
    ]
)
FIRED = T.StructType([T.StructField("events_seen", T.LongType()), T.StructField("registrations", T.LongType())])


def count_trigger_updates(stream: DataFrame, folder: str, every: int = 10) -> DataStreamWriter:
    """Cumulative registrations after every ``every``-th distinct event of the log, in ``folder/output``.

    The log must arrive in seq order; a redelivered copy (same event_id and
    seq) is skipped even in a later micro-batch, because the counter keeps the
    last seq and the event ids seen at it.  The counter is one small row.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, number: int) -> None:
        before = read_batch(spark, f"{folder}/counter", COUNTER, number - 1).first()
        seen, registrations, last_seq, last_ids = before or (0, 0, None, [])
        events = batch.select("event_id", "seq", "event_type").distinct()
        if last_seq is not None:
            again = (F.col("seq") == last_seq) & F.col("event_id").isin(*last_ids)
            events = events.where((F.col("seq") >= last_seq) & ~again)
        flagged = events.withColumn(
            "_reg", F.when(F.col("event_type") == REGISTRATION, 1).otherwise(0).cast("long")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        scanned = prefix_scan(
            flagged,
            order_by=["seq", "event_id"],
            aggregates={"_n": ("sum", F.lit(1).cast("long")), "_r": ("sum", F.col("_reg"))},
        )
        totals = scanned.select(
            (F.col("_n") + seen).alias("events_seen"), (F.col("_r") + registrations).alias("registrations")
        )
        write_batch(totals.where(F.col("events_seen") % every == 0), f"{folder}/output", number)
        added = flagged.agg(F.count("*").alias("n"), F.sum("_reg").alias("r"), F.max("seq").alias("top")).first()
        if added["n"]:
            newest = [r["event_id"] for r in flagged.where(F.col("seq") == added["top"]).select("event_id").collect()]
            last_ids = newest + (last_ids if added["top"] == last_seq else [])
            seen, registrations, last_seq = seen + added["n"], registrations + added["r"], added["top"]
        write_batch(
            spark.createDataFrame([(seen, registrations, last_seq, last_ids)], COUNTER), f"{folder}/counter", number
        )
        flagged.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")
