"""User functions and aggregates over the windows of a stream.

Every micro-batch is handled as a batch job: windows that end before the watermark
are finished by any batch operator (a function over whole windows, a mergeable
aggregate or built-in expressions), and only the rows of those still open are
kept in a table for the next batch.  A state store would take in every row of the
log, one by one.  No function has to be written for streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.streaming.runner import run_available
from eventflow.streaming.tables import after, last_batch, move_mark, read_batch, read_batches, write_batch
from eventflow.streaming.windows import DELAY


def finished_windows(
    stream: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    time_col: str,
    size: str,
    folder: str,
    delay: str = DELAY,
) -> DataFrame:
    """What ``finish`` makes of the rows of all windows of ``size``, after all available input.

    ``finish`` gets the rows of several windows at once, each window whole and
    equal rows once.  It is called once for every closed window, and again in each
    result for those still open, with which the job goes on when it is run with
    the same ``folder`` again.  A row whose window has closed is late and dropped.
    """
    spark, marks, waiting = stream.sparkSession, f"{folder}/marks", f"{folder}/waiting"

    def ending_after(rows: DataFrame, mark: int | None, so: bool = True) -> DataFrame:
        """Rows whose window ends after the watermark, or all the others."""
        marked = rows.withColumn("_open", after(F.window(time_col, size).end, mark))
        return marked.where(F.col("_open") == so).drop("_open")

    def process(batch: DataFrame, number: int) -> None:
        before, now = move_mark(batch, time_col, delay, marks, number)
        kept = read_batch(batch.sparkSession, waiting, stream.schema, number - 1)
        rows = ending_after(batch, before).unionByName(kept)
        write_batch(finish(ending_after(rows, now, False).distinct()), f"{folder}/output", number)
        write_batch(ending_after(rows, now).distinct(), waiting, number)

    timed = stream.where(F.col(time_col).isNotNull())
    run_available(timed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(process))
    still_open = finish(read_batch(spark, waiting, stream.schema, last_batch(spark, marks)))
    closed = read_batches(spark, f"{folder}/output", still_open.schema)
    return closed.select(*still_open.columns).unionByName(still_open)
