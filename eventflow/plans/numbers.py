"""Jobs over the stream of numbers: maps, filters, fan-out, labels and
running sums by parity, each as a built-in form and, where users bring
their own logic, through a function hook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.config import job_dir
from eventflow.functions.numbers import checked_times, fizzbuzz, is_even
from eventflow.operators.hooks import flat_map, map_values, process_records, running_reduce
from eventflow.operators.rows import expand_below, expand_pairs as pairs_of
from eventflow.operators.scan import prefix_scan
from eventflow.sinks.text import lines_as, write_lines
from eventflow.sources.tables import load_table


def _numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "number_feed")


def double_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number doubled, one row per input; overflow fails rather than wraps."""
    return _numbers(spark, base_dir).select("seq", "n", checked_times(F.col("n"), 2).alias("doubled"))


def double(n: int) -> int:
    """A user's scalar function: twice its input."""
    return n * 2


def udf_double_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doubling through the scalar-function hook, declared to return bigint."""
    return map_values(_numbers(spark, base_dir), double, "n", "doubled", "bigint").select("seq", "n", "doubled")


def expand_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-null n becomes (slot 0, n) and (slot 1, n + 1)."""
    return pairs_of(_numbers(spark, base_dir), F.col("n"), ["seq"])


def keep_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers divisible by 2, zero and negatives included; nulls dropped."""
    return _numbers(spark, base_dir).where(is_even(F.col("n"))).select("seq", "n")


def fizzbuzz_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """fizzbuzz / fizz / buzz / decimal text for every non-null number."""
    numbers = _numbers(spark, base_dir).where(F.col("n").isNotNull())
    return numbers.select("seq", F.col("n").alias("number"), fizzbuzz(F.col("n")).alias("result"))


def expand_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each n becomes the values 1 .. n - 1 (nothing for n below 2 or null)."""
    return expand_below(_numbers(spark, base_dir), F.col("n"), ["seq", "n"])


def below(n: int):
    """A user's table function: the values 1 .. n - 1, one at a time."""
    yield from range(1, n)


def udtf_expand_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1 .. n - 1 expansion through the table-function hook."""
    return flat_map(_numbers(spark, base_dir), below, "n", "value", "bigint", keep=["seq", "n"])


def below_with_context(record: dict, context):
    """A user's process function: emits (seq, n, v) for v in 1 .. n - 1; ignores the context."""
    n = record["n"]
    if n is None:
        return
    for v in range(1, n):
        yield (record["seq"], n, v)


def process_expand_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1 .. n - 1 expansion through the per-record process-function hook."""
    return process_records(
        _numbers(spark, base_dir), below_with_context, "seq bigint, n bigint, value bigint"
    )


def _parity_input(spark: SparkSession, base_dir: str) -> DataFrame:
    numbers = _numbers(spark, base_dir).where(F.col("n").isNotNull())
    return numbers.withColumn("is_even", is_even(F.col("n")))


def running_sum_by_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of n per parity in seq order, one row per non-null number."""
    scanned = prefix_scan(
        _parity_input(spark, base_dir),
        order_by=["seq"],
        aggregates={"running_sum": ("sum", F.col("n"))},
        keys=["is_even"],
    )
    return scanned.select("seq", "is_even", "n", "running_sum")


def add(a: int, b: int) -> int:
    """A user's reduce function."""
    return a + b


def custom_reduce_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parity running sum through the reduce hook, seeded by each key's first value."""
    reduced = running_reduce(
        _parity_input(spark, base_dir).select("seq", "is_even", "n"),
        add,
        value="n",
        order_by=["seq"],
        keys=["is_even"],
        out="running_sum",
        return_type="bigint",
    )
    return reduced.select("seq", "is_even", "n", "running_sum")


def write_expanded_pairs(
    spark: SparkSession, base_dir: str, path: str, writers: int | None = None, overwrite: bool = False
) -> None:
    """Write the expand_pairs values as decimal text lines into folder ``path``."""
    write_lines(expand_pairs(spark, base_dir), F.col("value"), path, writers=writers, overwrite=overwrite)


def numbers_text_sink(spark: SparkSession, base_dir: str, writers: int | None = None) -> DataFrame:
    """Write the pair expansion as text lines with ``writers`` part files, read them back."""
    path = f"{job_dir(spark, 'numbers_text_sink')}/lines"
    write_expanded_pairs(spark, base_dir, path, writers=writers)
    return lines_as(spark, path, "value", "bigint")
