"""Sales export jobs: typed ingest with quarantine, merge by transaction,
totals, and record text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.config import job_dir
from eventflow.functions.formats import sales_order_text as order_text
from eventflow.operators.scan import prefix_scan
from eventflow.sinks.text import write_lines
from eventflow.sources.sales import FIELDS, invalid_lines, parse_sales_lines, valid_orders
from eventflow.sources.schemas import SALES_ORDER
from eventflow.sources.tables import load_table
from eventflow.streaming.tables import exists, without


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_sales_lines(load_table(spark, base_dir, "sales_feed"))


def typed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid line as a typed row (repeated lines kept), with its seq."""
    return valid_orders(_parsed(spark, base_dir), keep=["seq"])


def sales_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines refused by the ingest, with file, line number and reason."""
    return invalid_lines(_parsed(spark, base_dir))


def write_sales_ingest(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write typed rows and quarantined lines as two Parquet tables.

    Parsing is a cheap projection, so each output re-reads and re-parses the
    lines rather than materializing an intermediate table.
    """
    parsed = parse_sales_lines(lines)
    valid_orders(parsed, keep=["seq"]).write.mode("errorifexists").parquet(typed_path)
    invalid_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)


def sales_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales rows, written with the quarantine to the job folder and read back."""
    folder = job_dir(spark, "sales_csv_ingest")
    write_sales_ingest(load_table(spark, base_dir, "sales_feed"), f"{folder}/typed", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/typed")


def latest_by_transaction(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction_id: the values of its line with the largest seq.

    One aggregation with a map-side partial step; a redelivered file adds
    nothing new because its lines carry the same values.  With ``columns``
    only those values are carried through the shuffle.
    """
    values = [c for c in (columns or FIELDS) if c != "transaction_id"]
    latest = typed.groupBy("transaction_id").agg(F.max_by(F.struct(*values), F.col("seq")).alias("_row"))
    return latest.select("transaction_id", *[F.col(f"_row.{c}").alias(c) for c in values])


def merged_sales(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction_id, the line with the largest seq winning
    (optionally only ``columns`` of it)."""
    return latest_by_transaction(typed_sales(spark, base_dir), columns)


MERGED = T.StructType([T.StructField("seq", T.LongType()), *SALES_ORDER.fields])


def merge_sales(typed: DataFrame, path: str) -> DataFrame:
    """Add one load of typed rows to the sales in ``path`` and return them, one row per transaction_id.

    The line with the largest seq counts, in whatever order loads come; a load
    adds only lines that are not there yet, so a file loaded twice changes nothing.
    """
    spark = typed.sparkSession
    load = latest_by_transaction(typed, [c for c in MERGED.names if c != "transaction_id"]).select(*MERGED.names)
    if exists(spark, path):
        load = without(load, spark.read.schema(MERGED).parquet(path), ["transaction_id", "seq"])
    load.write.mode("append").parquet(path)
    return latest_by_transaction(spark.read.schema(MERGED).parquet(path))


def sales_merge_by_transaction(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the sales feed into the table keyed by transaction_id in ``folder``.

    The feed is one load; loads into the same ``folder`` meet.
    """
    return merge_sales(typed_sales(spark, base_dir), f"{folder or job_dir(spark, 'sales_merge')}/sales")


TOTALS_INPUT = ["quantity", "total_amount"]


def _totals(merged: DataFrame, key: str) -> DataFrame:
    return merged.groupBy(key).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).cast("double").alias("amount"),
    )


def sales_totals_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and amount per product category (as parsed; null is a group)."""
    return _totals(merged_sales(spark, base_dir, ["product_category", *TOTALS_INPUT]), "product_category")


def sales_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and amount per date text (not validated; null is a group)."""
    return _totals(merged_sales(spark, base_dir, ["date", *TOTALS_INPUT]), "date")


def sales_order_lines(merged: DataFrame) -> DataFrame:
    return merged.select("transaction_id", order_text(*[F.col(c) for c in FIELDS]).alias("line"))


def sales_order_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merged order as its one-line record text; the lines are also written
    to a text output in the job folder."""
    lines = sales_order_lines(merged_sales(spark, base_dir))
    write_lines(lines, F.col("line"), f"{job_dir(spark, 'sales_order_text')}/lines")
    return lines


def customer_running_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the running total amount in transaction_id order.

    A customer with a large share of sales is split over ordered ranges of
    transaction ids instead of being summed in one task.
    """
    merged = merged_sales(spark, base_dir, ["customer_id", "total_amount"]).where(
        F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    scanned = prefix_scan(
        merged.select("customer_id", "transaction_id", "total_amount"),
        order_by=["transaction_id"],
        aggregates={"running_amount": ("sum", F.col("total_amount"))},
        keys=["customer_id"],
        cuts_from=typed_sales(spark, base_dir),
    )
    return scanned.select("customer_id", "transaction_id", "total_amount", "running_amount")
