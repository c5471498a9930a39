"""Typed sales orders from lines of CSV exports.

Each export starts with a header; fields are bound to the sales-order
schema by position, never by header name.  Parsing is a projection of
built-in expressions, so it runs inside whole-stage code generation and
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.sources.schemas import SALES_HEADER, SALES_ORDER

FIELDS = SALES_ORDER.fieldNames()
# Plain decimal integers, and plain decimals with an optional exponent.
INTEGER_TEXT = "^[+-]?[0-9]+$"
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _typed(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok flag) of a trimmed, blank-as-null field."""
    if isinstance(data_type, T.IntegerType):
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    elif isinstance(data_type, T.DoubleType):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    else:
        return text, F.lit(True)
    return value, text.isNull() | value.isNotNull()


def parse_sales_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse every line into the nine typed fields plus ``reason``.

    One trailing CR is dropped; empty lines and header lines are skipped
    (no output row).  A line is invalid (``reason`` not null) unless it has
    exactly nine comma-separated fields, each numeric field is blank or
    parses as its type, and transaction_id is present.  Fields are trimmed
    of spaces and a blank field is null.  Other columns of ``lines`` are kept.

    The parse runs in stages (split once, then trimmed fields, then typed
    values, then the verdict) so that no stage recomputes the split or a
    field's parse inside the conditional expressions of the next.
    """
    text = F.regexp_replace(F.col(line), "\\r\\z", "")
    kept = lines.withColumn("_text", text).where((F.col("_text") != "") & (F.col("_text") != SALES_HEADER))
    split = kept.withColumn("_parts", F.split(F.col("_text"), ",", -1))
    fields = split.withColumns(
        {f"_raw_{name}": F.nullif(F.trim(F.get(F.col("_parts"), i)), F.lit("")) for i, name in enumerate(FIELDS)}
    ).withColumn("_count", F.size("_parts"))
    typed, checks = {}, {}
    for field in SALES_ORDER.fields:
        typed[field.name], checks[field.name] = _typed(F.col(f"_raw_{field.name}"), field.dataType)
    values = fields.withColumns(typed).withColumns(
        {f"_ok_{name}": check for name, check in checks.items()}
    )
    reason = F.when(F.col("_count") != len(FIELDS), F.format_string("expected 9 fields, got %d", F.col("_count")))
    for name in FIELDS:
        reason = reason.when(~F.col(f"_ok_{name}"), F.lit(f"bad {name}"))
    reason = reason.when(F.col("transaction_id").isNull(), F.lit("missing transaction_id"))
    helpers = ["_text", "_parts", "_count", *[f"_raw_{n}" for n in FIELDS], *[f"_ok_{n}" for n in FIELDS]]
    return values.withColumn("reason", reason).drop(*helpers)


def _rows_where(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``parsed`` meeting ``condition``.

    A plain filter on the verdict would be pushed below the staged parse with
    the whole parse inlined into its condition, so each row would be parsed
    many times.  Emitting a one-row array for the rows that qualify (and
    nothing for the others) keeps the verdict where it is computed.
    """
    chosen = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(F.inline(chosen))


def valid_orders(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Typed rows of the lines that parsed."""
    return _rows_where(parsed, F.col("reason").isNull(), [*keep, *FIELDS])


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: where the line came from and why it was refused."""
    return _rows_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "line", "reason"])
