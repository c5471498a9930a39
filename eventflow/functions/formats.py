"""Record text formats for text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(value: Column) -> Column:
    """Decimal text of a number (doubles in shortest round-trip form with at
    least one fractional digit); null prints as ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def sales_order_text(
    transaction_id: Column,
    date: Column,
    customer_id: Column,
    gender: Column,
    age: Column,
    product_category: Column,
    quantity: Column,
    price_per_unit: Column,
    total_amount: Column,
) -> Column:
    """The one-line record text of a sales order, e.g.
    ``SalesOrder{transactionId=1, date=2023-11-24, customerId='C1', gender='Male',
    age=34, productCategory='Beauty', quantity=3, pricePerUnit=50.0, totalAmount=150.0}``."""
    return F.format_string(
        "SalesOrder{transactionId=%s, date=%s, customerId='%s', gender='%s', age=%s, "
        "productCategory='%s', quantity=%s, pricePerUnit=%s, totalAmount=%s}",
        *[
            as_text(c)
            for c in (
                transaction_id,
                date,
                customer_id,
                gender,
                age,
                product_category,
                quantity,
                price_per_unit,
                total_amount,
            )
        ],
    )
