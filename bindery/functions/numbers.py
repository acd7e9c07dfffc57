"""Arithmetic helpers for monetary amounts and numeric measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from bindery.functions.columns import ColumnLike, as_column, sum_or_zero

AMOUNT_TYPE = "decimal(12,2)"
LINE_AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"


def is_finite(number: ColumnLike) -> Column:
    """Return false for NaN or infinite values, and null for null. Spark sorts NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def line_total(
    quantity: ColumnLike = "quantity", price: ColumnLike = "price_each"
) -> Column:
    """Return quantity times unit price as an exact decimal."""
    return (as_column(quantity) * as_column(price)).cast(LINE_AMOUNT_TYPE)


def sum_amounts(amount: ColumnLike, where: Column | None = None) -> Column:
    """Sum amounts exactly, optionally filtered by ``where``; return 0 if there are none."""
    return sum_or_zero(amount, where).cast(TOTAL_TYPE)


def percentage(count: ColumnLike, total: ColumnLike) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    return (as_column(count).cast("decimal(20,0)") * 100 / as_column(total)).cast(
        "decimal(5,2)"
    )
