"""Helpers for evaluating a column expression on a list of values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, SparkSession

from tests.comparison import collect_rows

ColumnFunction = Callable[[str], Column]


def evaluate(
    spark: SparkSession, column_fn: ColumnFunction, values: Iterable, data_type="string"
) -> list:
    """Apply ``column_fn`` to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn("value")))]


def assert_maps(
    spark: SparkSession, column_fn: ColumnFunction, cases: Mapping, data_type="string"
) -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases
