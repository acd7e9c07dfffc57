"""Scaling and encoding of model features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    covar_pop,
    lit,
    raise_error,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from bindery.functions.columns import ColumnLike, as_column
from bindery.functions.numbers import is_finite
from bindery.operators.joins import with_group_aggregates
from bindery.operators.ordered import OrderedRows, RowNumber
from bindery.sources.scratch import stage


@dataclass(frozen=True)
class ColumnStats:
    """A column's min, max, mean and population standard deviation; all None if it has no values."""

    minimum: float | None
    maximum: float | None
    mean: float | None
    deviation: float | None

    def unit_scaled(self, value: ColumnLike) -> Column:
        """Min-max scale the value to [0, 1]; return 0 if the column is constant."""
        if self.minimum == self.maximum:
            return lit(0.0)
        return (as_column(value) - self.minimum) / (self.maximum - self.minimum)

    def standardised(self, value: ColumnLike) -> Column:
        """Return the value's z-score, or 0 if the column is constant."""
        if self.minimum == self.maximum:
            return lit(0.0)
        return (as_column(value) - self.mean) / self.deviation


def compute_column_stats(df: DataFrame, *columns: ColumnLike) -> list[ColumnStats]:
    """Compute summary statistics for each column in a single pass."""
    values = [as_column(column).cast("double") for column in columns]
    aggregates = (array(F.min(v), F.max(v), avg(v), stddev_pop(v)) for v in values)
    return [ColumnStats(*stats) for stats in df.agg(*aggregates).first()]


def with_group_z_score(
    df: DataFrame, group_col: str, value: ColumnLike, name: str
) -> DataFrame:
    """Add a z-score column ``name``, using each group's mean and sample standard deviation.

    The z-score is 0 for constant groups. These are detected by comparing min and max, because
    rounding error can leave the standard deviation of equal values slightly above 0.
    """
    value = as_column(value)
    stddev = when(F.min(value) < F.max(value), stddev_samp(value))
    with_stats_df = with_group_aggregates(
        df, [group_col], _mean=avg(value), _deviation=stddev
    )
    z_score = zeroifnull(try_divide(value - col("_mean"), "_deviation"))
    return with_stats_df.withColumn(name, z_score).drop("_mean", "_deviation")


def checked_finite(name: str) -> Column:
    """Return the column with a check that fails the job on null, NaN or infinite values."""
    error = raise_error(f"{name} is not a finite number")
    return when(is_finite(name), col(name)).otherwise(error).alias(name)


def correlation(left: ColumnLike, right: ColumnLike) -> Column:
    """Return a Pearson correlation aggregate; a constant column gives null instead of an error."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))


def index_categories(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return distinct non-null ``column`` values with a zero-based sort index in ``index_col``."""
    categories = stage(df.select(column).dropna().distinct())
    ordered = OrderedRows.of(categories.rows, [], [column], categories.count)
    numbered_df = ordered.compute(_number=RowNumber()).rows
    return numbered_df.selectExpr(column, f"int(_number - 1) AS {index_col}")


def one_hot(index: ColumnLike, num_categories: int) -> Column:
    """One-hot encode ``index`` as an array of length ``num_categories``; all zeros for null."""
    index, zero = as_column(index), lit(0)
    prefix = array_repeat(zero, index)
    suffix = array_repeat(zero, num_categories - 1 - index)
    return coalesce(
        concat(prefix, array(lit(1)), suffix), array_repeat(zero, num_categories)
    )
