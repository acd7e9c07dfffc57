"""Daily time series operators. Inputs have one row per day, so the date range bounds window size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    lead,
    posexplode,
    sequence,
    trunc,
    when,
)


def fill_missing_days(daily_df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Return one row per date from the first to the last, filling missing dates with 0."""
    fill_until = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), col(date_col)
    )
    exploded = daily_df.withColumn("_until", fill_until).select(
        value_col, posexplode(sequence(date_col, "_until")).alias("_offset", date_col)
    )
    return exploded.select(
        date_col,
        when(col("_offset") == 0, col(value_col)).otherwise(0).alias(value_col),
    )


def cumulative_sum(value_col: str, date_col: str) -> Column:
    """Return the running total from the start of the series through each row's date."""
    return F.sum(value_col).over(Window.orderBy(date_col))


def trailing_mean(value_col: str, date_col: str, window_size: int) -> Column:
    """Return the moving average over up to ``window_size`` rows, ending at the current row."""
    return avg(col(value_col).cast("double")).over(
        Window.orderBy(date_col).rowsBetween(1 - window_size, 0)
    )


def month_to_date(value_col: str, date_col: str) -> Column:
    """Return the running total from the first of the month through each row's date."""
    return F.sum(value_col).over(
        Window.partitionBy(trunc(date_col, "month")).orderBy(date_col)
    )
