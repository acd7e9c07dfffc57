"""Top-N, exact quantile and NTILE operators that avoid a single-partition sort."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from bindery.functions.columns import ColumnLike
from bindery.operators.ordered import OrderedRows, RowNumber, RunningSum
from bindery.operators.slicing import serialize_boundary, parse_sorted_boundaries
from bindery.sources.scratch import stage


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    For limits up to 1,000, Spark applies the limit in every task before the shuffle, so even a
    heavily skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return linearly interpolated quantiles of the non-null values, or [] if there are none.

    ``rows`` is scanned once to count each distinct value. The cumulative count then gives the
    positions that each value occupies in sort order.
    """
    frequencies = (
        rows.select(column).dropna().groupBy(column).agg(expr("count(*) AS _copies"))
    )
    staged = stage(frequencies, total=F.sum("_copies"))
    if not staged.count:
        return []

    def value_at(position: int) -> Column:
        return F.min(when(col("_through") > position, col(column))).cast("double")

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (staged.metrics["total"] - 1)
        lower = value_at(math.floor(position))
        upper = value_at(math.ceil(position))
        return lower + (upper - lower) * (position % 1)

    ordered = OrderedRows.of(staged.rows, [], [column], staged.count)
    cumulative_counts = ordered.compute(_through=RunningSum("_copies")).rows
    return list(
        cumulative_counts.agg(*map(interpolate_quantile, probabilities)).first()
    )


def ntile(
    rows: DataFrame, buckets: int, order_by: Sequence[str], row_count: int | None = None
) -> Column:
    """Build an expression equivalent to SQL ``NTILE`` over all of ``rows``, without a window.

    The first row of each bucket is collected as a boundary and every row is compared with the
    boundaries, so multiple rankings of the same rows need no join. ``order_by`` is ascending and
    must uniquely identify each row.
    """
    count = rows.count() if row_count is None else row_count
    bucket_size, remainder = divmod(count, buckets)
    bucket_starts = [
        index * bucket_size + min(index, remainder) + 1 for index in range(1, buckets)
    ]
    sort_keys = rows.select(*order_by)
    numbered = (
        OrderedRows.of(sort_keys, [], order_by, count).compute(_place=RowNumber()).rows
    )
    boundary_rows = (
        numbered.where(col("_place").isin(bucket_starts))
        .select(serialize_boundary(order_by))
        .collect()
    )

    boundaries = parse_sorted_boundaries(
        (serialized for (serialized,) in boundary_rows), sort_keys.schema
    )
    boundary_flags = (
        (boundaries[index] <= struct(*order_by)).cast("int")
        for index in range(len(boundary_rows))
    )
    return sum(boundary_flags, lit(1))
