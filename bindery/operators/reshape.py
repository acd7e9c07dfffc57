"""Reshaping operators: pivot, unpivot and paginated sorted lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from bindery.operators.ordered import OrderedRows, RowNumber


def pivot_to_wide(
    df: DataFrame,
    index_cols: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str | int] | None = None,
) -> DataFrame:
    """Pivot on ``pivot_col``, summing ``value_col`` and filling empty cells with 0.

    If ``pivot_values`` is omitted, Spark collects the distinct values and fails if there are more
    than ``spark.sql.pivotMaxValues``.
    """
    wide_df = (
        df.groupBy(*index_cols)
        .pivot(pivot_col, pivot_values and list(pivot_values))
        .sum(value_col)
    )
    return wide_df.fillna(0, subset=wide_df.columns[len(index_cols) :])


def unpivot_to_long(
    wide_df: DataFrame, index_cols: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Unpivot to one row per cell. This is the inverse of :func:`pivot_to_wide`."""
    unpivot_cols = [name for name in wide_df.columns if name not in index_cols]
    if not unpivot_cols:
        null_exprs = (f"string(NULL) AS {pivot_col}", f"double(NULL) AS {value_col}")
        return wide_df.selectExpr(*index_cols, *null_exprs).limit(0)
    return wide_df.unpivot(list(index_cols), unpivot_cols, pivot_col, value_col)


def collect_paged_lists(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    page_size: int,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's values in ascending order into ``page`` arrays numbered by ``page_no``.

    Only a group's last page can be shorter than ``page_size``, and no task holds more than one
    slice of a list. ``tie_break`` allows duplicate values to be distributed across tasks too.
    """
    projected = df.select(*group_by, value_col, *tie_break)
    numbered = (
        OrderedRows.of(projected, group_by, [value_col, *tie_break])
        .compute(_place=RowNumber())
        .rows
    )
    page_no = expr(f"(_place - 1) div {page_size} + 1 AS page_no")
    return numbered.groupBy(*group_by, page_no).agg(
        sort_array(collect_list(value_col)).alias("page")
    )
