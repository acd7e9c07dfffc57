"""DataFrame equivalents of SQL DML statements; each returns the resulting rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from bindery.functions.columns import ColumnLike, is_distinct_from

BEFORE_COL = "_before"
REMOVED_COL = "_removed"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``.

    Uses an aggregate instead of a window: partial aggregation reduces each partition to one row
    per key before the shuffle, so a hot key costs no more than any other.
    """
    latest = max_by(struct("*"), struct(*order_by))
    value_exprs = [f"_last.`{name}`" for name in df.columns if name not in key_cols]
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("_last"))
        .selectExpr(*key_cols, *value_exprs)
    )


def descending_sort_key(integer: ColumnLike) -> Column:
    """Return an ``order_by`` expression that sorts integers descending and cannot overflow."""
    return bitwise_not(integer)


def among(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``."""
    return df.join(keys, keys.columns, "left_semi")


def filter_new_keys(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``."""
    return source.join(target, list(key_cols), "left_anti")


def filter_newer_records(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
) -> DataFrame:
    """Return source rows that have a new key or are newer than the target row by ``order_by``.

    Adds the superseded target row as the struct column ``_before``.
    """
    sort_key = struct(*order_by)
    existing_df = target.select(
        *key_cols, struct("*").alias(BEFORE_COL), sort_key.alias("_stored_rank")
    )
    is_newer = isnull("_stored_rank") | (sort_key > col("_stored_rank"))
    return (
        source.join(existing_df, list(key_cols), "left")
        .where(is_newer)
        .drop("_stored_rank")
    )


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with matching keys."""
    return filter_new_keys(target, source, key_cols).unionByName(source)


def drop_removed(changes: DataFrame) -> DataFrame:
    """Drop the changes flagged ``_removed``."""
    return (
        delete_where(changes, col(REMOVED_COL))
        if REMOVED_COL in changes.columns
        else changes
    )


def apply(target: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Apply changes like :func:`upsert`, treating those flagged ``_removed`` as deletes."""
    return filter_new_keys(target, changes, key_cols).unionByName(
        drop_removed(changes).select(target.columns)
    )


def update_where(df: DataFrame, condition: Column, **assignments: Column) -> DataFrame:
    """Apply ``UPDATE ... SET ... WHERE``, evaluating all assignments against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``DELETE ... WHERE``, keeping rows for which the condition is null."""
    return df.where(is_distinct_from(condition, lit(True)))


def compute_changes(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the minimal change set that turns ``target`` into ``source``.

    Inserted and updated rows have their source values; deleted rows have their target values and
    ``_removed`` set. ``_before`` holds the target values, if any. Columns in ``keep``, such as
    surrogate keys, are not compared and retain their target value.
    """
    compare_cols = [name for name in target.columns if name not in (*key_cols, *keep)]
    before_df = target.select(*key_cols, *keep, struct(*compare_cols).alias(BEFORE_COL))
    after_df = source.select(*key_cols, struct(*compare_cols).alias("_after"))
    changed_df = before_df.join(after_df, list(key_cols), "full").where(
        is_distinct_from(BEFORE_COL, "_after")
    )
    result_df = changed_df.withColumn("_row", coalesce("_after", BEFORE_COL))
    return result_df.select(
        *key_cols, *keep, "_row.*", BEFORE_COL, isnull("_after").alias(REMOVED_COL)
    )
