"""Joins that Spark does not provide or that need special handling for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, xxhash64

from bindery.functions.columns import null_safe_match
from bindery.operators.ordered import RunningLast, OrderedRows
from bindery.sources.scratch import materialize


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as a regular grouping value.

    A window would process an entire group in one task. Instead, the aggregates are materialized
    so Spark knows their actual size: small results are broadcast without shuffling ``df``, and
    large ones use a shuffle join in which adaptive query execution splits skewed partitions.
    ``df`` is read twice.
    """
    aggregated_df = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    lookup_df = materialize(aggregated_df).select(
        struct(*group_cols).alias("_group"), *aggregates
    )
    return df.join(lookup_df, null_safe_match(group_cols, "_group")).drop("_group")


def join_as_of(
    events: DataFrame, versions: DataFrame, key_cols: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each event to the latest version of its key with ``since`` at or before ``at``.

    A version with a null ``since`` has no lower time bound, and unmatched events get nulls.
    A range join would pair every event of a key with each of its versions. Instead, both inputs
    are unioned into one timeline and the versions are forward-filled. Events with the same
    timestamp are salted with a hash of their content, so they can also be distributed across
    tasks.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (*key_cols, since)
    ]
    keyed_versions = versions.dropna(subset=list(key_cols))

    def to_timeline(
        df: DataFrame, time_col: str, source_order: int, **payload: Column
    ) -> DataFrame:
        sort_keys = {
            "_time": col(time_col),
            "_turn": lit(source_order),
            "_spread": xxhash64("*"),
        }
        return df.withColumns({**sort_keys, **payload}).select(
            *key_cols, *sort_keys, *payload
        )

    timeline_df = to_timeline(
        keyed_versions, since, 0, _version=struct(*attribute_cols)
    ).unionByName(
        to_timeline(events, at, 1, _event=struct(*events.columns)),
        allowMissingColumns=True,
    )
    ordered = OrderedRows.of(timeline_df, key_cols, ["_time", "_turn", "_spread"])
    matched_df = ordered.compute(_match=RunningLast("_version")).rows
    return matched_df.where(isnotnull("_event")).select("_event.*", "_match.*")
