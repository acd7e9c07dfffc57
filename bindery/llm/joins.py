"""Skew-resistant joins against materialized tables of known size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bindery.sources.files import Folder
from bindery.sources.scratch import WriteResult, stage

MAX_BROADCAST_ROWS_SETTING = "spark.bindery.llm.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

_BYTES_PER_BROADCAST_ROW = 128
_MAX_BROADCAST_LOOKUP_ROWS = 20_000
_MAX_HOT_KEYS = 20_000
_ROWS_PER_SALT = 500


def broadcast_if_small(table: WriteResult, size: int | None = None) -> DataFrame:
    """Return the table's rows, with a broadcast hint if they fit the row and byte limits.

    ``size`` overrides the row count for tables with array columns.
    """
    return (
        broadcast(table.rows) if _is_small(table, size or table.count) else table.rows
    )


def lookup_join(
    df: DataFrame, table: WriteResult, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table that has one row per join key.

    A very small table is broadcast. Otherwise the keys of ``df`` are counted to find hot keys. Rows
    with a hot key are salted by content hash, and the lookup row is replicated for each salt.
    """
    on = list(on)
    if table.count <= _MAX_BROADCAST_LOOKUP_ROWS and _is_small(table, table.count):
        return df.join(broadcast(table.rows), on, how)

    num_partitions = lit(int(table.spark.conf.get("spark.sql.shuffle.partitions")))
    hot_keys = stage(
        df.groupBy(on)
        .count()
        .where(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(
            *on,
            least(ceil(col("count") / _ROWS_PER_SALT), num_partitions).alias("_salt"),
        )
    )
    if not hot_keys.count:
        return df.join(table.rows, on, how)

    left, right = (
        side.join(broadcast(hot_keys.rows), on, "left") for side in (df, table.rows)
    )
    num_salts = coalesce("_salt", lit(1))
    left = left.withColumn("_salt", pmod(xxhash64(*df.columns), num_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def _is_small(table: WriteResult, size: int) -> bool:
    max_rows = int(
        table.spark.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    max_bytes = max_rows * _BYTES_PER_BROADCAST_ROW
    return (
        size <= max_rows
        and Folder(table.spark, table.path).size_in_bytes() <= max_bytes
    )
