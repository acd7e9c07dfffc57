"""Surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

LANES = 65_536
_MAX_TASKS = 1 << 24
_ROWS_PER_TASK = 1 << 33


def with_surrogate_key(
    df: DataFrame, name: str, natural_key: Sequence[str], above: int = 0
) -> DataFrame:
    """Assign a unique key greater than ``above`` to each row that has no value in column ``name``.

    ``natural_key`` must be unique. A 64-bit hash of it would collide at billions of rows, and
    consecutive numbering would need a global sort. Instead, the hash only assigns rows to
    buckets, and each bucket is numbered independently. The keys have gaps, but they depend
    only on the input rows, so a retried task generates the same keys.
    """
    bucket = pmod(xxhash64(*natural_key), lit(LANES))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*natural_key))
    surrogate_key = (row_number - 1).cast("bigint") * LANES + bucket + (above + 1)
    if name in df.columns:
        return df.withColumn(name, coalesce(name, surrogate_key))
    return df.select(surrogate_key.alias(name), "*")


def with_serial_number(df: DataFrame, name: str, above: int = 0) -> DataFrame:
    """Assign each row a unique number greater than ``above``, without a shuffle.

    Each partition uses its own disjoint sequence. The numbers depend on the partitioning, so they
    are stable only after the rows are written.
    """
    row_index = monotonically_increasing_id() % _ROWS_PER_TASK
    serial_number = row_index * _MAX_TASKS + spark_partition_id() + (above + 1)
    return df.select(serial_number.alias(name), "*")
