"""Parquet partitioning strategies for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lit,
    pmod,
    size,
    spark_partition_id,
    substring_index,
    xxhash64,
)

PARTITION_COLUMN = "_part"
MAX_PARTITIONS = 1_024
KEYS_PER_RANGE_SETTING = "spark.bindery.keysPerRange"
DEFAULT_KEYS_PER_RANGE = 1 << 22
MAX_FILES_PER_PARTITION = 64
_WRITERS_PER_PARTITION = 8


class Partitioning(NamedTuple):
    """A partition spec defined by a SQL expression that maps ``column`` to a range index.

    Ranges are assigned to partitions round-robin, so even sparse IDs produce at most
    ``MAX_PARTITIONS`` partitions, and a batch of recent IDs touches only a few.
    """

    column: str | None
    ranges: str

    @classmethod
    def by_range(cls, column: str, width: int) -> Partitioning:
        """Partition an integer column into ranges of ``width`` values."""
        return cls(column, f"{column} DIV {width}")

    @classmethod
    def by_key(cls, df: DataFrame, key_cols: Sequence[str]) -> Partitioning:
        """Range-partition by the first bigint key column.

        Tables without one (e.g. keyed by date or name) are assumed small and left unpartitioned.
        """
        id_cols = [name for name in key_cols if dict(df.dtypes)[name] == "bigint"]
        width = int(
            df.sparkSession.conf.get(
                KEYS_PER_RANGE_SETTING, str(DEFAULT_KEYS_PER_RANGE)
            )
        )
        return cls.by_range(id_cols[0], width) if id_cols else UNPARTITIONED

    @property
    def number(self) -> Column:
        """The expression that computes each row's partition value."""
        return expr(f"string(pmod({self.ranges}, {MAX_PARTITIONS}))")

    def follows(self, key_cols: Sequence[str]) -> bool:
        """Return whether ``key_cols`` is non-empty and rows with equal keys share a partition."""
        return bool(key_cols) and (self == UNPARTITIONED or self.column in key_cols)

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would produce too many files."""
        files_df = df.select(
            spark_partition_id(), self.number.alias(PARTITION_COLUMN)
        ).distinct()
        num_files, num_partitions = files_df.agg(
            count("*"), size(collect_set(PARTITION_COLUMN))
        ).first()
        return num_files > num_partitions * MAX_FILES_PER_PARTITION

    def assign(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column, optionally rebalancing rows to avoid many small files."""
        df = df.withColumn(PARTITION_COLUMN, self.number)
        if self.column is None or not rebalance:
            return df
        writer_id = pmod(xxhash64(self.column), lit(_WRITERS_PER_PARTITION))
        rebalanced_df = df.withColumn("_writer", writer_id).hint(
            "rebalance", PARTITION_COLUMN, "_writer"
        )
        return rebalanced_df.drop("_writer")


UNPARTITIONED = Partitioning(None, "0")
# For append-only tables: each write goes to the partition for its load date.
BY_LOAD_DAY = Partitioning(None, "unix_date(current_date())")


def get_file_partition() -> Column:
    """Extract the partition value from each row's source file path."""
    path_suffix = substring_index("_metadata.file_path", f"/{PARTITION_COLUMN}=", -1)
    return substring_index(path_suffix, "/", 1)
