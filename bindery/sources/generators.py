"""Generators for date ranges and synthetic data."""

from __future__ import annotations

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from bindery.functions.columns import bucketize
from bindery.functions.dates import MICROS_PER_DAY

# Status distribution of generated orders, in percent.
STATUS_WEIGHTS = {
    "paid": 10,
    "shipped": 30,
    "pending": 30,
    "cancelled": 20,
    "refunded": 10,
}


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date, col_name: str
) -> DataFrame:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(col_name)
    )


def generate_orders(
    spark: SparkSession, num_orders: int, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate load-test orders with weighted statuses, placed in the year before ``as_of``.

    Values are derived from hashes of the ID, so they do not depend on partitioning.
    """

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(salt)), lit(num_buckets))

    placed_at = timestamp_micros(
        unix_micros(lit(as_of)) - hash_bucket("age", 365 * MICROS_PER_DAY)
    )
    status = bucketize(
        hash_bucket("status", 100),
        list(accumulate(STATUS_WEIGHTS.values()))[:-1],
        list(STATUS_WEIGHTS),
    )
    return spark.range(1, num_orders + 1).withColumns(
        {"placed_at": placed_at, "status": status}
    )
