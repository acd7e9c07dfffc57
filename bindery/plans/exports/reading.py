"""Readers for the flat order exports, in Parquet or the CSV interchange format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pmod, spark_partition_id

from bindery.functions.numbers import finite
from bindery.functions.parsing import parse_day
from bindery.jobs import job
from bindery.sources.csv_files import read_csv, write_csv
from bindery.sources.inputs import SCHEMAS, read_table
from bindery.sources.scratch import new_scratch_path
from bindery.sources.warehouse import Warehouse

PREVIEW_ROWS = 20
# Order columns that jobs use as grouping or join keys.
SHUFFLE_KEYS = ("order_id", "customer_id", "book_id", "country")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``order_exports`` table."""
    return read_table(spark, data_dir, "order_exports")


def read_order_files(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    multi_line: bool = False,
    schema: str | None = SCHEMAS["order_exports"],
) -> DataFrame:
    """Read orders from ``csv_path``, or from a fresh CSV export of the table if it is omitted.

    Supplied files are split across tasks unless ``multi_line`` is set; see :func:`read_csv`.
    """
    if csv_path is None:
        csv_path = new_scratch_path(spark)
        multi_line = True
        write_csv(read_exports(spark, data_dir), csv_path)
    return read_csv(spark, csv_path, schema, multi_line)


def with_measures(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``revenue``; each is null if its inputs are missing or invalid."""
    revenue = col("quantity") * finite("price_each")
    return orders.withColumns(
        {"order_date": parse_day("placed_at"), "revenue": revenue}
    )


def is_paid() -> Column:
    """Return a predicate that is true if the raw status is exactly ``paid``."""
    return col("status") == "paid"


def profile_partitions(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per non-empty partition, for the current layout and for a shuffle by each key.

    Also reports each partition's share of all rows and its size relative to the mean. Shuffle
    partition ids are computed from the key hashes, without repartitioning the input.
    """
    num_partitions = lit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hash_partition_cols = (
        pmod(F.hash(key), num_partitions).alias(f"by_{key}") for key in keys
    )
    partition_ids = df.select(
        spark_partition_id().alias("as_read"), *hash_partition_cols
    )
    grouped = partition_ids.unpivot([], None, "layout", "partition_id").groupBy(
        "layout", "partition_id"
    )
    row_count = col("row_count")
    layout_window = Window.partitionBy("layout")
    skew_metrics = {
        "share": row_count / F.sum(row_count).over(layout_window),
        "times_mean": row_count / avg(row_count).over(layout_window),
    }
    profile = grouped.agg(expr("count(*) AS row_count")).withColumns(skew_metrics)
    return profile.orderBy("layout", "partition_id")


@job
def csv_inferred_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load all order files into a table using schema inference, and preview its first rows.

    Types are inferred from all rows, so one unparseable amount makes that column a string.
    """
    table = Warehouse(spark, target).table("orders_inferred")
    inferred_df = read_order_files(spark, data_dir, csv_path, multi_line, schema=None)
    orders = table.overwrite(inferred_df).rows
    return orders.orderBy(orders.columns).limit(PREVIEW_ROWS)


@job
def partition_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how orders are distributed across partitions, and which keys would skew a shuffle."""
    return profile_partitions(read_exports(spark, data_dir), SHUFFLE_KEYS)
