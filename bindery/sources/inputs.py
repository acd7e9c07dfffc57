"""The platform's input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from bindery.sources.files import Folder

_LINEAGE_COLUMNS_DDL = """
    created_at timestamp, updated_at timestamp, source_lsn string, loaded_at timestamp,
    is_deleted boolean, deleted_at timestamp"""

SCHEMAS = {
    "shop_customers": f"""
        customer_id bigint, full_name string, email string, country string, city string,
        segment string, {_LINEAGE_COLUMNS_DDL}""",
    "authors": f"""
        author_id bigint, author_name string, author_country string, mentor_id bigint,
        {_LINEAGE_COLUMNS_DDL}""",
    "books": f"""
        book_id bigint, author_id bigint, title string, isbn string, genre string,
        publisher string, price decimal(9,2), published_at date, {_LINEAGE_COLUMNS_DDL}""",
    "shop_orders": f"""
        order_id bigint, customer_id bigint, order_status string, placed_at timestamp,
        {_LINEAGE_COLUMNS_DDL}""",
    "order_items": f"""
        order_item_id bigint, order_id bigint, book_id bigint, quantity int,
        price_each decimal(9,2), promotion_id string, promotion_name string,
        discount_amount decimal(9,2), tax_amount decimal(9,2), {_LINEAGE_COLUMNS_DDL}""",
    "wal_changes": """
        lsn string, xid string, slot_name string, data string, received_at timestamp""",
    "customer_topic": """
        topic_offset bigint, topic_partition int, message_key string, message_value string,
        received_at timestamp""",
    "customers_raw": """
        raw_event_id bigint, source_customer_id bigint, full_name string, email string,
        country string, city string, segment string, created_at string, updated_at timestamp,
        ingested_at timestamp, batch_id string, source_system string""",
    "order_exports": """
        order_id bigint, customer_id bigint, book_id bigint, placed_at string, status string,
        channel string, quantity int, price_each double, amount string, country string""",
    "book_reviews": """
        review_id bigint, customer_id bigint, book_id bigint, rating int, helpful_votes int,
        reviewed_at timestamp""",
    "outbox_events": """
        event_id bigint, aggregate_type string, aggregate_id bigint, event_type string,
        payload string, status string, created_at timestamp, published_at timestamp,
        retry_count int, last_error string""",
    "employees": """
        id bigint, manager_id bigint, name string, salary decimal(10,2)""",
    "pipeline_runs": """
        run_id bigint, pipeline_name string, layer string, status string, started_at timestamp,
        finished_at timestamp, rows_read bigint, rows_written bigint, rows_failed bigint,
        duplicate_rows bigint, slot_name string, last_lsn string, error_message string""",
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def create_input_views(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in ``data_dir`` as a temporary view of the same name."""
    folder = Folder(spark, data_dir)
    for table in SCHEMAS:
        if folder.has(f"{table}.parquet"):
            read_table(spark, data_dir, table).createOrReplaceTempView(table)


def read_orders_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``shop_orders`` and ``order_items`` tables."""
    return read_table(spark, data_dir, "shop_orders"), read_table(
        spark, data_dir, "order_items"
    )


def filter_active(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.where("NOT is_deleted")


def with_row_tag(df: DataFrame) -> DataFrame:
    """Add ``row_tag``, a hash of the Parquet file path and row index, to distinguish duplicates.

    Unlike a random number or a task-local counter, it is deterministic across task retries.
    """
    return df.withColumn(
        "row_tag", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


@dataclass(frozen=True)
class ShopTables:
    """The five tables of the shop's database, soft-deleted rows included."""

    customers: DataFrame
    authors: DataFrame
    books: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ShopTables:
        """Read all shop tables from ``data_dir``."""
        tables = ("shop_customers", "authors", "books", "shop_orders", "order_items")
        return cls(*(read_table(spark, data_dir, table) for table in tables))
