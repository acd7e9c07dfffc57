"""Publish order amounts as a catalog table for SQL users."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bindery.functions.numbers import AMOUNT_TYPE
from bindery.jobs import job
from bindery.operators.merge import filter_new_keys
from bindery.plans.analytics.orders import compute_order_amounts
from bindery.sources.catalog import CatalogTable
from bindery.sources.files import Folder
from bindery.sources.inputs import read_orders_and_items, read_table
from bindery.sources.scratch import new_scratch_path

SALES_SCHEMA = "sales"


def maintain_order_amounts(
    table: CatalogTable, orders: DataFrame, items: DataFrame, customers: DataFrame
) -> None:
    """Insert new orders, null out references to deleted customers, and remove deleted orders."""
    table.create_if_missing(
        f"order_id bigint, customer_id bigint, amount {AMOUNT_TYPE}"
    )
    new_orders = filter_new_keys(orders, table.read(), ["order_id"])
    orders_with_amounts = new_orders.join(
        compute_order_amounts(items), "order_id", "left"
    )
    table.append(
        orders_with_amounts.withColumn("amount", col("amount").try_cast(AMOUNT_TYPE))
    )

    is_deleted = col("is_deleted")
    deleted_customers = customers.where(is_deleted).select("customer_id", is_deleted)
    table.update_where(is_deleted, using=deleted_customers, customer_id=lit(None))
    table.delete_where(
        is_deleted, using=orders.where(is_deleted).select("order_id", is_deleted)
    )


@job
def managed_orders_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Maintain the ``orders`` catalog table with appends, updates and deletes.

    Unless ``schema`` is given, each target gets its own schema, named ``sales_`` plus a hash of
    its path. A run without ``target`` drops its table and schema from the catalog on exit.
    """
    location = Folder(
        spark, f"{target}/_catalog" if target else new_scratch_path(spark)
    ).path
    if not (target and schema):
        schema = f"{SALES_SCHEMA}_{sha256(location.encode()).hexdigest()[:16]}"
    table = CatalogTable(spark, schema, "orders", f"{location}/{schema}")
    customers = read_table(spark, data_dir, "shop_customers")
    try:
        maintain_order_amounts(
            table, *read_orders_and_items(spark, data_dir), customers
        )
        return table.read()
    finally:
        if not target:
            spark.sql(f"DROP TABLE IF EXISTS {table.name}")
            spark.sql(f"DROP SCHEMA IF EXISTS {schema}")
