"""Medallion layers, maintained incrementally from the change log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.jobs import job
from bindery.plans.changelog.consumer import LogConsumer
from bindery.plans.changelog.events import EVENT_KEY
from bindery.plans.changelog.silver import Silver
from bindery.plans.entities import ORDERS
from bindery.plans.star.medallion import Medallion
from bindery.plans.star.reports import monthly_genre_revenue
from bindery.sources.inputs import ShopTables
from bindery.sources.warehouse import Warehouse
from bindery.streaming.runner import Feed, replay


def get_change_log_feed(data_dir: str) -> Feed:
    """Return the feed for the archived change log."""
    return Feed(data_dir, "wal_changes", arrived_at="received_at")


@job
def stream_wal_bronze(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest change events into bronze exactly once, tracking an offset per replication slot."""
    warehouse = Warehouse(spark, target)
    consumer = LogConsumer(warehouse)
    replay(get_change_log_feed(data_dir), warehouse, "bronze", consumer.consume)
    return consumer.bronze.read().select(*EVENT_KEY, "source_table", "operation")


@job
def stream_wal_silver_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the silver orders table from the change log stream, handling out-of-order events.

    The customer foreign key is not validated, because customers come from a feed that may lag.
    """
    warehouse = Warehouse(spark, target)
    silver = Silver(
        warehouse,
        ShopTables.read(spark, data_dir),
        [ORDERS],
        "live",
        check_parents=False,
    )
    replay(get_change_log_feed(data_dir), warehouse, "live_orders", silver.apply_log)
    return silver.read(ORDERS).select(*ORDERS.required, "source_lsn", "is_deleted")


@job
def stream_medallion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh bronze, silver, gold and the monthly genre report on each change log micro-batch.

    A change is deferred until its parent record arrives, across batches and restarts. Each layer
    is committed and logged separately.
    """
    warehouse = Warehouse(spark, target)
    medallion = Medallion(
        warehouse, ShopTables.read(spark, data_dir), genre_months=monthly_genre_revenue
    )
    replay(
        get_change_log_feed(data_dir),
        warehouse,
        "medallion",
        medallion.run,
        atomic=False,
    )
    return warehouse.table("genre_months").read()
