"""SCD Type 6 customer dimension: full version history with current and previous segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bindery.functions.numbers import line_total, sum_amounts
from bindery.jobs import job
from bindery.operators.joins import join_as_of
from bindery.operators.merge import get_latest_records
from bindery.operators.ordered import LastValue, Lag
from bindery.operators.scd import VALIDITY_COLUMNS, Scd2Spec
from bindery.plans.customers.extracts import ATTRIBUTES, customer_states
from bindery.plans.entities import is_sold
from bindery.sources.feeds import split_by_arrival
from bindery.sources.inputs import filter_active, read_table
from bindery.sources.scratch import materialize, stage
from bindery.sources.warehouse import Warehouse

HISTORY_LOADS = 2
_VERSIONING = Scd2Spec("customer_id", ATTRIBUTES)
_STATE_KEY = ("customer_id", "changed_at")


def build_scd6_versions(states: DataFrame, row_count: int | None = None) -> DataFrame:
    """Build the version history from ``states``, which has one row per customer and change time."""
    versions = _VERSIONING.history(
        states,
        ["changed_at"],
        "changed_at",
        row_count,
        current_segment=LastValue("segment"),
        previous_segment=Lag("segment"),
    )
    segment_columns = ("current_segment", "previous_segment")
    return versions.select(
        "customer_id", *ATTRIBUTES, *segment_columns, *VALIDITY_COLUMNS
    )


class CustomerHistory:
    """Maintains ``dim_customer_history`` incrementally from customer extracts.

    A separate table retains every state, including unchanged ones: a late-arriving row can precede
    an unchanged state and turn it into a change. This keeps the result independent of batching.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            "dim_customer_history", ["customer_id", "valid_from"], "customer_key"
        )
        self._states = warehouse.table("customer_states", _STATE_KEY)

    def load(self, raw: DataFrame) -> None:
        """Merge raw extract rows and rebuild versions for the affected customers only."""
        with self.warehouse.transaction():
            states = self._states.advance(customer_states(raw), ["raw_event_id"])
            affected_keys = None
            if self.table.exists():
                affected_keys = materialize(
                    states.rows.select("customer_id").distinct()
                )
                states = stage(self._states.matching(affected_keys))
            versions = materialize(build_scd6_versions(states.rows, states.count))
            self.warehouse.together(
                lambda: self.table.sync(versions, scope=affected_keys),
                lambda: _VERSIONING.require_seamless(versions),
            )


def with_customer_segments(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to the customer version as of ``placed_at``, including the current segment."""
    known_periods = versions.selectExpr(
        "customer_id",
        "valid_from",
        "full_name",
        "segment AS segment_at_time_of_order",
        "current_segment",
        "previous_segment",
    )
    # For orders that predate a customer's first version, only the current segment is known.
    fallback_periods = versions.where("is_current").select(
        "customer_id", "current_segment"
    )
    periods = known_periods.unionByName(fallback_periods, allowMissingColumns=True)
    return join_as_of(
        orders, periods, ["customer_id"], at="placed_at", since="valid_from"
    )


def _read_lines_with_segments(
    spark: SparkSession, data_dir: str, orders: DataFrame
) -> DataFrame:
    raw = read_table(spark, data_dir, "customers_raw")
    states = stage(
        get_latest_records(customer_states(raw), _STATE_KEY, ["raw_event_id"])
    )
    versions = materialize(build_scd6_versions(states.rows, states.count))
    enriched_orders = with_customer_segments(
        orders.select("order_id", "customer_id", "placed_at"), versions
    )
    items = filter_active(read_table(spark, data_dir, "order_items"))
    return items.withColumn("line_total", line_total()).join(
        enriched_orders, "order_id"
    )


@job
def scd6_customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the extracts into the SCD Type 6 customer dimension, batched by ingestion time."""
    history = CustomerHistory(Warehouse(spark, target))
    raw = read_table(spark, data_dir, "customers_raw")
    for batch in split_by_arrival(raw, "ingested_at", HISTORY_LOADS):
        history.load(batch)
    return history.table.read()


@job
def scd6_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order line with the customer's order-time, current and previous segments."""
    orders = filter_active(read_table(spark, data_dir, "shop_orders"))
    return _read_lines_with_segments(spark, data_dir, orders).select(
        "order_item_id",
        "order_id",
        "placed_at",
        "customer_id",
        "full_name",
        "segment_at_time_of_order",
        "current_segment",
        "previous_segment",
        "line_total",
    )


@job
def segment_migration_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid and shipped order revenue by the customer's order-time and current segments.

    Shows how much revenue moves between segments when history is restated using current segments.
    """
    orders = filter_active(read_table(spark, data_dir, "shop_orders"))
    sold_orders = orders.where(is_sold())
    return (
        _read_lines_with_segments(spark, data_dir, sold_orders)
        .groupBy("segment_at_time_of_order", "current_segment")
        .agg(
            sum_amounts("line_total").alias("revenue"), expr("count(*) AS order_lines")
        )
    )
