"""Daily revenue, maintained incrementally by propagating deltas from the change log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from bindery.functions.dates import utc_date
from bindery.functions.numbers import TOTAL_TYPE, line_total, sum_amounts
from bindery.jobs import job
from bindery.operators.merge import BEFORE_COL, union_all
from bindery.plans.changelog.silver import Silver
from bindery.plans.entities import ORDER_ITEMS, ORDERS, is_sold
from bindery.sources.inputs import ShopTables, filter_active
from bindery.sources.warehouse import Warehouse
from bindery.streaming.changelog import get_change_log_feed
from bindery.streaming.runner import replay

_ENTITIES = (ORDERS, ORDER_ITEMS)


class DailyRevenue:
    """The ``daily_revenue`` table, built from dedicated silver order and item tables.

    The intermediate ``order_sales`` table holds each order's sale date, amount and line count.
    An item change applies a delta to its order's amount, and an order change retracts the order's
    previous contribution to the daily total, so no batch re-aggregates a whole order or day.
    """

    def __init__(self, warehouse: Warehouse, snapshot: ShopTables):
        self.warehouse = warehouse
        self.table = warehouse.table("daily_revenue", ["order_date"])
        self._sales = warehouse.table("order_sales", ["order_id"])
        self._silver = Silver(
            warehouse,
            snapshot,
            _ENTITIES,
            "revenue",
            check_parents=False,
            copy_snapshot=False,
        )

    def apply(self, change_log_df: DataFrame) -> None:
        """Merge change log records into silver and update revenue for the affected days."""
        with self.warehouse.transaction():
            write_results = self._silver.apply_log(change_log_df).written
            if self.table.exists():
                updated_sales_df = self._moved(
                    write_results[ORDERS].rows, write_results[ORDER_ITEMS].rows
                )
                sales = self._sales.upsert(updated_sales_df).rows
                revenue_dfs = [
                    self.table.read(),
                    _compute_daily_deltas(sales, 1),
                    _compute_daily_deltas(_before(sales), -1),
                ]
            else:
                orders_df, items_df = map(self._silver.read, _ENTITIES)
                initial_sales_df = _aggregate_by_order(
                    orders_df, _compute_order_deltas(items_df, 1)
                )
                sales = self._sales.append(
                    initial_sales_df.select("order_id", "header.*", "amount", "lines")
                )
                revenue_dfs = [_compute_daily_deltas(sales.rows, 1)]
            measures = (sum_amounts("revenue"), F.sum("orders_count"))
            daily_df = (
                union_all(revenue_dfs)
                .groupBy("order_date")
                .agg(*measures)
                .toDF(*revenue_dfs[0].columns)
            )
            self.table.overwrite(daily_df.where("orders_count > 0"))

    def _moved(self, orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return updated sales rows for the affected orders, with their before images."""
        # An item can be reassigned to another order, which also affects its previous order.
        deltas_df = _compute_order_deltas(items_df, 1).unionByName(
            _compute_order_deltas(_before(items_df), -1)
        )
        affected_keys_df = (
            orders_df.select("order_id").union(deltas_df.select("order_id")).distinct()
        )
        existing_df = self._sales.matching(affected_keys_df).select(
            "order_id", struct("*").alias(BEFORE_COL)
        )
        updates_df = _aggregate_by_order(orders_df, deltas_df).join(
            existing_df, "order_id", "left"
        )
        return updates_df.selectExpr(
            "order_id",
            f"if(header IS NULL, {BEFORE_COL}.sold_on, header.sold_on) AS sold_on",
            f"CAST(amount + coalesce({BEFORE_COL}.amount, 0) AS {TOTAL_TYPE}) AS amount",
            f"lines + coalesce({BEFORE_COL}.lines, 0) AS lines",
            BEFORE_COL,
        )


def _before(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(isnotnull(BEFORE_COL)).select(f"{BEFORE_COL}.*")


def _compute_order_deltas(items_df: DataFrame, sign: int) -> DataFrame:
    """Return each active item's signed contribution to its order's amount and line count."""
    amount = line_total() if sign > 0 else -line_total()
    return filter_active(items_df).select(
        "order_id", amount.alias("amount"), lit(sign).alias("lines")
    )


def _aggregate_by_order(orders_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per order, adding a ``header`` struct for orders in ``orders_df``."""
    sold_on = when(is_sold() & ~col("is_deleted"), utc_date("placed_at")).alias(
        "sold_on"
    )
    totals_df = deltas_df.groupBy("order_id").agg(
        sum_amounts("amount").alias("amount"), expr("sum(lines) AS lines")
    )
    headers_df = orders_df.select("order_id", struct(sold_on).alias("header"))
    return headers_df.join(totals_df, "order_id", "full").fillna(0, ["amount", "lines"])


def _compute_daily_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
    """Return the signed contribution to the daily totals of each sold order with line items."""
    return sales_df.where("sold_on IS NOT NULL AND lines > 0").select(
        col("sold_on").alias("order_date"),
        (col("amount") if sign > 0 else -col("amount")).alias("revenue"),
        lit(sign).alias("orders_count"),
    )


@job
def stream_gold_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain daily revenue from the change log stream, restating past days as orders change."""
    warehouse = Warehouse(spark, target)
    revenue = DailyRevenue(warehouse, ShopTables.read(spark, data_dir))
    replay(get_change_log_feed(data_dir), warehouse, revenue.table.name, revenue.apply)
    return revenue.table.read()
