"""Order analytics: revenue over time, status counts and latest orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    first,
    lit,
    month,
    row_number,
    unix_micros,
    zeroifnull,
)

from bindery.functions.dates import MICROS_PER_DAY, utc_date, utc_month
from bindery.functions.numbers import TOTAL_TYPE, line_total, sum_amounts
from bindery.jobs import job
from bindery.operators import series
from bindery.operators.merge import union_all
from bindery.operators.ordered import OrderedRows, RemainingSum, RunningSum
from bindery.sources.inputs import filter_active, read_orders_and_items, read_table
from bindery.sources.scratch import stage

NEWEST_ORDERS_LIMIT = 100
RECENT_DAYS = 30
_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "placed_at")


def compute_order_amounts(items: DataFrame) -> DataFrame:
    """Sum the line totals of active items into an ``amount`` per order."""
    return (
        filter_active(items)
        .groupBy("order_id")
        .agg(F.sum(line_total()).alias("amount"))
    )


def get_orders_with_amounts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the active orders that have active items, with their ``amount``."""
    return (
        filter_active(orders)
        .select(*_ORDER_COLUMNS)
        .join(compute_order_amounts(items), "order_id")
    )


def compute_daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue per day with sales, its running total and a 7-sales-day moving average."""
    daily_df = (
        get_orders_with_amounts(orders, items)
        .groupBy(utc_date("placed_at").alias("order_date"))
        .agg(sum_amounts("amount").alias("daily_revenue"))
    )
    return daily_df.withColumns(
        {
            "cumulative_revenue": series.cumulative_sum("daily_revenue", "order_date"),
            "moving_avg_7d": series.trailing_mean("daily_revenue", "order_date", 7),
        }
    )


def compute_running_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute running revenue through each active order (ROWS) and through its timestamp (RANGE)."""
    amounts = stage(
        filter_active(orders)
        .join(compute_order_amounts(items), "order_id", "left")
        .select("order_id", "placed_at", zeroifnull("amount").alias("amount"))
    )
    running_totals = OrderedRows.of(
        amounts.rows, [], ["placed_at", "order_id"], amounts.count
    ).compute(
        so_far=RunningSum("amount"),
        later_at_once=RemainingSum("amount", among=("placed_at",)),
    )
    return running_totals.rows.selectExpr(
        "order_id",
        "placed_at",
        f"CAST(amount AS {TOTAL_TYPE}) AS amount",
        f"CAST(so_far AS {TOTAL_TYPE}) AS running_sum_rows",
        f"CAST(so_far + later_at_once AS {TOTAL_TYPE}) AS running_sum_range",
    )


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count active orders by status and month, with month-of-year and overall totals per status."""
    monthly_counts = (
        filter_active(orders)
        .groupBy("order_status", utc_month("placed_at").alias("month_start"))
        .agg(expr("count(*) AS orders"))
    )
    month_of_year_window = Window.partitionBy("order_status", month("month_start"))
    status_total = F.sum("orders").over(Window.partitionBy("order_status"))
    return monthly_counts.withColumn("total", status_total).select(
        *monthly_counts.columns,
        F.sum("orders").over(month_of_year_window).alias("orders_same_month_all_years"),
        expr("total AS status_total"),
    )


def get_latest_order_lists(
    orders: DataFrame, limit: int = NEWEST_ORDERS_LIMIT, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Rank the latest active orders: overall, paid, and within ``recent_days`` of the last order.

    Each task keeps only its local top N, and ranks are assigned after reducing to ``limit`` rows.
    """
    order_by = [desc("placed_at"), desc("order_id")]
    recency_window = Window.orderBy(*order_by)

    def rank_latest_orders(df: DataFrame) -> DataFrame:
        latest = df.select(*_ORDER_COLUMNS).orderBy(*order_by).limit(limit)
        return latest.withColumn("list_rank", row_number().over(recency_window))

    # The "recent" list is a subset of the "all" list, so it needs no separate scan.
    age_micros = unix_micros(first("placed_at").over(recency_window)) - unix_micros(
        "placed_at"
    )
    list_names = expr("explode(if(is_recent, array('all', 'recent'), array('all')))")
    latest_overall = rank_latest_orders(filter_active(orders)).withColumn(
        "is_recent", age_micros <= recent_days * MICROS_PER_DAY
    )
    latest_paid = rank_latest_orders(
        filter_active(orders).where("order_status = 'PAID'")
    )
    return union_all(
        df.select(list_name.alias("list_name"), "list_rank", *_ORDER_COLUMNS)
        for df, list_name in ((latest_overall, list_names), (latest_paid, lit("paid")))
    )


@job
def daily_revenue_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show daily revenue with its running total and the average of the last seven sales days."""
    return compute_daily_revenue(*read_orders_and_items(spark, data_dir))


@job
def running_total_rows_vs_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show running revenue per order with a ROWS frame and a RANGE frame (ties share a total)."""
    return compute_running_totals(*read_orders_and_items(spark, data_dir))


@job
def status_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and month, with month-of-year and overall totals per status."""
    return count_orders_by_status(read_table(spark, data_dir, "shop_orders"))


@job
def newest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 latest orders overall, among paid orders, and within the last 30 days."""
    return get_latest_order_lists(read_table(spark, data_dir, "shop_orders"))


@job
def orders_awaiting_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List paid orders that have not shipped yet, for the dispatch team's work queue."""
    orders = filter_active(read_table(spark, data_dir, "shop_orders"))
    return orders.where("order_status = 'PAID'").select(
        "order_id", "customer_id", "placed_at"
    )
