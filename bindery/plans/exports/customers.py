"""Order reports by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from bindery.functions.columns import sum_or_zero
from bindery.jobs import job
from bindery.operators.merge import (
    get_latest_records,
    descending_sort_key,
    filter_new_keys,
)
from bindery.operators.ordered import (
    Lag,
    OrderedRows,
    RemainingSum,
    RowNumber,
    RunningSum,
)
from bindery.plans.exports.reading import is_paid, read_exports, with_measures
from bindery.sources.inputs import filter_active, read_table, with_row_tag
from bindery.sources.warehouse import Warehouse


def build_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's dated order rows, adding lagged values and running revenue.

    ``running_revenue`` accumulates per row, while rows with the same date share one
    ``running_revenue_by_day``. ``orders`` needs a ``row_tag`` to break ties between duplicates.
    """
    dated_orders = (
        with_measures(orders)
        .where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .selectExpr(
            "customer_id",
            "order_date",
            "order_id",
            "revenue IS NULL AS unpriced",
            "round(revenue, 2) AS revenue",
            "row_tag",
        )
    )
    # Sum whole cents to avoid accumulating floating-point error over long histories.
    revenue_cents = expr("rint(revenue * 100)")
    order_by = ["order_date", "order_id", "unpriced", "revenue", "row_tag"]
    sequence = OrderedRows.of(
        dated_orders, ["customer_id"], order_by, orders.count()
    ).compute(
        seq=RowNumber(),
        previous=Lag(struct("revenue", "order_date")),
        so_far=RunningSum(revenue_cents),
        later_that_day=RemainingSum(revenue_cents, among=("order_date",)),
    )
    return sequence.rows.selectExpr(
        "customer_id",
        "seq",
        "order_id",
        "order_date",
        "revenue",
        "previous.revenue AS prev_amt",
        "previous.order_date AS prev_date",
        "datediff(order_date, previous.order_date) AS days_since_prev",
        "so_far / 100 AS running_revenue",
        "(so_far + later_that_day) / 100 AS running_revenue_by_day",
    )


def get_top_order_per_customer(orders: DataFrame) -> DataFrame:
    """Return each customer's top order row by revenue rounded to cents.

    Ties are broken by lowest order id.
    """
    priced_orders = (
        with_measures(orders)
        .where("customer_id IS NOT NULL AND revenue IS NOT NULL")
        .selectExpr("customer_id", "order_id", "round(revenue, 2) AS revenue")
    )
    return get_latest_records(
        priced_orders, ["customer_id"], ["revenue", descending_sort_key("order_id")]
    )


def compute_segment_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return row count and paid revenue per customer segment.

    Orders with no matching customer are grouped under a null segment.
    """
    customer_totals = (
        with_measures(orders)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS order_rows"),
            sum_or_zero("revenue", is_paid()).alias("paid"),
        )
    )
    return (
        customer_totals.join(customers, "customer_id", "left")
        .groupBy("segment")
        .agg(expr("sum(order_rows) AS order_rows"), expr("sum(paid) AS paid_revenue"))
    )


@job
def customer_order_sequence(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Number each customer's orders, with previous amount, gap in days, and running revenue.

    If ``customer_id`` is given, only that customer's history is read.
    """
    orders = with_row_tag(read_exports(spark, data_dir))
    if customer_id is not None:
        orders = orders.where(col("customer_id") == customer_id)
    return build_order_sequence(orders)


@job
def customer_best_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's highest-revenue order row."""
    return get_top_order_per_customer(read_exports(spark, data_dir))


@job
def segment_paid_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report paid revenue per customer segment, and save orders that match no active customer."""
    orders = read_exports(spark, data_dir)
    customers = filter_active(read_table(spark, data_dir, "shop_customers"))
    orphan_orders = filter_new_keys(orders, customers, ["customer_id"]).select(
        orders.columns
    )
    Warehouse(spark, target).table("orphan_orders").overwrite(orphan_orders)
    return compute_segment_revenue(orders, customers)
