"""Order reports by price and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    try_element_at,
)

from bindery.functions.columns import bucketize, sum_or_zero, map_values
from bindery.functions.numbers import is_finite
from bindery.jobs import job
from bindery.operators import series
from bindery.operators.features import correlation
from bindery.operators.ranking import exact_quantiles
from bindery.plans.exports.reading import is_paid, read_exports, with_measures

# Discount rate per price tier, and the minimum unit prices of the mid and high tiers.
TIER_DISCOUNTS = {"low": 0.0, "mid": 0.1, "high": 0.2}
TIER_EDGES = (50, 150)
HOME_COUNTRY = "Poland"
LARGE_ORDER_THRESHOLD = 100
QUARTILES = (0.25, 0.5, 0.75)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_tier_revenue(orders: DataFrame) -> DataFrame:
    """Return undiscounted, discounted and home-country revenue per price tier."""
    discount = map_values("tier", TIER_DISCOUNTS)
    return (
        with_measures(orders)
        .where("revenue IS NOT NULL")
        .withColumn("tier", bucketize("price_each", TIER_EDGES, list(TIER_DISCOUNTS)))
        .groupBy("tier")
        .agg(
            expr("count(*) AS order_rows"),
            expr("sum(revenue) AS plain_revenue"),
            (F.sum("revenue") * (1 - discount)).alias("discounted_revenue"),
            sum_or_zero("revenue", col("country") == HOME_COUNTRY).alias(
                "poland_revenue"
            ),
        )
    )


def summarize_large_paid_orders(
    orders: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return a single-row summary of paid order rows with revenue above ``threshold``.

    Includes the row count, and the id and revenue of the row with the lowest order id.
    """
    paid_orders = with_measures(orders.where(is_paid())).withColumn(
        "revenue", F.round("revenue", 2)
    )
    summary = paid_orders.where(col("revenue") > threshold).selectExpr(
        "count(*) AS matching_rows", "min(struct(order_id, -revenue AS less)) AS first"
    )
    return summary.selectExpr(
        "matching_rows",
        "first.order_id AS first_order_id",
        "-first.less AS first_revenue",
    )


def compute_quantity_price_correlation(orders: DataFrame) -> DataFrame:
    """Return a single row with the correlation of quantity and unit price, and the sample size."""
    valid_orders = orders.where(isnotnull("quantity") & is_finite("price_each"))
    stats = valid_orders.agg(
        expr("count(*) AS pairs"),
        correlation("quantity", "price_each").alias("correlation"),
    )
    return stats.withColumn("correlation_rounded", F.round("correlation", 2))


def assign_price_buckets(orders: DataFrame) -> DataFrame:
    """Assign rows with a finite price to quartile buckets 1-4, with inclusive upper bounds."""
    priced_orders = orders.where(is_finite("price_each")).select(
        "order_id", "price_each"
    )
    edges = exact_quantiles(priced_orders, "price_each", QUARTILES)
    bucket = sum(((col("price_each") > edge).cast("int") for edge in edges), lit(1))
    upper_edge = try_element_at(lit(edges).cast("array<double>"), col("price_bucket"))
    return priced_orders.withColumn("price_bucket", bucket).withColumn(
        "upper_edge", upper_edge
    )


def estimate_price_quartiles(orders: DataFrame) -> DataFrame:
    """Estimate price quartiles per country using sketches that are merged before the shuffle."""
    quartiles = percentile_approx("price_each", list(QUARTILES), QUANTILE_ACCURACY)
    return (
        orders.where(is_finite("price_each"))
        .groupBy("country")
        .agg(expr("count(*) AS prices"), quartiles.alias("q"))
        .selectExpr("country", "prices", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
    )


def resample_daily_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue for every calendar day, with 7-day moving average and month-to-date total."""
    daily_revenue = (
        with_measures(orders)
        .where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
    return series.fill_missing_days(daily_revenue, "order_date", "revenue").withColumns(
        {
            "avg_7d": series.trailing_mean("revenue", "order_date", 7),
            "month_to_date": series.month_to_date("revenue", "order_date"),
        }
    )


@job
def price_tier_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket orders into price tiers, and report revenue before and after the tier discounts."""
    return compute_tier_revenue(read_exports(spark, data_dir))


@job
def large_paid_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paid order rows with revenue above 100, and find the first by order id."""
    return summarize_large_paid_orders(read_exports(spark, data_dir))


@job
def quantity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between order quantity and unit price."""
    return compute_quantity_price_correlation(read_exports(spark, data_dir))


@job
def price_quartile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orders to four price buckets split at the exact quartiles."""
    return assign_price_buckets(read_exports(spark, data_dir))


@job
def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's price quartiles in one pass, with a bounded rank error."""
    return estimate_price_quartiles(read_exports(spark, data_dir))


@job
def daily_revenue_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with 7-day moving average and month-to-date total."""
    return resample_daily_revenue(read_exports(spark, data_dir))
