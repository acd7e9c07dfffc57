"""Customer value analytics: cohort retention, top orders and RFM (recency, frequency, monetary)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, greatest, lit, log1p

from bindery.functions.dates import calendar_months_between, utc_date, utc_month
from bindery.functions.numbers import TOTAL_TYPE, sum_amounts, percentage
from bindery.jobs import job
from bindery.operators.clustering import fit_kmeans, nearest_centroid
from bindery.operators.features import compute_column_stats
from bindery.operators.ranking import ntile, top_n_per_group
from bindery.plans.analytics.orders import get_orders_with_amounts
from bindery.session import run_in_parallel
from bindery.sources.inputs import filter_active, read_orders_and_items, read_table
from bindery.sources.scratch import stage

TOP_ORDER_COUNT = 3
SCORE_LEVELS = 5
NUM_CUSTOMER_CLUSTERS = 5
_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    # Deduplicate to one row per customer and month, so the number of months bounds each window.
    customer_months = (
        filter_active(orders)
        .select("customer_id", utc_month("placed_at").alias("month"))
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        customer_months.withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_number"),
        )
        .agg(expr("count(*) AS active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = activity.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn(
        "retention_pct", percentage("active_customers", "cohort_size")
    )


def get_top_orders(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    limit: int = TOP_ORDER_COUNT,
) -> DataFrame:
    """Return each active customer's most expensive orders, breaking ties by lowest order id."""
    order_by = [desc("amount"), "order_id"]
    orders_with_amounts = get_orders_with_amounts(orders, items)
    top_orders = top_n_per_group(
        orders_with_amounts, ["customer_id"], order_by, limit, "order_rank"
    )
    return top_orders.join(filter_active(customers), "customer_id").selectExpr(
        "customer_id",
        "email",
        "order_id",
        "placed_at",
        f"CAST(amount AS {TOTAL_TYPE}) AS order_price",
        "order_rank",
    )


def compute_rfm_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the shop's latest order), order count and spend."""
    as_of_date = filter_active(orders).agg(utc_date(F.max("placed_at"))).scalar()
    customer_totals = (
        get_orders_with_amounts(orders, items)
        .groupBy("customer_id")
        .agg(
            expr("max(placed_at) AS last_order_date"),
            expr("count(*) AS frequency"),
            sum_amounts("amount").alias("monetary"),
        )
    )
    rfm_df = customer_totals.withColumn(
        "recency_days", datediff(as_of_date, utc_date("last_order_date"))
    )
    return rfm_df.select("customer_id", "last_order_date", *_RFM_COLUMNS)


def with_rfm_scores(rfm_df: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each RFM metric from 1 (worst) to ``levels`` using equal-sized buckets."""
    staged = stage(rfm_df)
    customers = staged.rows.withColumn("freshness", -col("recency_days"))
    metric_by_score = {
        "r_score": "freshness",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    scoring_tasks = (
        partial(ntile, customers, levels, [metric, "customer_id"], staged.count)
        for metric in metric_by_score.values()
    )
    scores = run_in_parallel(rfm_df.sparkSession, *scoring_tasks)
    return customers.withColumns(dict(zip(metric_by_score, scores))).drop("freshness")


def with_rfm_cluster(
    rfm_df: DataFrame, num_clusters: int = NUM_CUSTOMER_CLUSTERS
) -> DataFrame:
    """Cluster customers with k-means on the log-transformed, standardised RFM metrics."""
    customers = stage(rfm_df.select("customer_id", *_RFM_COLUMNS)).rows
    log_metrics = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    column_stats = compute_column_stats(customers, *log_metrics)
    features = {
        f"{name}_z": stats.standardised(log_metric)
        for name, stats, log_metric in zip(_RFM_COLUMNS, column_stats, log_metrics)
    }
    features_df = customers.withColumns(features)
    centroids = fit_kmeans(features_df, "customer_id", list(features), num_clusters)
    return features_df.withColumn(
        "cluster", nearest_centroid(list(features), centroids)
    ).drop(*features)


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what share of each monthly customer cohort orders again in each later month."""
    return compute_cohort_retention(read_table(spark, data_dir, "shop_orders"))


@job
def top_three_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's three most expensive orders."""
    customers = read_table(spark, data_dir, "shop_customers")
    return get_top_orders(*read_orders_and_items(spark, data_dir), customers)


@job
def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return with_rfm_scores(compute_rfm_metrics(*read_orders_and_items(spark, data_dir)))


@job
def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    return with_rfm_cluster(
        compute_rfm_metrics(*read_orders_and_items(spark, data_dir))
    )
