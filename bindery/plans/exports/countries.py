"""Order reports by country."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    trunc,
)

from bindery.functions.columns import sum_or_zero, map_values
from bindery.functions.dates import format_year_month
from bindery.jobs import job
from bindery.operators.quality import DataQualityError
from bindery.operators.ranking import top_n_per_group
from bindery.operators.reshape import (
    collect_paged_lists,
    unpivot_to_long,
    pivot_to_wide,
)
from bindery.plans.exports.reading import (
    is_paid,
    read_exports,
    read_order_files,
    with_measures,
)
from bindery.sources.csv_files import publish_csv
from bindery.sources.inputs import with_row_tag
from bindery.sources.scratch import materialize, stage
from bindery.sources.warehouse import Warehouse

# Maps the English name of each of the shop's markets to the country code used in reports.
COUNTRY_CODES = {
    "Poland": "PL",
    "Germany": "DE",
    "United Kingdom": "UK",
    "Spain": "ES",
    "France": "FR",
    "Netherlands": "NL",
    "Ireland": "IE",
    "Sweden": "SE",
    "Italy": "IT",
    "Portugal": "PT",
}
UNMAPPED_POLICIES = ("drop", "other", "keep")
IDS_PER_PAGE = 1_000
_TOTAL_TOLERANCE = 1e-9


def country_code(unmapped_policy: str) -> Column:
    """Map ``country`` to its code.

    Unmapped countries become null (``drop``) or 'other' (``other``), or stay as is (``keep``).
    """
    fallback = {"drop": lit(None), "other": lit("other"), "keep": col("country")}[
        unmapped_policy
    ]
    return coalesce(map_values("country", COUNTRY_CODES), fallback)


def compute_paid_revenue_by_code(orders: DataFrame) -> DataFrame:
    """Return paid revenue and row count per country code, sorted by revenue descending."""
    return (
        with_measures(orders.where(is_paid()))
        .groupBy(country_code("keep").alias("country"))
        .agg(expr("sum(revenue) AS revenue"), expr("count(*) AS orders"))
        .orderBy(desc("revenue"), "country")
    )


def compute_paid_revenue_by_policy(orders: DataFrame) -> DataFrame:
    """Return paid revenue and row count per country code under each unmapped-country policy.

    Policies are applied after aggregating by country name, so the input is scanned only once.
    """
    country_totals = (
        with_measures(orders.where(is_paid()))
        .groupBy("country")
        .agg(expr("sum(revenue) AS revenue"), expr("count(*) AS orders"))
    )
    policy_structs = (
        struct(lit(policy).alias("policy"), country_code(policy).alias("country"))
        for policy in UNMAPPED_POLICIES
    )
    return (
        country_totals.select(inline(array(*policy_structs)), "revenue", "orders")
        .where("policy <> 'drop' OR country IS NOT NULL")
        .groupBy("policy", "country")
        .agg(sum_or_zero("revenue").alias("revenue"), expr("sum(orders) AS orders"))
    )


def _filter_paid_with_date_and_country(orders: DataFrame) -> DataFrame:
    paid_orders = with_measures(orders.where(is_paid()))
    return paid_orders.where("country IS NOT NULL AND order_date IS NOT NULL")


def compute_paid_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Return paid revenue and row count per raw country name and month."""
    return (
        _filter_paid_with_date_and_country(orders)
        .groupBy("country", trunc("order_date", "month").alias("month"))
        .agg(sum_or_zero("revenue").alias("revenue"), expr("count(*) AS orders"))
        .withColumn("month", format_year_month("month"))
    )


def get_top_month_per_country(monthly_revenue: DataFrame) -> DataFrame:
    """Return each country's top month by revenue rounded to cents, taking the earliest on ties."""
    order_by = [desc(F.round("revenue", 2)), "month"]
    return top_n_per_group(monthly_revenue, ["country"], order_by, 1, "rank").drop(
        "rank"
    )


def pivot_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Pivot paid revenue to one row per country and year, with columns ``m01`` to ``m12``."""
    long_df = _filter_paid_with_date_and_country(orders).selectExpr(
        "country", "year(order_date) AS year", "month(order_date) AS month", "revenue"
    )
    months = range(1, 13)
    wide_df = pivot_to_wide(long_df, ["country", "year"], "month", "revenue", months)
    return wide_df.toDF("country", "year", *(f"m{month:02d}" for month in months))


def publish_wide_revenue(warehouse: Warehouse, monthly_revenue: DataFrame) -> DataFrame:
    """Write revenue pivoted to one column per month in the data, and return it unpivoted.

    The write is rolled back if the unpivoted total does not reconcile with the input total.
    """
    source = stage(
        monthly_revenue,
        total=sum_or_zero("revenue"),
        volume=sum_or_zero(F.abs("revenue")),
    )
    table = warehouse.table("country_month_wide")
    with warehouse.transaction():
        table.overwrite(pivot_to_wide(source.rows, ["country"], "month", "revenue"))
        long_df = unpivot_to_long(table.read(), ["country"], "month", "revenue")
        actual = long_df.agg(sum_or_zero("revenue")).first()[0]
        expected = source.metrics["total"]
        if not math.isclose(
            actual, expected, abs_tol=_TOTAL_TOLERANCE * source.metrics["volume"]
        ):
            raise DataQualityError(
                f"reshaping turned a total of {expected} into {actual}"
            )
    return long_df


def compute_unit_totals(orders: DataFrame) -> DataFrame:
    """Sum units, paid units and revenue per raw country name, sorted by paid units descending."""
    country_totals = (
        with_measures(orders)
        .groupBy("country")
        .agg(
            sum_or_zero("quantity").alias("total_quantity"),
            sum_or_zero("quantity", is_paid()).alias("paid_quantity"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    staged = stage(country_totals, paid=sum_or_zero("paid_quantity"))
    all_paid_quantity = lit(staged.metrics["paid"]).cast("bigint")
    report = staged.rows.withColumn("all_paid_quantity", all_paid_quantity)
    return report.orderBy(desc("paid_quantity"), "country")


@job
def csv_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders as CSV, read them back, and report paid revenue per country code."""
    return compute_paid_revenue_by_code(read_order_files(spark, data_dir))


@job
def country_month_revenue(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Report paid revenue and order count per country and month from CSV order files."""
    orders = read_order_files(spark, data_dir, csv_path, multi_line)
    return compute_paid_revenue_by_month(orders).orderBy("country", "month")


@job
def best_month_per_country(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Find each country's top month by paid revenue, and export the result as CSV."""
    orders = read_order_files(spark, data_dir, csv_path, multi_line)
    top_months = materialize(
        get_top_month_per_country(compute_paid_revenue_by_month(orders))
    )
    publish_csv(Warehouse(spark, target), "best_month_per_country", top_months)
    return top_months


@job
def country_unit_totals(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Report total units, paid units and revenue per country from CSV order files."""
    orders = read_order_files(spark, data_dir, csv_path, multi_line)
    return compute_unit_totals(orders)


@job
def country_revenue_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid revenue per country code under each unmapped-country policy."""
    return compute_paid_revenue_by_policy(read_exports(spark, data_dir))


@job
def country_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot paid revenue to one row per country and year, with one column per month."""
    return pivot_revenue_by_month(read_exports(spark, data_dir))


@job
def country_month_unpivot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the country-by-month revenue table, unpivot it, and reconcile the total."""
    monthly_revenue = compute_paid_revenue_by_month(read_exports(spark, data_dir))
    return publish_wide_revenue(Warehouse(spark, target), monthly_revenue)


@job
def country_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country's order ids in ascending order, in pages of 1,000."""
    orders = with_row_tag(read_exports(spark, data_dir))
    pages = collect_paged_lists(
        orders, ["country"], "order_id", IDS_PER_PAGE, tie_break=["row_tag"]
    )
    return pages.withColumnRenamed("page", "order_ids")
