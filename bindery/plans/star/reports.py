"""Sales reports. Each takes a :class:`Star`, so it runs on the gold tables or directly on silver.

Revenue is quantity times unit price, before discount and tax, for paid and shipped orders. If
``stored_in`` (a warehouse path) is set, a job reads the star schema there instead of input tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    month,
    struct,
    zeroifnull,
)

from bindery.functions import dates
from bindery.functions.numbers import TOTAL_TYPE, line_total, sum_amounts
from bindery.jobs import job
from bindery.operators.key_set import KeySet
from bindery.operators.keys import with_serial_number
from bindery.operators.merge import union_all
from bindery.plans.entities import is_sold
from bindery.plans.star.dimensions import load_snowflake
from bindery.plans.star.gold import Gold
from bindery.plans.star.model import Star
from bindery.sources.inputs import ShopTables
from bindery.sources.scratch import materialize, materialize_all, stage
from bindery.sources.warehouse import Warehouse

# A HyperLogLog sketch of 2^14 bytes has a standard error of 0.8%, and less at low cardinalities.
SKETCH_SIZE_LOG2 = 14


def _revenue() -> Column:
    return sum_amounts("revenue").alias("revenue")


def _total(measure: str) -> Column:
    return F.sum(measure).alias(measure)


def _count(name: str) -> Column:
    return count(lit(1)).alias(name)


def _year_and_month(day: str = "full_date") -> tuple[Column, Column]:
    return F.year(day).alias("year"), month(day).alias("month")


def _aggregate_and_sort_by_revenue(
    totals: DataFrame, by: list[str], *measures: Column
) -> DataFrame:
    return totals.groupBy(*by).agg(*measures).orderBy(desc("revenue"), *by)


def genre_revenue(star: Star) -> DataFrame:
    """Return revenue, units and line count per genre, highest revenue first."""
    measures = (_revenue(), _total("sold_units"), _total("order_lines"))
    return _aggregate_and_sort_by_revenue(star.sold().per_book(), ["genre"], *measures)


def compute_author_revenue(star: Star) -> DataFrame:
    """Return revenue and units per author name and country, highest revenue first."""
    group_columns = ["author_name", "author_country"]
    return _aggregate_and_sort_by_revenue(
        star.sold().per_book(), group_columns, _revenue(), _total("sold_units")
    )


def customer_revenue(star: Star, *by: str) -> DataFrame:
    """Return customer count, revenue and units grouped by ``by``, highest revenue first."""
    measures = (_count("customers"), _revenue(), _total("sold_units"))
    return _aggregate_and_sort_by_revenue(
        star.sold().per_customer(), list(by), *measures
    )


def daily_revenue(star: Star) -> DataFrame:
    """Return revenue and order count for each day with sales."""
    daily_totals = (
        star.sold()
        .per_order()
        .groupBy("full_date")
        .agg(_revenue(), _count("orders_count"))
    )
    day_name = dates.day_name("full_date").alias("day_name")
    return daily_totals.select("full_date", day_name, "revenue", "orders_count")


def compute_monthly_revenue(star: Star) -> DataFrame:
    """Return revenue and order count for each month with sales."""
    by_month = star.sold().per_order().groupBy(*_year_and_month())
    return by_month.agg(_revenue(), _count("orders_count"))


def monthly_genre_revenue(star: Star) -> DataFrame:
    """Return revenue, units, line count and order count per month and genre."""
    groups = star.sold().per_order("genre").groupBy(*_year_and_month(), "genre")
    totals = (_total("sold_units"), _total("order_lines"))
    return groups.agg(_revenue(), *totals, _count("orders_count"))


def quarterly_revenue(star: Star) -> DataFrame:
    """Return revenue per quarter, split into weekends and weekdays, with the yearly total."""
    year = F.year("full_date").alias("year")
    quarter = F.quarter("full_date").alias("quarter")
    is_weekend = dates.is_weekend("full_date")
    quarterly_totals = (
        star.sold()
        .per_order()
        .groupBy(year, quarter)
        .agg(
            _revenue(),
            sum_amounts("revenue", is_weekend).alias("weekend_revenue"),
            sum_amounts("revenue", ~is_weekend).alias("weekday_revenue"),
        )
    )
    year_revenue = F.sum("revenue").over(Window.partitionBy("year"))
    return quarterly_totals.withColumn("year_revenue", year_revenue)


def compute_yearly_trend(star: Star) -> DataFrame:
    """Return revenue, order count and year-over-year revenue change for each year with sales."""
    by_year = star.sold().per_order().groupBy(F.year("full_date").alias("year"))
    yearly_totals = by_year.agg(_revenue(), _count("orders_count"))
    prior_year_revenue = F.sum("revenue").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    return yearly_totals.withColumn(
        "revenue_change", (col("revenue") - prior_year_revenue).cast(TOTAL_TYPE)
    )


def compute_book_revenue(star: Star) -> DataFrame:
    """Return units and revenue per book, with its publisher and genre totals."""
    columns = ("book_id", "title", "genre", "publisher", "sold_units")
    books = materialize(
        star.sold().per_book().select(*columns, col("revenue").cast(TOTAL_TYPE))
    )

    def compute_totals(by: str) -> DataFrame:
        units = F.sum("sold_units")
        revenue = sum_amounts("revenue")
        return books.groupBy(by).agg(
            units.alias(f"{by}_units"), revenue.alias(f"{by}_revenue")
        )

    publishers, genres = materialize_all(
        compute_totals("publisher"), compute_totals("genre")
    )
    books_with_totals = books.join(publishers, "publisher").join(genres, "genre")
    return books_with_totals.select(
        *books.columns, *publishers.columns[1:], *genres.columns[1:]
    )


def compute_category_month_revenue(star: Star, *category_columns: str) -> DataFrame:
    """Return revenue by month and the given book columns, across all order statuses."""
    monthly_totals = (
        star.lines_with(*category_columns)
        .groupBy(dates.utc_month("placed_at").alias("start"), *category_columns)
        .agg(sum_amounts(line_total()).alias("revenue"))
    )
    month_name = dates.month_name("start").alias("month_name")
    return monthly_totals.select(
        *_year_and_month("start"), month_name, *category_columns, "revenue"
    )


def estimate_monthly_distinct_counts(star: Star) -> DataFrame:
    """Return line counts and approximate distinct order and buyer counts per month and genre.

    Each task shuffles one small HyperLogLog sketch per month and genre instead of every ID.
    """

    def estimate_distinct_count(column: str) -> Column:
        sketch = hll_sketch_agg(column, SKETCH_SIZE_LOG2)
        # The self-union removes dependence on input order, making the estimate deterministic.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    lines = star.sold().lines_with("genre")
    return lines.groupBy(
        dates.utc_month("placed_at").alias("month_start"), "genre"
    ).agg(
        _count("order_lines"),
        estimate_distinct_count("order_id").alias("approx_orders"),
        estimate_distinct_count("customer_id").alias("approx_buyers"),
    )


def build_sales_summaries(gold: Gold) -> DataFrame:
    """Summarize sales by genre, author, segment, customer, day and month using the fact's keys.

    Each line is attributed to the customer version it was loaded with. Lines are aggregated by
    key before joining a dimension, so labels are not shuffled with them.
    """
    measure_exprs = (
        "line_total AS revenue",
        "quantity AS sold_units",
        "1 AS order_lines",
    )
    lines = gold.lines.read().where(is_sold()).selectExpr("*", *measure_exprs)
    orders = _preaggregate_order_sales(lines)
    books = _explode_report_groups(
        gold.books.read(), genre="genre, ''", author="author_name, author_country"
    )
    customer_versions = gold.customers.table.read()
    customers = _explode_report_groups(
        customer_versions, segment="segment, ''", customer="full_name, segment"
    )
    calendar = gold.dates.read()
    days = _explode_report_groups(
        calendar, day="string(full_date), ''", month="left(string(full_date), 7), ''"
    )
    summaries = [
        _summarize_books(lines, books),
        _summarize_orders(orders, customers, "customer_key"),
        _summarize_orders(orders, days, "date_key"),
    ]
    measures = ("revenue", "sold_units", "order_lines", "orders_count")
    return union_all(summaries).select("group.*", *measures)


def _sales() -> tuple[Column, ...]:
    return _revenue(), _total("sold_units"), _total("order_lines")


def _explode_report_groups(dimension: DataFrame, **reports: str) -> DataFrame:
    """Return one row per member and report. ``group`` is a struct so null labels match in joins."""
    stack_args = ", ".join(
        f"'{report}', {labels}" for report, labels in reports.items()
    )
    stack_expr = f"stack({len(reports)}, {stack_args}) AS (report, label, detail)"
    exploded = dimension.selectExpr("*", stack_expr)
    return exploded.withColumn("group", struct("report", "label", "detail"))


def _preaggregate_order_sales(lines: DataFrame) -> DataFrame:
    """Pre-aggregate sales by order so orders can be counted by summing ``whole_orders``.

    Orders spanning multiple customer versions or days stay at line grain, with their ID in
    ``split_order``; these require a distinct count.
    """
    keys = ("customer_key", "date_key")
    has_uniform_keys = expr(" AND ".join(f"min({key}) <=> max({key})" for key in keys))
    key_aggregates = (
        *(F.min(key).alias(key) for key in keys),
        has_uniform_keys.alias("is_whole"),
    )
    totals = lines.groupBy("order_id").agg(*_sales(), *key_aggregates)
    orders = stage(totals, split=count_if(~col("is_whole")))
    split_order_ids = KeySet(
        orders.rows.where("NOT is_whole").select("order_id"), orders.metrics["split"]
    )
    columns = (*keys, "revenue", "sold_units", "order_lines")
    whole_orders = orders.rows.where("is_whole").selectExpr(
        *columns, "1 AS whole_orders"
    )
    split_order_lines = split_order_ids.matching(lines).selectExpr(
        *columns, "order_id AS split_order"
    )
    return whole_orders.unionByName(split_order_lines, allowMissingColumns=True)


def _summarize_orders(orders: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    totals = orders.groupBy(key, "split_order").agg(*_sales(), _total("whole_orders"))
    order_count = zeroifnull(F.sum("whole_orders")) + count_distinct("split_order")
    return (
        totals.join(dimension, key)
        .groupBy("group")
        .agg(*_sales(), order_count.alias("orders_count"))
    )


def _summarize_books(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate sales per book group, counting distinct orders because an order can span books."""
    groups = materialize(with_serial_number(books.select("group").distinct(), "number"))
    group_lookup = materialize(books.join(groups, "group").select("book_key", "number"))
    per_book = lines.groupBy("book_key").agg(*_sales())
    totals = per_book.join(group_lookup, "book_key").groupBy("number").agg(*_sales())
    order_count = count_distinct("order_id").alias("orders_count")
    orders_per_group = (
        lines.join(group_lookup, "book_key").groupBy("number").agg(order_count)
    )
    return totals.join(orders_per_group, "number").join(groups, "number").drop("number")


def _read_star(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> Star:
    if stored_in:
        return Gold(Warehouse(spark, stored_in)).star()
    return Star.over(ShopTables.read(spark, data_dir))


@job
def revenue_by_genre(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue, units and order lines per genre."""
    return genre_revenue(_read_star(spark, data_dir, stored_in))


@job
def revenue_by_author(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and units per author, combining authors with the same name and country."""
    return compute_author_revenue(_read_star(spark, data_dir, stored_in))


@job
def revenue_by_customer(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and units per customer name and segment."""
    return customer_revenue(
        _read_star(spark, data_dir, stored_in), "full_name", "segment"
    )


@job
def revenue_by_segment(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and units per current customer segment."""
    return customer_revenue(_read_star(spark, data_dir, stored_in), "segment").drop(
        "customers"
    )


@job
def revenue_by_country_city(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report which countries, cities and segments generate the most revenue."""
    return customer_revenue(
        _read_star(spark, data_dir, stored_in), "country", "city", "segment"
    )


@job
def revenue_by_day(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and distinct orders per day."""
    return daily_revenue(_read_star(spark, data_dir, stored_in))


@job
def revenue_by_month(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and distinct orders per month."""
    return compute_monthly_revenue(_read_star(spark, data_dir, stored_in))


@job
def revenue_by_quarter_weekend(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue per quarter, split into weekend and weekday sales, with the yearly total."""
    return quarterly_revenue(_read_star(spark, data_dir, stored_in))


@job
def revenue_by_year(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report revenue and distinct orders per year, with the year-over-year revenue change."""
    return compute_yearly_trend(_read_star(spark, data_dir, stored_in))


@job
def book_and_publisher_units(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report units and revenue per book, with its publisher and genre totals."""
    return compute_book_revenue(_read_star(spark, data_dir, stored_in))


@job
def category_month_star(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report order value per category and month using the denormalized book dimension."""
    report = compute_category_month_revenue(
        _read_star(spark, data_dir, stored_in), "genre"
    )
    return report.withColumnRenamed("genre", "category_name")


@job
def category_month_snowflake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalize categories into their own dimension and report monthly order value per category."""
    star = _read_star(spark, data_dir)
    categories, books = load_snowflake(Warehouse(spark, target), star.books)
    category_totals = compute_category_month_revenue(
        replace(star, books=books.read()), "category_key"
    )
    report = category_totals.join(categories.read(), "category_key")
    return report.select(
        "year", "month", "month_name", "category_key", "category_name", "revenue"
    )


@job
def approx_monthly_buyers(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Estimate distinct orders and buyers per month and genre cheaply, for dashboards."""
    return estimate_monthly_distinct_counts(_read_star(spark, data_dir, stored_in))
