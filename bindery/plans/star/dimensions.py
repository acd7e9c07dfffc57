"""The date, book, category and promotion dimensions."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from bindery.functions import dates
from bindery.jobs import job
from bindery.sources.generators import generate_date_range
from bindery.sources.inputs import filter_active, read_table
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2035, 12, 31)
NO_PROMOTION_KEY = 0
NO_PROMOTION_NAME = "No Promotion"


def in_calendar(timestamp_col: str) -> Column:
    """Return true if the timestamp falls within the date dimension's range."""
    start = datetime.combine(FIRST_DAY, time.min, UTC)
    end = datetime.combine(LAST_DAY, time.max, UTC)
    return col(timestamp_col).between(start, end)


def calendar_attributes(date_col: str = "full_date") -> list[Column]:
    """Derive the date dimension's columns from a date column."""
    attributes = {
        "date_key": dates.date_key(date_col),
        "full_date": col(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": dates.month_name(date_col),
        "day": dayofmonth(date_col),
        "day_of_week": weekday(date_col) + 1,
        "day_name": dates.day_name(date_col),
        "week_of_year": weekofyear(date_col),
        "is_weekend": dates.is_weekend(date_col),
    }
    return [value.alias(name) for name, value in attributes.items()]


def dim_date(warehouse: Warehouse) -> Table:
    """Return the date dimension table."""
    return warehouse.table("dim_date", ["date_key"])


def load_dates(warehouse: Warehouse) -> int:
    """Insert missing dates into the date dimension and return the inserted row count."""
    days = generate_date_range(warehouse.spark, FIRST_DAY, LAST_DAY, "full_date")
    return dim_date(warehouse).insert_missing(days.select(calendar_attributes())).count


def dim_book(warehouse: Warehouse) -> Table:
    """Return the book dimension table."""
    return warehouse.table("dim_book", ["book_id"], "book_key")


def join_books_with_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Join active books to active authors, denormalizing the author attributes."""
    active_authors = filter_active(authors).select(
        "author_id", "author_name", "author_country"
    )
    return (
        filter_active(books)
        .join(active_authors, "author_id")
        .selectExpr(
            "book_id",
            "author_id",
            "title",
            "isbn",
            "genre",
            "publisher",
            "author_name",
            "author_country",
            "published_at",
            "price AS list_price",
            "source_lsn",
        )
    )


def load_snowflake(warehouse: Warehouse, books: DataFrame) -> tuple[Table, Table]:
    """Normalize the book dimension's genre into a separate category dimension.

    Returns the category dimension and the book dimension that references it.
    """
    categories = warehouse.table("dim_category", ["category_name"], "category_key")
    normalized_books = warehouse.table("dim_book_snowflake", ["book_id"], "book_key")
    source_books = books.withColumnRenamed("genre", "category_name")
    with warehouse.transaction():
        categories.insert_missing(source_books.select("category_name").distinct())
        normalized_books.sync(
            source_books.join(categories.read(), "category_name").drop("category_name")
        )
    return categories, normalized_books


def resolve_promotion_names(items: DataFrame) -> DataFrame:
    """Return the minimum name per promotion, since items can have null or conflicting names."""
    promoted_items = items.where("promotion_id IS NOT NULL")
    return promoted_items.groupBy("promotion_id").agg(
        F.min("promotion_name").alias("promotion_name")
    )


def load_promotions(warehouse: Warehouse, items: DataFrame) -> Table:
    """Load the promotion dimension. A default row provides a key for items with no promotion."""
    table = warehouse.table("dim_promotion", ["promotion_id"], "promotion_key")
    promotions = resolve_promotion_names(items)
    if table.exists():
        table.sync(promotions, scope=promotions.select("promotion_id"))
    else:
        default_row = warehouse.spark.range(0, 1, numPartitions=1).select(
            lit(NO_PROMOTION_KEY).cast("bigint").alias("promotion_key"),
            lit(NO_PROMOTION_NAME).alias("promotion_name"),
        )
        table.append(default_row.unionByName(promotions, allowMissingColumns=True))
    return table


@job
def dim_date_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the date dimension for 2020 to 2035 and return it with daily order counts."""
    warehouse = Warehouse(spark, target)
    load_dates(warehouse)
    orders = filter_active(read_table(spark, data_dir, "shop_orders"))
    daily_counts = orders.groupBy(
        dates.utc_date("placed_at").alias("full_date")
    ).count()
    days = dim_date(warehouse).read()
    days_with_counts = days.join(daily_counts, "full_date", "left")
    return days_with_counts.selectExpr(
        *days.columns, "coalesce(count, 0) AS orders_placed"
    )


@job
def dim_book_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new books into the dimension with author attributes and a stable surrogate key."""
    table = dim_book(Warehouse(spark, target))
    books, authors = (
        read_table(spark, data_dir, name) for name in ("books", "authors")
    )
    table.insert_missing(join_books_with_authors(books, authors))
    return table.read()
