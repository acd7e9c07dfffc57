"""The review fact table (one row per customer and book) and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bindery.functions.dates import date_key, utc_date
from bindery.functions.numbers import TOTAL_TYPE
from bindery.jobs import job
from bindery.operators.joins import with_group_aggregates
from bindery.operators.merge import get_latest_records
from bindery.operators.quality import ErrorType, Rule, filter_valid_rows
from bindery.plans.metadata import log_errors, build_rule_errors
from bindery.plans.star.model import Star
from bindery.sources.inputs import ShopTables, filter_active, read_table
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse

_GRAIN = ("customer_id", "book_id")
_SUBMISSION_ORDER = ("reviewed_at", "review_id")
_RULES = (
    Rule.required("customer_id"),
    Rule.required("rating"),
    Rule(
        "rating",
        "rating BETWEEN 1 AND 5",
        ErrorType.INVALID_RATING,
        "rating must be 1 to 5",
    ),
)


def get_latest_valid_reviews(submissions: DataFrame) -> DataFrame:
    """Return the latest valid review for each customer and book."""
    return get_latest_records(
        filter_valid_rows(submissions, _RULES), _GRAIN, _SUBMISSION_ORDER
    )


def load_reviews(warehouse: Warehouse, submissions: DataFrame) -> DataFrame:
    """Upsert valid submissions into the fact table, log invalid ones, and return all fact rows."""
    fact_table = warehouse.table("fact_reviews", _GRAIN)
    valid_reviews = filter_valid_rows(submissions, _RULES).withColumn(
        "date_key", date_key(utc_date("reviewed_at"))
    )
    errors = build_rule_errors(
        submissions, "book_reviews", "review_id", _RULES
    ).distinct()
    warehouse.together(
        lambda: fact_table.advance(valid_reviews, _SUBMISSION_ORDER),
        lambda: log_errors(warehouse, errors),
    )
    return fact_table.read()


def _aggregate_reviews_by_book(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("book_id").agg(
        expr("count(*) AS review_count"),
        expr("avg(rating) AS avg_rating"),
        expr("coalesce(sum(helpful_votes), 0) AS helpful_votes"),
        expr("sum(rating) AS stars"),
    )


def compute_book_ratings(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Return ratings for each reviewed active book, with the mean of all reviews in its genre."""
    book_ratings = (
        filter_active(books)
        .select("book_id", "genre")
        .join(_aggregate_reviews_by_book(reviews), "book_id")
    )
    genre_mean = expr("sum(stars) / sum(review_count)")
    ratings_with_genre_mean = with_group_aggregates(
        materialize(book_ratings), ["genre"], genre_avg_rating=genre_mean
    )
    return ratings_with_genre_mean.drop("stars")


def join_sales_with_ratings(
    books: DataFrame, star: Star, reviews: DataFrame
) -> DataFrame:
    """Return sales and ratings for every active book.

    The two fact tables have different grains, so each is aggregated by book before the join.
    """
    sales = star.sold().per_book().select("book_id", "sold_units", "revenue")
    return (
        filter_active(books)
        .join(sales, "book_id", "left")
        .join(_aggregate_reviews_by_book(reviews), "book_id", "left")
        .selectExpr(
            "book_id",
            "coalesce(sold_units, 0) AS sold_units",
            f"CAST(coalesce(revenue, 0) AS {TOTAL_TYPE}) AS revenue",
            "coalesce(review_count, 0) AS review_count",
            "avg_rating",
        )
    )


@job
def fact_reviews_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the review fact table and report ratings per book with the genre average."""
    reviews = load_reviews(
        Warehouse(spark, target), read_table(spark, data_dir, "book_reviews")
    )
    return compute_book_ratings(reviews, read_table(spark, data_dir, "books"))


@job
def sales_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and review metrics per book, avoiding join fan-out."""
    shop = ShopTables.read(spark, data_dir)
    reviews = get_latest_valid_reviews(read_table(spark, data_dir, "book_reviews"))
    return join_sales_with_ratings(shop.books, Star.over(shop), reviews)
