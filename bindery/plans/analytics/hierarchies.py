"""Analytics on the author-mentor and employee-manager hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, zeroifnull

from bindery.functions.numbers import TOTAL_TYPE
from bindery.jobs import job
from bindery.operators.hierarchy import aggregate_descendants, flatten_hierarchy
from bindery.operators.merge import filter_new_keys
from bindery.plans.star.model import Star
from bindery.sources.inputs import ShopTables, filter_active, read_table
from bindery.sources.scratch import materialize

ROOT_AUTHOR_ID = 1


def find_influenced_authors(authors: DataFrame, mentor_id: int) -> DataFrame:
    """Return the descendants of ``mentor_id``, with their depth below that mentor."""
    # Excluding the mentor also breaks any cycle that leads back to them.
    other_authors = authors.where(col("author_id") != mentor_id)
    descendants = flatten_hierarchy(
        other_authors, "author_id", "mentor_id", is_root=col("mentor_id") == mentor_id
    )
    return other_authors.join(descendants, "author_id").selectExpr(
        "author_id", "author_name", "mentor_id", "depth + 1 AS depth"
    )


def build_management_chains(employees: DataFrame) -> DataFrame:
    """Return the management chain and total team salary of each employee reachable from a root."""
    is_root = isnull("manager_id")
    tree = flatten_hierarchy(
        employees, "id", "manager_id", is_root, label="name", value="salary"
    )
    return employees.join(tree, "id").selectExpr(
        "id",
        "name",
        "salary",
        "depth",
        "path AS management_chain",
        "total_below AS total_team_salary",
    )


def compute_lineage_revenue(authors: DataFrame, star: Star) -> DataFrame:
    """Compute each author's own revenue, plus the count and total revenue of their descendants."""
    sales = (
        star.sold().per_book().groupBy("author_id").agg(expr("sum(revenue) AS revenue"))
    )
    own_revenue = zeroifnull("revenue").cast(TOTAL_TYPE).alias("own_revenue")
    nodes = materialize(
        authors.join(sales, "author_id", "left").select(
            "author_id", "mentor_id", own_revenue
        )
    )
    totals = aggregate_descendants(nodes, "author_id", "mentor_id", "own_revenue")
    return nodes.join(totals, "author_id").selectExpr(
        "author_id",
        "own_revenue",
        "descendants AS influenced_authors",
        f"CAST(descendant_total AS {TOTAL_TYPE}) AS influenced_revenue",
    )


@job
def authors_without_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active authors who have no active book in the catalogue."""
    authors, books = (
        filter_active(read_table(spark, data_dir, name))
        for name in ("authors", "books")
    )
    published_ids = books.select("author_id").distinct()
    return filter_new_keys(authors, published_ids, ["author_id"]).select(
        "author_id", "author_name"
    )


@job
def author_influence_tree(
    spark: SparkSession, data_dir: str, author_id: int = ROOT_AUTHOR_ID
) -> DataFrame:
    """Find every author mentored by the given author, directly or transitively."""
    return find_influenced_authors(read_table(spark, data_dir, "authors"), author_id)


@job
def management_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every employee with their management chain and the total salary of all their reports."""
    return build_management_chains(read_table(spark, data_dir, "employees"))


@job
def mentor_lineage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue to each author from all authors they mentored, directly or transitively."""
    shop = ShopTables.read(spark, data_dir)
    return compute_lineage_revenue(shop.authors, Star.over(shop))
