"""A star schema built from flat customer and order extracts, for shops without a change log."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    md5,
    struct,
    trim,
)

from bindery.functions.dates import date_key
from bindery.functions.numbers import line_total
from bindery.functions.parsing import parse_day
from bindery.jobs import job
from bindery.operators.quality import ErrorType, Rule, first_failure, row_as_json
from bindery.plans.customers.extracts import (
    ATTRIBUTES,
    find_extract_errors,
    get_latest_states,
)
from bindery.plans.metadata import log_errors
from bindery.plans.star.dimensions import (
    FIRST_DAY,
    LAST_DAY,
    join_books_with_authors,
    dim_date,
    load_dates,
)
from bindery.sources.inputs import read_table, schema_of
from bindery.sources.scratch import materialize, materialize_all
from bindery.sources.warehouse import Warehouse

_LINE_KEY = ["order_id", "book_id"]
_RAW_LINE_KEY = ["order_id", "row_hash"]
_ORDER_VALUES = ["customer_id", "order_date", "status"]
_LINE_VALUES = ["quantity", "price_each"]

_LINE_RULES = (
    *map(Rule.required, ("status", "quantity")),
    Rule(
        "placed_at",
        f"(order_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}') IS TRUE",
        ErrorType.INVALID_DATE,
        "placed_at is no day of the calendar",
    ),
    Rule.positive("quantity", ErrorType.INVALID_QUANTITY),
    Rule(
        "price_each",
        "(price_each >= 0) IS TRUE",
        ErrorType.INVALID_PRICE,
        "not a usable price",
    ),
    Rule(
        "customer_id",
        "known_customer IS TRUE",
        ErrorType.FK_NOT_FOUND,
        "no such customer",
    ),
    Rule(
        "book_id",
        "known_book IS TRUE",
        ErrorType.FK_NOT_FOUND,
        "no such book with an author",
    ),
)
_KEY_RULES = (
    Rule(
        "order_id",
        "disputed_order IS NULL",
        ErrorType.DUPLICATE_BUSINESS_KEY,
        "the order's rows disagree on customer, day or status",
    ),
    Rule(
        "book_id",
        "disputed_line IS NULL",
        ErrorType.DUPLICATE_BUSINESS_KEY,
        "the line's rows disagree on quantity or price",
    ),
)


class ExtractStar:
    """Bronze, silver and gold tables for the extracts, all prefixed with ``extract_``.

    A later extract can conflict with an order or supply a late-arriving customer, so silver is
    revalidated from all of bronze and only the changes are written to each table.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bronze_customers = warehouse.table(
            "extract_bronze_customers", ["raw_event_id"]
        )
        self.bronze_orders = warehouse.table("extract_bronze_orders", _RAW_LINE_KEY)
        self.customers = warehouse.table("extract_silver_customers", ["customer_id"])
        self.orders = warehouse.table("extract_silver_orders", ["order_id"])
        self.items = warehouse.table("extract_silver_order_items", _LINE_KEY)
        self.rejected = warehouse.table("extract_order_errors", _RAW_LINE_KEY)
        self.dim_customer = warehouse.table(
            "extract_dim_customer", ["customer_id"], "customer_key"
        )
        self.dim_book = warehouse.table("extract_dim_book", ["book_id"], "book_key")
        self.fact = warehouse.table("extract_fact_order_line", _LINE_KEY)

    def land(
        self, customers: DataFrame, orders: DataFrame, source: str = "order_exports"
    ) -> None:
        """Ingest new raw rows into bronze as is. Duplicate order rows are stored once with a count."""
        lineage = {
            "row_hash": md5(row_as_json(*orders.columns)),
            "batch_id": lit(uuid.uuid4().hex),
            "source_system": lit(source),
            "ingested_at": current_timestamp(),
        }
        lines = orders.groupBy(orders.columns).agg(count("*").alias("copies"))
        self.warehouse.together(
            partial(self.bronze_customers.insert_missing, customers),
            partial(self.bronze_orders.insert_missing, lines.withColumns(lineage)),
        )

    def build(self, books: DataFrame) -> None:
        """Sync silver and gold from bronze and the given book dimension rows in one transaction."""
        raw_customers = self.bronze_customers.read()
        run_concurrently = self.warehouse.together
        with self.warehouse.transaction():
            run_concurrently(
                partial(self.customers.sync, get_latest_states(raw_customers)),
                partial(log_errors, self.warehouse, find_extract_errors(raw_customers)),
                partial(self.dim_book.sync, books),
                partial(load_dates, self.warehouse),
            )
            lines = self._judged_lines()
            valid_lines = lines.where("failure IS NULL")
            orders = valid_lines.select("order_id", *_ORDER_VALUES)
            items = valid_lines.select(*_LINE_KEY, *_LINE_VALUES)
            customers = self.customers.read().select("customer_id", *ATTRIBUTES)
            run_concurrently(
                partial(self.orders.sync, orders.distinct()),
                partial(self.items.sync, items.distinct()),
                partial(
                    self.rejected.sync,
                    self._with_raw_values(lines.dropna(subset="failure")),
                ),
                partial(self.dim_customer.sync, customers),
            )
            self.fact.sync(self._fact_rows())

    def described_lines(self) -> DataFrame:
        """Return the stored fact rows enriched with their dimension attributes."""
        books = self.dim_book.read().select("book_key", "genre", "author_name")
        customers = self.dim_customer.read().select(
            "customer_key", "customer_id", "segment"
        )
        lines = self.fact.read().join(books, "book_key").join(customers, "customer_key")
        return lines.join(
            dim_date(self.warehouse).read(), "date_key", "left_semi"
        ).select(
            *_LINE_KEY,
            "customer_id",
            "date_key",
            "status",
            "quantity",
            "price_each",
            "line_total",
            "genre",
            "author_name",
            "segment",
        )

    def _judged_lines(self) -> DataFrame:
        """Cast and validate the raw order rows, adding each row's first ``failure``, if any."""
        customers = self.customers.read().selectExpr(
            "customer_id", "true AS known_customer"
        )
        books = self.dim_book.read().selectExpr("book_id", "true AS known_book")
        typed = self.bronze_orders.read().select(
            *_RAW_LINE_KEY,
            "customer_id",
            "book_id",
            parse_day("placed_at").alias("order_date"),
            trim("status").alias("status"),
            "quantity",
            col("price_each").try_cast("decimal(10,2)").alias("price_each"),
        )
        enriched = typed.join(customers, "customer_id", "left").join(
            books, "book_id", "left"
        )
        failure = first_failure(_LINE_RULES).alias("failure")
        lines = materialize(enriched.select(*typed.columns, failure))

        valid_lines = lines.where("failure IS NULL")
        order_conflicts, line_conflicts = materialize_all(
            _find_conflicting_keys(
                valid_lines, ["order_id"], _ORDER_VALUES, "disputed_order"
            ),
            _find_conflicting_keys(
                valid_lines, _LINE_KEY, _LINE_VALUES, "disputed_line"
            ),
        )
        lines = lines.join(order_conflicts, "order_id", "left").join(
            line_conflicts, _LINE_KEY, "left"
        )
        return lines.withColumn(
            "failure", coalesce("failure", first_failure(_KEY_RULES))
        )

    def _with_raw_values(self, rejected: DataFrame) -> DataFrame:
        payload = row_as_json(*schema_of("order_exports").names).alias("raw_payload")
        failures = rejected.select(*_RAW_LINE_KEY, "failure")
        raw_lines = self.bronze_orders.read().join(failures, _RAW_LINE_KEY)
        return raw_lines.select(
            *_RAW_LINE_KEY, "failure.*", payload, "copies", "batch_id"
        )

    def _fact_rows(self) -> DataFrame:
        customers = self.dim_customer.read().select("customer_id", "customer_key")
        books = self.dim_book.read().select("book_id", "book_key")
        orders = self.orders.read().join(customers, "customer_id")
        lines = self.items.read().join(books, "book_id").join(orders, "order_id")
        return lines.select(
            *_LINE_KEY,
            "customer_key",
            "book_key",
            date_key("order_date").alias("date_key"),
            "status",
            "quantity",
            "price_each",
            line_total().alias("line_total"),
        )


def _find_conflicting_keys(
    df: DataFrame, key_cols: list[str], value_cols: list[str], flag_col: str
) -> DataFrame:
    """Return the keys whose rows have conflicting values in ``value_cols``."""
    values = struct(*value_cols)
    return (
        df.groupBy(key_cols)
        .agg((F.min(values) != F.max(values)).alias(flag_col))
        .where(flag_col)
    )


@job
def raw_extracts_to_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the raw extracts, validate keys and values, log rejects and load the star schema."""
    customers, orders, books, authors = (
        read_table(spark, data_dir, name)
        for name in ("customers_raw", "order_exports", "books", "authors")
    )
    star = ExtractStar(Warehouse(spark, target))
    star.land(customers, orders)
    star.build(join_books_with_authors(books, authors))
    return star.described_lines()
