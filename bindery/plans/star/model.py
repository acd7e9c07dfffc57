"""Reporting interface to the sales star schema, whether stored or derived on the fly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bindery.functions.dates import date_key, utc_date
from bindery.functions.numbers import line_total
from bindery.plans.entities import is_sold
from bindery.plans.star.dimensions import join_books_with_authors, in_calendar
from bindery.sources.inputs import ShopTables, filter_active

_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", "placed_at")


def _filter_orders_in_calendar(orders: DataFrame) -> DataFrame:
    return filter_active(orders).where(in_calendar("placed_at"))


def order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build fact rows from the active items of active orders within the date dimension's range.

    ``orders`` must include ``customer_key`` and ``items`` must include ``book_key``.
    """
    headers = _filter_orders_in_calendar(orders).withColumnRenamed(
        "source_lsn", "source_order_lsn"
    )
    return (
        filter_active(items)
        .join(headers, "order_id")
        .select(
            "order_item_id",
            "order_id",
            "customer_key",
            "book_key",
            "customer_id",
            "book_id",
            date_key(utc_date("placed_at")).alias("date_key"),
            "order_status",
            "quantity",
            "price_each",
            line_total().alias("line_total"),
            "placed_at",
            "source_order_lsn",
            expr("source_lsn AS source_order_item_lsn"),
        )
    )


def _line_measures() -> list[Column]:
    count_exprs = ("sum(quantity) AS sold_units", "count(*) AS order_lines")
    return [F.sum(line_total()).alias("revenue"), *map(expr, count_exprs)]


@dataclass(frozen=True)
class Star:
    """Order lines with their current customers and books. Lines missing either are excluded.

    Stored ``lines`` already include the order columns; otherwise they are joined from ``orders``.

    The ``per_`` methods return ``revenue``, ``sold_units`` and ``order_lines``. They aggregate
    before joining descriptive attributes, so names and titles are never shuffled with the
    lines, and a skewed book, order or customer key is reduced to one row before the join.
    """

    lines: DataFrame
    customers: DataFrame
    books: DataFrame
    orders: DataFrame | None = None
    only_sold: bool = False

    @classmethod
    def over(cls, shop: ShopTables) -> Star:
        """Derive the star schema that loading ``shop`` would produce, without storing it."""
        items = filter_active(shop.order_items).select(
            "order_id", "book_id", "quantity", "price_each"
        )
        orders = _filter_orders_in_calendar(shop.orders).select(*_ORDER_COLUMNS)
        books = join_books_with_authors(shop.books, shop.authors)
        return cls(items, filter_active(shop.customers), books, orders)

    def sold(self) -> Star:
        """Return a copy restricted to the lines of paid or shipped orders."""
        return replace(self, only_sold=True)

    def lines_with(self, *book_columns: str) -> DataFrame:
        """Return lines with a matching customer and book, with order and selected book columns."""
        lines = self._of_known_customers(self._with_orders(self.lines))
        return self._with_books(lines, book_columns)

    def per_book(self) -> DataFrame:
        """Aggregate measures for each book with order lines and join its attributes."""
        lines = self._of_known_customers(self._with_orders(self.lines))
        return (
            lines.groupBy("book_id").agg(*_line_measures()).join(self.books, "book_id")
        )

    def per_order(self, *book_columns: str) -> DataFrame:
        """Aggregate measures by order and any ``book_columns``, adding the order's ``full_date``.

        At this grain, a row count gives the distinct order count.
        """
        orders = self._of_known_customers(self._order_totals(book_columns))
        return orders.withColumn("full_date", utc_date("placed_at"))

    def per_customer(self) -> DataFrame:
        """Aggregate measures for each customer with order lines and join their attributes."""
        sums = (
            F.sum(name).alias(name) for name in ("revenue", "sold_units", "order_lines")
        )
        totals = self._order_totals().groupBy("customer_id").agg(*sums)
        return totals.join(self.customers, "customer_id")

    def _order_totals(self, book_columns: Sequence[str] = ()) -> DataFrame:
        lines = self._with_books(self.lines, book_columns)
        order_columns = [name for name in _ORDER_COLUMNS if name in lines.columns]
        return self._with_orders(
            lines.groupBy(*order_columns, *book_columns).agg(*_line_measures())
        )

    def _with_orders(self, df: DataFrame) -> DataFrame:
        if self.orders is not None:
            df = df.join(self.orders, "order_id")
        return df.where(is_sold()) if self.only_sold else df

    def _with_books(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        books = self.books.select("book_id", *columns)
        return df.join(books, "book_id", "inner" if columns else "left_semi")

    def _of_known_customers(self, df: DataFrame) -> DataFrame:
        return df.join(self.customers, "customer_id", "left_semi")
