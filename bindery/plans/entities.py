"""Definitions of the five shop tables: keys, required columns, validation rules and parents."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bindery.operators.quality import ErrorType, Rule
from bindery.sources.inputs import ShopTables

SEGMENTS = ("RETAIL", "PREMIUM", "BUSINESS")
ORDER_STATUSES = ("NEW", "PAID", "SHIPPED", "CANCELLED", "REFUNDED")
# Order statuses that count as revenue.
SOLD_STATUSES = ("PAID", "SHIPPED")


def is_sold() -> Column:
    """Return a predicate for rows whose ``order_status`` counts as revenue."""
    return col("order_status").isin(*SOLD_STATUSES)


@dataclass(frozen=True)
class Entity:
    """A source table, identified by ``name`` in the change log and by ``table`` in storage.

    The first required column is the primary key. Each of the ``parents`` is referenced by a
    foreign key with the same name as that parent's primary key.
    """

    name: str
    table: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    parents: tuple[Entity, ...] = ()
    timestamps: tuple[str, ...] = ("created_at", "updated_at")

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.required[0]

    @property
    def logged_columns(self) -> tuple[str, ...]:
        """The columns captured in the change log."""
        return (*self.required, *self.optional, *self.timestamps)

    def required_only(self) -> Entity:
        """Return a copy with only the columns needed to validate a change."""
        return replace(self, optional=(), timestamps=())

    def rows_in(self, shop: ShopTables) -> DataFrame:
        """Return this entity's DataFrame from ``shop``."""
        return getattr(shop, self.name)


CUSTOMERS = Entity(
    name="customers",
    table="shop_customers",
    required=("customer_id", "full_name", "email", "segment"),
    optional=("country", "city"),
    rules=(Rule.one_of("segment", SEGMENTS), Rule.email("email")),
)
AUTHORS = Entity(
    name="authors",
    table="authors",
    required=("author_id", "author_name", "author_country"),
)
BOOKS = Entity(
    name="books",
    table="books",
    required=(
        "book_id",
        "author_id",
        "title",
        "isbn",
        "genre",
        "publisher",
        "price",
        "published_at",
    ),
    rules=(Rule.positive("price", ErrorType.INVALID_PRICE), Rule.length("isbn", 13)),
    parents=(AUTHORS,),
)
ORDERS = Entity(
    name="orders",
    table="shop_orders",
    required=("order_id", "customer_id", "order_status", "placed_at"),
    rules=(Rule.one_of("order_status", ORDER_STATUSES),),
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = Entity(
    name="order_items",
    table="order_items",
    required=("order_item_id", "order_id", "book_id", "quantity", "price_each"),
    rules=(
        Rule.positive("quantity", ErrorType.INVALID_QUANTITY),
        Rule.positive("price_each", ErrorType.INVALID_PRICE),
    ),
    parents=(ORDERS, BOOKS),
)

ENTITIES = (CUSTOMERS, AUTHORS, BOOKS, ORDERS, ORDER_ITEMS)
