"""Load the gold star schema: the order line fact table and its three dimensions."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, isnull

from bindery.functions.columns import any_of
from bindery.jobs import job
from bindery.operators.key_set import KeySet
from bindery.operators.merge import (
    BEFORE_COL,
    REMOVED_COL,
    among,
    apply,
    filter_new_keys,
    compute_changes,
    union_all,
    update_where,
)
from bindery.plans.changelog.silver import (
    Silver,
    changed_after,
    membership_changed_after,
)
from bindery.plans.customers.dimension import CustomerDimension, last_change_time
from bindery.plans.entities import ORDER_ITEMS, ORDERS
from bindery.plans.metadata import LoadCounts
from bindery.plans.star.dimensions import (
    join_books_with_authors,
    dim_book,
    dim_date,
    load_dates,
)
from bindery.plans.star.model import Star, order_lines
from bindery.session import run_in_parallel
from bindery.sources.inputs import ShopTables, filter_active, read_table
from bindery.sources.scratch import WriteResult, materialize, materialize_all, stage
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ("source_lsn", "is_deleted")


class Gold:
    """The star schema tables in a warehouse. Dimensions are always written before the fact table.

    Dimensions retain deleted members, so every foreign key in the fact table still resolves.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.customers = CustomerDimension(warehouse)
        self.books = dim_book(warehouse)
        self.dates = dim_date(warehouse)
        self.lines = warehouse.table("fact_order_line", ["order_item_id"])

    def star(self) -> Star:
        """Return the stored tables as a :class:`Star` for reporting."""
        return Star(self.lines.read(), self.customers.current(), self.books.read())

    def load(self, shop: ShopTables) -> int:
        """Insert new dimension members and order lines; return the number of lines inserted."""
        is_initial_load = not (self.books.exists() or self.customers.table.exists())
        pending_shop = replace(shop, order_items=self.lines.missing(shop.order_items))
        with self.warehouse.transaction():
            self.warehouse.together(
                lambda: load_dates(self.warehouse),
                lambda: self.customers.add_new(
                    filter_active(shop.customers), last_change_time()
                ),
                lambda: self.books.insert_missing(
                    join_books_with_authors(shop.books, shop.authors)
                ),
            )
            return self.lines.append(
                self._fact_rows(pending_shop, all_active=is_initial_load)
            ).count

    def refresh(self, shop: ShopTables, after_load: int) -> LoadCounts:
        """Apply changes from the silver ``shop``; return counts of lines computed and written."""
        with self.warehouse.transaction():
            if not self.lines.exists():
                if self.customers.table.exists() or self.books.exists():
                    self.refresh_members(shop, after_load)
                inserted_count = self.load(shop)
                return LoadCounts(inserted_count, inserted_count)
            items, _ = self.warehouse.together(
                partial(affected_items, shop, after_load),
                partial(self.refresh_members, shop, after_load),
            )
            upsert_result = self.lines.upsert(
                self.line_changes(shop, items).drop(BEFORE_COL)
            )
        return LoadCounts(items.count, upsert_result.count)

    def refresh_members(self, shop: ShopTables, after_load: int) -> None:
        """Version changed customers (SCD Type 2) and overwrite changed books (SCD Type 1)."""
        is_changed = changed_after(after_load)

        def refresh_books() -> None:
            changed_author_ids = shop.authors.where(is_changed).select("author_id")
            affected_books = materialize(
                _find_affected_rows(shop.books, is_changed, changed_author_ids)
            )
            books = join_books_with_authors(affected_books, shop.authors)
            self.books.sync(books, scope=books.select("book_id"))

        changed_customers = filter_active(shop.customers).where(is_changed)
        self.warehouse.together(
            partial(self.customers.follow, changed_customers), refresh_books
        )

    def line_changes(self, shop: ShopTables, items: WriteResult) -> DataFrame:
        """Return the changes, with ``_before``, that sync the lines of ``items`` with ``shop``."""
        order_ids = KeySet(items.rows.select("order_id").distinct(), items.count)
        parent_orders = order_ids.matching(shop.orders)
        parent_orders = materialize(
            parent_orders.select(*ORDERS.required, *_LINEAGE_COLUMNS)
        )
        recomputed_lines = self._fact_rows(
            replace(shop, orders=parent_orders, order_items=items.rows)
        )
        item_ids = KeySet(items.rows.select(self.lines.key), items.count)
        existing_lines = item_ids.matching(self.lines.near(items.rows))
        changes = compute_changes(
            existing_lines, recomputed_lines, self.lines.key, keep=["loaded_at"]
        )
        changes = changes.withColumn(
            "loaded_at", coalesce("loaded_at", current_timestamp())
        )
        # Preserve the customer version (surrogate key) that each line was first loaded with.
        same_customer = col("customer_id") == col(f"{BEFORE_COL}.customer_id")
        return update_where(
            changes, same_customer, customer_key=col(f"{BEFORE_COL}.customer_key")
        )

    def _fact_rows(self, shop: ShopTables, all_active: bool = False) -> DataFrame:
        """Build the shop's order lines with surrogate keys from the stored dimensions.

        Unless the dimensions are known to be ``all_active``, look up only the members referenced
        by these orders and items, and exclude deleted ones.
        """
        customers = self.customers.current().select("customer_id", "customer_key")
        books = self.books.read().select("book_id", "book_key")
        if not all_active:
            customer_ids = shop.orders.select("customer_id").distinct()
            book_ids = shop.order_items.select("book_id").distinct()
            active_customer_ids = among(
                filter_active(shop.customers), customer_ids
            ).select("customer_id")
            active_book_ids = join_books_with_authors(
                among(shop.books, book_ids), shop.authors
            ).select("book_id")
            customers, books = materialize_all(
                among(customers, active_customer_ids), among(books, active_book_ids)
            )
        # Join customers at the order level: there are several times fewer orders than lines.
        orders = shop.orders.join(customers, "customer_id")
        lines = order_lines(orders, shop.order_items.join(books, "book_id"))
        return lines.withColumn("loaded_at", current_timestamp())


def affected_items(shop: ShopTables, after_load: int) -> WriteResult:
    """Stage the order items in the silver ``shop`` whose fact rows must be recomputed.

    An item is affected if it or its order changed, or if its customer, book or author was added
    or removed. A price update to a bestseller therefore does not recompute any of its lines.
    """
    is_changed = changed_after(after_load)
    membership_changed = membership_changed_after(after_load)
    orders = _find_affected_rows(
        shop.orders,
        is_changed,
        shop.customers.where(membership_changed).select("customer_id"),
    )
    books = _find_affected_rows(
        shop.books,
        membership_changed,
        shop.authors.where(membership_changed).select("author_id"),
    )
    parent_ids = (orders.select("order_id"), books.select("book_id"))
    parents = run_in_parallel(
        orders.sparkSession, *(partial(stage, ids) for ids in parent_ids)
    )
    parents = [KeySet(keys.rows, keys.count) for keys in parents if keys.count]
    candidates = shop.order_items.where(
        any_of([is_changed, *(key_set.may_hold for key_set in parents)])
    )
    items = _find_affected_rows(
        candidates, is_changed, *(key_set.keys for key_set in parents)
    )
    return stage(items.select(*ORDER_ITEMS.required, *_LINEAGE_COLUMNS))


def _find_affected_rows(
    df: DataFrame, is_changed: Column, *parent_keys: DataFrame
) -> DataFrame:
    """Return rows that changed or reference any of ``parent_keys``, without duplicating them."""
    parts = [df.where(is_changed)]
    for index, keys in enumerate(parent_keys):
        children = among(df.where(~is_changed), keys)
        for previous_keys in parent_keys[:index]:
            children = filter_new_keys(children, previous_keys, previous_keys.columns)
        parts.append(children)
    return union_all(parts)


def _copy_and_insert(copy: Table, lines: DataFrame, added: DataFrame) -> None:
    """Sync ``copy`` to the union of the existing ``lines`` and the ``added`` lines."""
    if copy.exists():
        copy.sync(lines.unionByName(added))
    else:
        copy.append(lines, scattered=False)
        copy.append(added)


def _copy_and_upsert(copy: Table, lines: DataFrame, changes: DataFrame) -> None:
    """Sync ``copy`` to the existing ``lines`` with ``changes`` applied."""
    if copy.exists():
        copy.sync(apply(lines, changes, copy.key))
    else:
        copy.upsert(changes, initial=lines)


def compare_refreshes(insert_only_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each line from an insert-only refresh with the result of upserting ``changes``."""
    upserts = changes.selectExpr(
        "order_item_id",
        f"{BEFORE_COL} IS NULL AS is_new",
        f"{REMOVED_COL} AS is_gone",
        "order_status AS new_status",
        "line_total AS new_total",
    )
    return insert_only_lines.join(upserts, "order_item_id", "left").selectExpr(
        "order_item_id",
        """CASE WHEN is_new THEN 'INSERTED'
                WHEN is_gone THEN 'GONE'
                WHEN new_status <> order_status OR new_total <> line_total THEN 'UPDATED'
                ELSE 'UNCHANGED' END AS outcome""",
        "order_status AS kept_status",
        "line_total AS kept_total",
        "coalesce(new_status, order_status) AS upserted_status",
        "coalesce(new_total, line_total) AS upserted_total",
    )


@job
def fact_order_line_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema: one fact row per order item, with customer, book and date keys."""
    gold = Gold(Warehouse(spark, target))
    gold.load(ShopTables.read(spark, data_dir))
    return gold.lines.read().drop("loaded_at")


@job
def fact_order_line_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh two copies of the fact table from the change log, one insert-only and one by upsert.

    The result shows which lines an insert-only load leaves with a stale status or total.
    """
    warehouse = Warehouse(spark, target)
    snapshot = ShopTables.read(spark, data_dir)
    gold = Gold(warehouse)
    silver = Silver(warehouse, snapshot, layer="refresh", copy_snapshot=False)
    change_log = read_table(spark, data_dir, "wal_changes")
    warehouse.together(
        partial(gold.load, snapshot), partial(silver.apply_log, change_log)
    )

    with warehouse.transaction():
        updated_shop = silver.shop()
        gold.refresh_members(updated_shop, after_load=0)
        items = affected_items(updated_shop, after_load=0)
        changes = materialize(gold.line_changes(updated_shop, items).drop("loaded_at"))
        initial_lines = gold.lines.read().drop("loaded_at")
        upserts = changes.where(~col(REMOVED_COL))
        inserts = upserts.where(isnull(BEFORE_COL)).select(initial_lines.columns)
        insert_only_table = warehouse.table(
            "fact_order_line_insert_only", gold.lines.key
        )
        upserted_table = warehouse.table("fact_order_line_upserted", gold.lines.key)
        warehouse.together(
            partial(_copy_and_insert, insert_only_table, initial_lines, inserts),
            partial(
                _copy_and_upsert,
                upserted_table,
                initial_lines,
                upserts.select(initial_lines.columns),
            ),
        )
    return compare_refreshes(insert_only_table.read(), changes)
