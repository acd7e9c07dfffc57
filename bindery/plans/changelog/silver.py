"""Silver layer: the current, validated state of each table, with soft deletes and lineage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, unix_micros, when

from bindery.functions.columns import any_of, is_distinct_from
from bindery.functions.wal import LSN_TYPE
from bindery.jobs import job
from bindery.operators.key_set import KeySet
from bindery.operators.merge import (
    BEFORE_COL,
    get_latest_records,
    descending_sort_key,
    filter_newer_records,
    upsert,
)
from bindery.plans.changelog.changes import (
    ValidatedEvents,
    validate_changes,
    get_parent_entities,
)
from bindery.plans.changelog.errors import ChangeErrors
from bindery.plans.changelog.events import (
    EVENT_KEY,
    LOG_ORDER,
    filter_by_tables,
    get_table_events,
)
from bindery.plans.entities import (
    AUTHORS,
    BOOKS,
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    Entity,
)
from bindery.plans.metadata import LoadCounts, record_run
from bindery.sources.inputs import ShopTables, read_table
from bindery.sources.scratch import WriteResult
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

# Lineage columns: with source_lsn, they identify a row's bronze event and its log position.
_EVENT_COLUMNS = {
    "source_slot": "string",
    "source_xid": "string",
    "change_hash": "string",
    "log_position": LSN_TYPE,
    "raw_change": "string",
    "ingested_at": "timestamp",
}


@dataclass(frozen=True)
class SilverLoadResult:
    """Result of a load. ``written`` rows hold their required columns' old values in ``_before``."""

    counts: LoadCounts
    written: dict[Entity, WriteResult]


def changed_after(load_id: int) -> Column:
    """Return a predicate for silver rows changed after the given load."""
    return col("changed_in_load") > load_id


def membership_changed_after(load_id: int) -> Column:
    """Return a predicate for rows inserted, deleted, restored or reparented after the given load."""
    return col("moved_in_load") > load_id


class Silver:
    """Maintains the ``<layer>_<entity>`` tables, initialised from ``snapshot``.

    Each row stores the log position of its source event and is only overwritten by a later one,
    so duplicates, late arrivals and batch boundaries do not affect the result. Loads are numbered
    so that downstream layers can read incrementally.

    Jobs that use silver only as an intermediate step can disable ``copy_snapshot``. The tables
    then store only changed rows, and the snapshot must not change.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        snapshot: ShopTables,
        entities: Sequence[Entity] = ENTITIES,
        layer: str = "silver",
        check_parents: bool = True,
        copy_snapshot: bool = True,
    ):
        self.warehouse = warehouse
        self.errors = ChangeErrors(warehouse, layer)
        self._entities = entities
        self._parents = get_parent_entities(entities) if check_parents else []
        self._layer = layer
        self._snapshot = snapshot
        self._copy_snapshot = copy_snapshot

    @property
    def last_load(self) -> int:
        """The ID of the latest load that changed a row; 0 denotes the initial snapshot."""
        return self.warehouse.marks.get(f"{self._layer}.last_load", 0)

    def read(self, entity: Entity, keys: KeySet | None = None) -> DataFrame:
        """Return the entity's current rows, optionally filtered to ``keys``."""
        table = self._table(entity)
        if not table.exists():
            return self._snapshot_rows(entity, keys)
        stored = table.read() if keys is None else keys.matching(table.near(keys.keys))
        if self._copy_snapshot:
            return stored
        return upsert(self._snapshot_rows(entity, keys), stored, table.key)

    def shop(self) -> ShopTables:
        """Return the current rows of all five tables."""
        return ShopTables(**{entity.name: self.read(entity) for entity in ENTITIES})

    def apply_log(self, log: DataFrame) -> SilverLoadResult:
        """Extract table events from the raw change log and pass them to :meth:`apply`."""
        return self.apply(
            get_table_events(log, dict.fromkeys([*self._entities, *self._parents]))
        )

    def apply(self, events: DataFrame) -> SilverLoadResult:
        """Merge valid changes and log rejected ones in a single transaction.

        Changes previously rejected for a missing parent are retried. For parent tables not
        maintained here, foreign keys are checked only against the snapshot and ``events``.
        """
        parent_keys = {parent: self._known_keys(parent) for parent in self._parents}
        if parent_keys and self.errors.table.exists():
            retry_events = self.errors.awaiting_parent(self._entities)
            events = upsert(
                events.select(retry_events.columns), retry_events, EVENT_KEY
            )

        validated = validate_changes(events, self._entities, parent_keys)
        with self.warehouse.transaction():
            _, *merge_results = self.warehouse.together(
                partial(self.errors.record, validated),
                *(partial(self._merge, entity, validated) for entity in self._entities),
            )
            if rows_written := sum(result.count for result in merge_results):
                self.warehouse.marks[f"{self._layer}.last_load"] = self.last_load + 1
        counts = LoadCounts(validated.count, rows_written, validated.rejected_count)
        return SilverLoadResult(counts, dict(zip(self._entities, merge_results)))

    def _table(self, entity: Entity) -> Table:
        return self.warehouse.table(f"{self._layer}_{entity.name}", [entity.key])

    def _known_keys(self, parent: Entity) -> DataFrame:
        keys = self.read(parent).select(parent.key)
        return (
            keys.union(self.errors.keys_seen(parent))
            if self.errors.table.exists()
            else keys
        )

    def _snapshot_rows(self, entity: Entity, keys: KeySet | None) -> DataFrame:
        event_defaults = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _EVENT_COLUMNS.items()
        )
        load_defaults = ("0L AS changed_in_load", "0L AS moved_in_load")
        df = entity.rows_in(self._snapshot).selectExpr(
            "*", *event_defaults, *load_defaults
        )
        return df if keys is None else keys.matching(df)

    def _merge(self, entity: Entity, validated: ValidatedEvents) -> WriteResult:
        load_id = self.last_load + 1
        changes = filter_by_tables(validated.valid, [entity]).selectExpr(
            *entity.logged_columns,
            "source_lsn",
            "current_timestamp() AS loaded_at",
            "operation = 'DELETE' AS is_deleted",
            "if(operation = 'DELETE', ingested_at, NULL) AS deleted_at",
            *_EVENT_COLUMNS,
            f"{load_id}L AS changed_in_load",
        )
        keys = KeySet(changes.select(entity.key).distinct(), validated.counts[entity])
        stored = self.read(entity, keys)
        # Duplicate deletes keep the earliest arrival time, regardless of processing order.
        order_by = [*LOG_ORDER, descending_sort_key(unix_micros("deleted_at"))]
        newer_changes = filter_newer_records(
            get_latest_records(changes, [entity.key], order_by),
            stored,
            [entity.key],
            order_by,
        )

        before = col(BEFORE_COL)
        membership_columns = ("is_deleted", *(parent.key for parent in entity.parents))
        membership_changed = any_of(
            is_distinct_from(name, before[name]) for name in membership_columns
        )
        column_exprs = {
            name: before[name] for name in stored.columns if name not in changes.columns
        }
        column_exprs["moved_in_load"] = when(membership_changed, load_id).otherwise(
            before["moved_in_load"]
        )
        column_exprs[BEFORE_COL] = struct(
            *(before[c].alias(c) for c in (*entity.required, "is_deleted"))
        )
        updates = newer_changes.withColumns(column_exprs).select(
            *stored.columns, BEFORE_COL
        )
        initial_rows = (
            self._snapshot_rows(entity, None) if self._copy_snapshot else None
        )
        return self._table(entity).upsert(updates, initial_rows)


def _merge_log(
    spark: SparkSession, data_dir: str, target: str | None, *entities: Entity
) -> DataFrame:
    """Merge the full log into the entities' tables and return the last entity's current state."""
    warehouse = Warehouse(spark, target)
    silver = Silver(warehouse, ShopTables.read(spark, data_dir), entities)
    log = read_table(spark, data_dir, "wal_changes")
    output_entity = entities[-1]
    record_run(
        warehouse,
        "silver",
        f"silver_{output_entity.name}",
        lambda: silver.apply_log(log).counts,
    )

    df = silver.read(output_entity)
    business_columns = [
        name
        for name in df.columns
        if name in (*output_entity.required, *output_entity.optional)
    ]
    return df.select(
        *business_columns, "updated_at", "source_lsn", "is_deleted", "deleted_at"
    )


@job
def silver_customers_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge customer changes with a valid segment and email into silver."""
    return _merge_log(spark, data_dir, target, CUSTOMERS)


@job
def silver_authors_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge author changes with all required fields, preserving mentors, which the log omits."""
    return _merge_log(spark, data_dir, target, AUTHORS)


@job
def silver_books_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge author changes, and book changes with a valid ISBN, price and author, into silver."""
    return _merge_log(spark, data_dir, target, AUTHORS, BOOKS)


@job
def silver_orders_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge order changes with a valid status and a known customer into silver."""
    return _merge_log(spark, data_dir, target, ORDERS)


@job
def silver_order_items_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge order item changes with a positive quantity and price and a known order and book."""
    return _merge_log(spark, data_dir, target, ORDER_ITEMS)
