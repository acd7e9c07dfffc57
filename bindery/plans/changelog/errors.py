"""Error log for rejected change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bindery.jobs import job
from bindery.operators.quality import ErrorType
from bindery.plans.changelog.changes import (
    ValidatedEvents,
    validate_changes,
    get_parent_entities,
)
from bindery.plans.changelog.events import (
    EVENT_KEY,
    with_event_metadata,
    filter_by_tables,
    get_table_events,
)
from bindery.plans.entities import ENTITIES, Entity
from bindery.sources.inputs import read_table
from bindery.sources.partitioning import Partitioning
from bindery.sources.warehouse import Warehouse

# Rejections are rare, so partition per 1 TiB of WAL: the LSN's upper half minus its last 2 digits.
_BY_LSN_PREFIX = Partitioning(
    "source_lsn", "hash(regexp_extract(source_lsn, '^(.*)../'))"
)


class ChangeErrors:
    """A layer's dead-letter table: one row per rejected event, with enough data to retry it."""

    def __init__(self, warehouse: Warehouse, layer: str):
        name = f"{layer}_change_errors"
        self.table = warehouse.table(name, EVENT_KEY, partitioning=_BY_LSN_PREFIX)

    def record(self, validated: ValidatedEvents) -> None:
        """Upsert rejected events and delete the entries of events that are now valid."""
        rejected = validated.rejected.selectExpr(
            *EVENT_KEY,
            "source_table",
            "string(row_key) AS business_key",
            "error_type",
            "error_message",
            "raw_change AS raw_payload",
            "ingested_at",
        )
        processed_keys = validated.valid.select(*EVENT_KEY).union(
            rejected.select(*EVENT_KEY)
        )
        self.table.sync(rejected, scope=processed_keys)

    def awaiting_parent(self, entities: Sequence[Entity]) -> DataFrame:
        """Return the events rejected only because a parent row was missing."""
        orphans = self.table.read().where(
            col("error_type") == ErrorType.FK_NOT_FOUND.value
        )
        lines = filter_by_tables(orphans, entities).selectExpr(
            "source_slot",
            "source_lsn",
            "source_xid",
            "raw_payload AS raw_change",
            "ingested_at",
        )
        return with_event_metadata(lines)

    def keys_seen(self, entity: Entity) -> DataFrame:
        """Return the entity's rejected keys. These rows exist upstream, so they can be parents."""
        rejected = filter_by_tables(self.table.read(), [entity])
        return rejected.selectExpr(f"bigint(business_key) AS {entity.key}").distinct()


def validate_full_log(spark: SparkSession, data_dir: str) -> ValidatedEvents:
    """Validate all table events, checking foreign keys against the stored tables and the log."""
    events = get_table_events(read_table(spark, data_dir, "wal_changes"))
    parent_keys = {
        parent: read_table(spark, data_dir, parent.table)
        for parent in get_parent_entities(ENTITIES)
    }
    return validate_changes(
        events, [entity.required_only() for entity in ENTITIES], parent_keys
    )


@job
def wal_quality_errors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Log every rejected change event with its first validation error and raw payload."""
    errors = ChangeErrors(Warehouse(spark, target), "audit")
    errors.record(validate_full_log(spark, data_dir))
    return errors.table.read().drop("change_hash", "ingested_at")
