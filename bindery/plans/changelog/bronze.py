"""Bronze layer: raw, deduplicated row events from the change log, kept for audit and replay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StringType

from bindery.functions import wal
from bindery.functions.columns import map_values
from bindery.functions.dates import MICROS_PER_DAY
from bindery.jobs import job
from bindery.operators.keys import with_serial_number
from bindery.operators.merge import filter_new_keys, union_all
from bindery.plans.changelog.changes import (
    field_text,
    get_logged_column_types,
    with_image_fields,
    with_typed_columns,
)
from bindery.plans.changelog.events import EVENT_KEY, get_row_events, get_table_events
from bindery.plans.entities import ENTITIES, ORDERS
from bindery.sources.inputs import read_table
from bindery.sources.partitioning import BY_LOAD_DAY
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

RETENTION_DAYS = 90
_EVENT_IDENTITY_COLUMNS = (*EVENT_KEY, "log_position")
_EVENT_ID_WATERMARK = "bronze.last_event_id"
_ARRIVAL_WATERMARK = "bronze.last_arrival_micros"


def _get_event_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"bronze_{name}", EVENT_KEY, partitioning=BY_LOAD_DAY)


class Bronze:
    """The five bronze tables. ``raw_event_id`` is unique across them and increases with each load.

    Keys of purged events are retained so that late duplicates are not ingested again.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables = {
            entity.name: _get_event_table(warehouse, entity.name) for entity in ENTITIES
        }
        self._purged = _get_event_table(warehouse, "purged_events")

    @property
    def last_event_id(self) -> int:
        """The high watermark of ``raw_event_id``. New events always get a higher ID."""
        return self.warehouse.marks.get(_EVENT_ID_WATERMARK, 0)

    def last_arrival(self, minus_days: int = 0) -> Column:
        """Return the latest arrival time of any stored event, minus ``minus_days`` days."""
        micros = (
            self.warehouse.marks.get(_ARRIVAL_WATERMARK, 0)
            - minus_days * MICROS_PER_DAY
        )
        return timestamp_micros(lit(micros))

    def read(self, after_id: int = 0) -> DataFrame:
        """Read events from all five tables, optionally only those with IDs above ``after_id``."""
        events = union_all(table.read() for table in self.tables.values())
        return events.where(col("raw_event_id") > after_id) if after_id else events

    def land(self, log: DataFrame) -> int:
        """Append the row events not yet ingested and return the number written."""
        events = get_row_events(log)
        if self.last_event_id:
            # A duplicate has the same log position as its original, so older files can be skipped.
            min_position = log.agg(F.min(wal.log_position("lsn"))).scalar()
            tables = (
                table
                for table in (*self.tables.values(), self._purged)
                if table.exists()
            )
            existing_keys = union_all(
                table.read().select(*_EVENT_IDENTITY_COLUMNS) for table in tables
            )
            recent_keys = existing_keys.where(col("log_position") >= min_position)
            events = filter_new_keys(events, recent_keys, EVENT_KEY)
        events_with_ids = with_serial_number(
            events, "raw_event_id", above=self.last_event_id
        )
        metrics = {
            "id": F.max("raw_event_id"),
            "arrival": F.max(unix_micros("ingested_at")),
        }
        with self.warehouse.transaction():
            result = self.warehouse.append_split(
                "bronze", events_with_ids, "source_table", self.tables, **metrics
            )
            if result.count:
                watermarks = self.warehouse.marks
                arrival = result.metrics["arrival"]
                watermarks[_EVENT_ID_WATERMARK] = result.metrics["id"]
                watermarks[_ARRIVAL_WATERMARK] = max(
                    arrival, watermarks.get(_ARRIVAL_WATERMARK, arrival)
                )
        return result.count

    def purge(self, retention_days: int = RETENTION_DAYS) -> dict[str, int]:
        """Delete events that arrived more than ``retention_days`` before the latest event.

        Returns the number of rows deleted per table.
        """
        is_expired = col("ingested_at") < self.last_arrival(minus_days=retention_days)
        delete_tasks = (
            partial(table.delete_where, is_expired) for table in self.tables.values()
        )
        save_purged_keys = partial(
            self._purged.append,
            self.read().where(is_expired).select(*_EVENT_IDENTITY_COLUMNS),
        )
        return dict(
            zip(self.tables, self.warehouse.together(*delete_tasks, save_purged_keys))
        )


def parse_order_events(events: DataFrame) -> DataFrame:
    """Parse order events into typed columns, keeping the pre-update status and the raw line.

    ``outcome`` is ``parsed``, or ``unparsed`` if the line is not a well-formed row change.
    """
    column_types = {**get_logged_column_types([ORDERS]), "gift_note": StringType()}
    fields = with_image_fields(events, "image", wal.new_image("raw_change"))
    fields = with_image_fields(fields, "old", wal.old_image("raw_change"))
    return with_typed_columns(
        fields, column_types, partial(field_text, "image")
    ).select(
        *EVENT_KEY,
        "operation",
        "order_id",
        "customer_id",
        "order_status",
        field_text("old", "order_status").alias("old_order_status"),
        "placed_at",
        "created_at",
        "updated_at",
        "gift_note",
        "raw_change",
        "ingested_at",
        expr("if(image_names IS NULL, 'unparsed', 'parsed') AS outcome"),
    )


@job
def wal_bronze_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the change log into the bronze tables, deduplicating redelivered events."""
    bronze = Bronze(Warehouse(spark, target))
    bronze.land(read_table(spark, data_dir, "wal_changes"))
    return bronze.read().select(
        "raw_event_id",
        "source_slot",
        "source_lsn",
        "source_xid",
        "source_schema",
        "source_table",
        "operation",
        "raw_change",
        "change_hash",
        "ingested_at",
    )


@job
def bronze_orders_typed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse order changes into a typed table and quarantine unparseable lines."""
    warehouse = Warehouse(spark, target)
    tables = {
        "parsed": _get_event_table(warehouse, "orders_typed"),
        "unparsed": _get_event_table(warehouse, "orders_unparsed"),
    }
    events = get_table_events(read_table(spark, data_dir, "wal_changes"), [ORDERS])
    for table in tables.values():
        events = table.missing(events)
    warehouse.append_split(
        "bronze_orders_typed", parse_order_events(events), "outcome", tables
    )
    return tables["parsed"].read().drop("raw_change", "ingested_at", "outcome")


@job
def bronze_retention_purge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Purge bronze events past the 90-day retention and report deleted and kept counts per table.

    New events from the change log are ingested first.
    """
    bronze = Bronze(Warehouse(spark, target))
    bronze.land(read_table(spark, data_dir, "wal_changes"))
    deleted_counts = bronze.purge()

    tables = spark.range(1).select(
        explode(lit(list(deleted_counts))).alias("source_table")
    )
    retained_stats = (
        bronze.read()
        .groupBy("source_table")
        .agg(expr("count(*) AS kept"), expr("min(ingested_at) AS oldest_kept"))
    )
    report = tables.join(retained_stats, "source_table", "left").select(
        "source_table",
        map_values("source_table", deleted_counts)
        .cast("bigint")
        .alias("events_deleted"),
        zeroifnull("kept").alias("events_kept"),
        "oldest_kept",
    )
    return report.where("events_deleted + events_kept > 0")
