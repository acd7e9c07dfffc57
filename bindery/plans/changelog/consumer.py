"""Change log consumer that can stop and resume at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from bindery.jobs import job
from bindery.plans.changelog.bronze import Bronze
from bindery.plans.changelog.events import LOG_ORDER
from bindery.sources.feeds import split_by_arrival
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse

CONSUMER_RUNS = 2


class LogConsumer:
    """Ingests events into bronze and tracks the highest log position per replication slot.

    Offsets are derived from bronze after the events are committed, so they are safe to acknowledge
    to the source database. They are never used as a filter: a late event below an offset is still
    ingested. Offsets are tracked separately for each consumer ``name``.
    """

    def __init__(self, warehouse: Warehouse, name: str = "bronze"):
        self.warehouse = warehouse
        self.bronze = Bronze(warehouse)
        self._name = name
        self._counted_mark = f"consumer_offsets.{name}.last_event_id"
        self._offsets = warehouse.table(
            "consumer_offsets", ["consumer_name", "slot_name"]
        )

    def consume(self, log: DataFrame) -> int:
        """Ingest a batch of log rows, advance the offsets and return the number of new events."""
        ingested_count = self.bronze.land(log)
        self.advance_offsets()
        return ingested_count

    def advance_offsets(self) -> None:
        """Advance offsets over all events stored since the last update, even by interrupted runs."""
        watermark = self.warehouse.marks.get(self._counted_mark)
        if watermark == self.bronze.last_event_id:
            return
        progress = self.bronze.read(after_id=watermark or 0).select(
            col("source_slot").alias("slot_name"),
            struct(*LOG_ORDER).alias("last_event"),
            lit(1).alias("events_stored"),
        )
        if self._offsets.exists():
            progress = progress.unionByName(
                self._own_offsets().select(progress.columns)
            )
        offsets = progress.groupBy("slot_name").agg(
            F.max("last_event").alias("last_event"),
            F.sum("events_stored").alias("events_stored"),
        )
        metadata_columns = {
            "consumer_name": lit(self._name),
            "updated_at": current_timestamp(),
        }
        offsets = offsets.withColumns(metadata_columns)
        if self._offsets.exists():
            other_offsets = self._offsets.read().where(
                col("consumer_name") != self._name
            )
            offsets = offsets.unionByName(other_offsets)
        with self.warehouse.transaction():
            self._offsets.overwrite(offsets)
            self.warehouse.marks[self._counted_mark] = self.bronze.last_event_id

    def offsets(self) -> DataFrame:
        """Return each slot's last LSN and XID in log order, and its ingested event count."""
        return self._own_offsets().selectExpr(
            "slot_name",
            "last_event.source_lsn AS last_lsn",
            "last_event.source_xid AS last_xid",
            "events_stored",
        )

    def _own_offsets(self) -> DataFrame:
        return self._offsets.read().where(col("consumer_name") == self._name)


@job
def wal_consumer_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Consume the change log in several runs, each resuming from the previous run's state."""
    root = Warehouse(spark, target).root
    log = read_table(spark, data_dir, "wal_changes")
    for batch in split_by_arrival(log, "received_at", CONSUMER_RUNS):
        LogConsumer(Warehouse(spark, root)).consume(batch)
    return LogConsumer(Warehouse(spark, root)).offsets()
