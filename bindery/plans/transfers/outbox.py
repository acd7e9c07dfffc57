"""The outbox table and the relay that publishes its events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bindery.jobs import job
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse

_UNPUBLISHED_CONDITION = "status = 'NEW'"
_MESSAGE_COLUMNS = (
    "event_id",
    "aggregate_type",
    "aggregate_id",
    "event_type",
    "payload",
    "created_at",
)


class Outbox:
    """Maintains the ``outbox`` table and the ``published_events`` sink that consumers read."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.events = warehouse.table("outbox", ["event_id"])
        self.published = warehouse.table("published_events", ["event_id"])

    def take_in(self, events_df: DataFrame) -> DataFrame:
        """Insert application events that are not yet stored and return the inserted rows."""
        return self.events.insert_missing(events_df).rows

    def send_waiting(self) -> None:
        """Write pending events to the sink, skipping any already written by an interrupted run."""
        self.published.insert_missing(
            self.events.read().where(_UNPUBLISHED_CONDITION).select(*_MESSAGE_COLUMNS)
        )

    def mark_sent(self, published_at: Column) -> DataFrame:
        """Mark pending events that exist in the sink as published and return them."""
        pending_df = self.events.read().where(_UNPUBLISHED_CONDITION)
        published_df = pending_df.join(self.published.read(), "event_id", "left_semi")
        updates = {"status": lit("PUBLISHED"), "published_at": published_at}
        return self.events.upsert(published_df.withColumns(updates)).rows

    def relay(self, published_at: Column) -> DataFrame:
        """Publish each pending event exactly once, even if a run stops between the two steps."""
        self.send_waiting()
        return self.mark_sent(published_at)


@job
def outbox_relay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all pending outbox events exactly once and return the updated outbox.

    ``published_at`` is set to the latest event timestamp so that runs are reproducible.
    """
    outbox = Outbox(Warehouse(spark, target))
    outbox.take_in(read_table(spark, data_dir, "outbox_events"))
    published_df = outbox.relay(
        published_at=outbox.events.read().agg(F.max("created_at")).scalar()
    )
    published_ids_df = published_df.selectExpr("event_id", "true AS sent")
    flagged_df = outbox.events.read().join(published_ids_df, "event_id", "left")
    return flagged_df.selectExpr(
        "event_id",
        "aggregate_id",
        "event_type",
        "status",
        "published_at",
        "retry_count",
        "sent IS NOT NULL AS published_now",
    )
