"""Account balances, maintained incrementally from the outbox event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindery.jobs import job
from bindery.plans.transfers.ledger import Ledger
from bindery.sources.warehouse import Warehouse
from bindery.streaming.runner import Feed, replay


@job
def stream_account_balances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update account balances, applying each transfer step once even if its retry arrives first."""
    warehouse = Warehouse(spark, target)
    ledger = Ledger(warehouse)
    outbox_feed = Feed(data_dir, "outbox_events", arrived_at="created_at")
    replay(outbox_feed, warehouse, "ledger", ledger.post)
    return ledger.balances.read().select(
        "account_id", "balance", "movements", "last_movement_at"
    )
