"""Transfer saga: debit the payer, then credit the recipient or refund the payer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from bindery.functions.columns import map_values
from bindery.jobs import job
from bindery.operators.budget import allocate_budget
from bindery.operators.keys import with_surrogate_key
from bindery.plans.transfers.events import (
    COMPLETED,
    CREDIT_FAILED,
    CREDITED,
    DEBITED,
    FAILED,
    REFUNDED,
    REQUESTED,
    SAGA_EVENT_IDS,
    STATUS_BY_EVENT_TYPE,
    is_saga_id,
    build_transfer_events,
    with_payload,
)
from bindery.plans.transfers.ledger import Ledger
from bindery.plans.transfers.outbox import Outbox
from bindery.plans.transfers.status import Transfers
from bindery.sources.inputs import read_table
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse


def _steps_missing_sql(*steps: str) -> str:
    return " AND ".join(f"{step} IS NULL" for step in steps)


class TransferSaga:
    """Advances all eligible transfers one step at a time.

    A step's events, statuses and balances are committed in one transaction. A transfer is
    eligible only while its next step is missing, so a rerun never repeats a step.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.outbox = Outbox(warehouse)
        self.transfers = Transfers(warehouse)
        self.ledger = Ledger(warehouse)

    def take_in(self, events_df: DataFrame) -> TransferSaga:
        """Ingest new application events and apply them to the transfers table and the ledger."""
        with self.warehouse.transaction():
            self._post(self.outbox.take_in(events_df))
        return self

    def request(self, transfers_df: DataFrame) -> DataFrame:
        """Emit a request event for each new transfer, given its ID, both accounts and amount."""
        new_transfers_df = self.transfers.table.missing(transfers_df)
        return self._emit(new_transfers_df.withColumn("event_type", lit(REQUESTED)))

    def debit_pending(self) -> DataFrame:
        """Debit each payer's pending transfers in request order, subject to available funds.

        Returns every pending transfer with ``granted`` and the payer's running ``balance``.
        """
        pending_df = (
            self.transfers.table.read()
            .where(
                _steps_missing_sql(
                    *(step for step in STATUS_BY_EVENT_TYPE if step != REQUESTED)
                )
            )
            .select("transfer_id", f"{REQUESTED}.*")
            .where("amount > 0 AND from_account_id <> to_account_id")
        )
        balances_df = self.ledger.balances.read().selectExpr(
            "account_id AS from_account_id", "balance"
        )
        requests_df = pending_df.join(balances_df, "from_account_id", "left").fillna(
            0, "balance"
        )
        decisions_df = materialize(
            allocate_budget(requests_df, "from_account_id", ["created_at", "event_id"])
        )
        self._emit(decisions_df.where("granted").withColumn("event_type", lit(DEBITED)))
        return decisions_df

    def settle_debited(self) -> DataFrame:
        """Credit each debited transfer, or refund it if its credit failed; return the events."""
        next_step_sql = (
            f"if({CREDIT_FAILED} IS NULL, '{CREDITED}', '{REFUNDED}') AS event_type"
        )
        unsettled_df = (
            self.transfers.table.read()
            .where(_steps_missing_sql(CREDITED, REFUNDED, COMPLETED, FAILED))
            .selectExpr("transfer_id", next_step_sql, f"{DEBITED}.*")
            .dropna(subset=["from_account_id", "to_account_id", "amount"])
        )
        return self._emit(unsettled_df)

    def _emit(self, steps_df: DataFrame) -> DataFrame:
        saga_events_df = self.outbox.events.read().where(is_saga_id("event_id"))
        last_id = (
            saga_events_df.agg(F.max("event_id")).first()[0] or SAGA_EVENT_IDS.start
        )
        events_df = with_surrogate_key(
            build_transfer_events(steps_df), "event_id", ["aggregate_id"], last_id
        )
        with self.warehouse.transaction():
            inserted_df = self.outbox.events.append(events_df).rows
            self._post(inserted_df)
        return inserted_df

    def _post(self, events_df: DataFrame) -> None:
        self.warehouse.together(
            partial(self.transfers.post, events_df),
            partial(self.ledger.post, events_df),
        )


def _build_saga(spark: SparkSession, data_dir: str, target: str | None) -> TransferSaga:
    events_df = read_table(spark, data_dir, "outbox_events")
    return TransferSaga(Warehouse(spark, target)).take_in(events_df)


@job
def saga_debit_pending(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Debit pending transfers in request order, skipping those with insufficient funds."""
    decisions_df = _build_saga(spark, data_dir, target).debit_pending()
    return decisions_df.selectExpr(
        "transfer_id",
        "from_account_id",
        "amount",
        f"if(granted, '{STATUS_BY_EVENT_TYPE[DEBITED]}', '{STATUS_BY_EVENT_TYPE[REQUESTED]}') AS status",
        "balance AS balance_after",
    )


@job
def saga_settle_debited(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Settle debited transfers by credit or refund and return the emitted events."""
    events_df = _build_saga(spark, data_dir, target).settle_debited()
    return with_payload(events_df).select(
        "aggregate_type",
        "aggregate_id",
        "event_type",
        "payload",
        "status",
        map_values("event_type", STATUS_BY_EVENT_TYPE).alias("transfer_status"),
        expr(
            f"if(event_type = '{REFUNDED}', from_account_id, to_account_id) AS account_id"
        ),
    )
