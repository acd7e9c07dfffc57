"""Transfer state derived from outbox events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from bindery.jobs import job
from bindery.plans.transfers.events import (
    CREDIT_FAILED,
    CREDITED,
    DEBITED,
    REFUNDED,
    REQUESTED,
    STATUS_BY_EVENT_TYPE,
    TRANSFER,
    is_event,
    is_saga_id,
    with_payload,
)
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse

# Non-terminal transfer steps, in lifecycle order.
_OPEN_STEPS = (REQUESTED, DEBITED, CREDIT_FAILED)


class Transfers:
    """Maintains the ``transfers`` table: status, consistency flag and one struct column per step.

    Each step keeps the event of its type with the lowest ID, so the result is independent of
    retries, arrival order and batching. Accounts and amount are parsed only for the request and
    the debit, the two steps that later steps depend on.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("transfers", ["transfer_id"])

    def post(self, events_df: DataFrame) -> None:
        """Upsert the transfers affected by the given events."""
        step_sql = (
            "struct(event_id, created_at, from_account_id, to_account_id, amount)"
        )
        required_payload = when(
            col("event_type").isin(REQUESTED, DEBITED), col("payload")
        )
        transfer_events_df = events_df.where(
            is_event(TRANSFER, *STATUS_BY_EVENT_TYPE)
        ).withColumn("payload", required_payload)
        steps_df = with_payload(transfer_events_df).selectExpr(
            "aggregate_id AS transfer_id",
            *(
                f"if(event_type = '{name}', {step_sql}, NULL) AS {name}"
                for name in STATUS_BY_EVENT_TYPE
            ),
        )
        if self.table.exists():
            existing_df = self.table.matching(steps_df.select("transfer_id").distinct())
            steps_df = steps_df.unionByName(existing_df.select(steps_df.columns))
        first_event_aggs = (
            expr(f"min({name}) AS {name}") for name in STATUS_BY_EVENT_TYPE
        )
        self.table.upsert(
            _summarize_transfers(steps_df.groupBy("transfer_id").agg(*first_event_aggs))
        )


def _step_outcome(step: str) -> Column:
    """Return a struct of the step's sort key, followed by its timestamp and status.

    Application events sort by ID. A saga event sorts directly after the events that preceded it,
    so a later application event still takes precedence. A missing step sorts first.
    """
    event_id_col = f"{step}.event_id"
    prior_steps = (
        _OPEN_STEPS[: _OPEN_STEPS.index(step)] if step in _OPEN_STEPS else _OPEN_STEPS
    )
    id_cols = (f"{name}.event_id" for name in (*prior_steps, step))
    app_event_ids = (when(~is_saga_id(id_col), col(id_col)) for id_col in id_cols)
    sort_key = when(
        is_saga_id(event_id_col), array_max(array(*app_event_ids))
    ).otherwise(col(event_id_col))
    created_at = col(f"{step}.created_at")
    status = lit(STATUS_BY_EVENT_TYPE[step])
    return struct(
        sort_key.alias("place"),
        event_id_col,
        created_at.alias("at"),
        status.alias("status"),
    )


def _summarize_transfers(steps_df: DataFrame) -> DataFrame:
    is_credited = f"{CREDITED} IS NOT NULL"
    is_refunded = f"{REFUNDED} IS NOT NULL"
    is_inconsistent = f"""
        {DEBITED} IS NULL AND ({is_credited} OR {is_refunded})
        OR {is_credited} AND {is_refunded}
        OR {REQUESTED}.from_account_id = {REQUESTED}.to_account_id"""
    return steps_df.withColumn(
        "last", greatest(*map(_step_outcome, STATUS_BY_EVENT_TYPE))
    ).selectExpr(
        "transfer_id",
        f"{REQUESTED}.from_account_id",
        f"{REQUESTED}.to_account_id",
        f"{REQUESTED}.amount",
        "last.status",
        "last.at AS updated_at",
        f"({is_inconsistent}) IS NOT TRUE AS is_consistent",
        *STATUS_BY_EVENT_TYPE,
    )


@job
def transfer_status_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay outbox events to derive each transfer's status and flag inconsistent transfers."""
    transfers = Transfers(Warehouse(spark, target))
    transfers.post(read_table(spark, data_dir, "outbox_events"))
    return transfers.table.read().drop(*STATUS_BY_EVENT_TYPE)
