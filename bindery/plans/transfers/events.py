"""Parse outbox event payloads and build new transfer events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from bindery.functions.parsing import parse_json_amount, parse_json_object

TRANSFER = "TRANSFER"
ACCOUNT = "ACCOUNT"

REQUESTED = "TransferRequested"
DEBITED = "MoneyDebited"
CREDITED = "MoneyCredited"
CREDIT_FAILED = "MoneyCreditFailed"
REFUNDED = "MoneyRefunded"
COMPLETED = "TransferCompleted"
FAILED = "TransferFailed"
BALANCE_CHANGED = "AccountBalanceChanged"

# Maps the event type of each transfer step to the resulting transfer status.
STATUS_BY_EVENT_TYPE = {
    REQUESTED: "PENDING",
    DEBITED: "DEBITED",
    CREDIT_FAILED: "DEBITED",
    CREDITED: "COMPLETED",
    COMPLETED: "COMPLETED",
    FAILED: "FAILED",
    REFUNDED: "COMPENSATED",
}

# ID range reserved for saga-emitted events, well above the application's ID sequence.
SAGA_EVENT_IDS = range(7 * 10**18, 8 * 10**18)

_PAYLOAD_SCHEMA = (
    "fromAccountId bigint, toAccountId bigint, accountId bigint, amount variant"
)


def is_event(aggregate_type: str, *event_types: str) -> Column:
    """Return a predicate matching the aggregate type and any of the given event types."""
    return (col("aggregate_type") == aggregate_type) & col("event_type").isin(
        *event_types
    )


def is_saga_id(event_id_col: str) -> Column:
    """Return a predicate matching IDs in the range reserved for saga-emitted events."""
    return col(event_id_col).between(SAGA_EVENT_IDS[0], SAGA_EVENT_IDS[-1])


def with_payload(events_df: DataFrame) -> DataFrame:
    """Add account ID and amount columns from the payload; missing or inexact values are null."""
    payload_cols = {
        "from_account_id": col("fields.fromAccountId"),
        "to_account_id": col("fields.toAccountId"),
        "account_id": col("fields.accountId"),
        "amount": parse_json_amount("fields.amount"),
    }
    parsed_df = events_df.withColumn(
        "fields", parse_json_object("payload", _PAYLOAD_SCHEMA)
    )
    return parsed_df.withColumns(payload_cols).drop("fields")


def build_transfer_events(transfers_df: DataFrame) -> DataFrame:
    """Build an outbox event for each transfer's next step, with status NEW and no event ID yet.

    Requires the columns ``transfer_id``, ``event_type``, ``from_account_id``, ``to_account_id``
    and ``amount``.
    """
    payload = struct(
        expr("transfer_id AS transferId"),
        expr("from_account_id AS fromAccountId"),
        expr("to_account_id AS toAccountId"),
        "amount",
        when(col("event_type") == REFUNDED, "Credit failed").alias("reason"),
    )
    return transfers_df.select(
        lit(TRANSFER).alias("aggregate_type"),
        expr("transfer_id AS aggregate_id"),
        "event_type",
        to_json(payload, {"ignoreNullFields": "true"}).alias("payload"),
        expr("'NEW' AS status"),
        expr("current_timestamp() AS created_at"),
        expr("timestamp(NULL) AS published_at"),
        expr("0 AS retry_count"),
        expr("string(NULL) AS last_error"),
    )
