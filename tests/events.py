"""Test data builders for a minimal shop and its feeds. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bindery.plans.entities import ENTITIES
from bindery.sources.inputs import ShopTables
from tests.tables import at, make_input_df

SNAPSHOT_TIME = at("2025-12-31")
DEFAULT_ROWS = {
    "customers": {
        "customer_id": 1,
        "full_name": "Ada",
        "email": "ada@x.test",
        "segment": "RETAIL",
    },
    "authors": {"author_id": 1, "author_name": "Ola", "author_country": "PL"},
    "books": {
        "book_id": 1,
        "author_id": 1,
        "title": "Tides",
        "isbn": "9780000000001",
        "genre": "Poetry",
        "publisher": "North",
        "price": Decimal("10.00"),
        "published_at": date(2020, 1, 1),
    },
    "orders": {
        "order_id": 1,
        "customer_id": 1,
        "order_status": "PAID",
        "placed_at": at("2025-06-01"),
    },
    "order_items": {
        "order_item_id": 1,
        "order_id": 1,
        "book_id": 1,
        "quantity": 1,
        "price_each": Decimal("10.00"),
    },
}


def make_shop(spark: SparkSession, **tables: list[dict]) -> ShopTables:
    """Build shop tables from overrides of the default rows; omitted tables get one default row."""
    snapshot_metadata = {
        "source_lsn": "0/0",
        "loaded_at": SNAPSHOT_TIME,
        "is_deleted": False,
    }

    def build_rows(name: str) -> list[dict]:
        return [
            DEFAULT_ROWS[name] | snapshot_metadata | row
            for row in tables.get(name, [{}])
        ]

    return ShopTables(
        **{
            entity.name: make_input_df(spark, entity.table, build_rows(entity.name))
            for entity in ENTITIES
        }
    )


def make_log_row(
    position: int, data: str, day: str = "2026-01-01", slot: str = "main"
) -> dict:
    """Build a change log row received on ``day``."""
    wal_metadata = {"lsn": f"0/{position:X}", "xid": str(position), "slot_name": slot}
    return wal_metadata | {"data": data, "received_at": at(day)}


def make_change_row(
    position: int, table: str, operation="UPDATE", day="2026-01-01", **overrides
) -> dict:
    """Build a change log row for the table's default row with ``overrides`` applied."""

    def format_image(row: dict) -> str:
        tokens = (
            f"'{v}'" if isinstance(v, (str, date, datetime)) else v
            for v in row.values()
        )
        return " ".join(f"{name}[any]:{token}" for name, token in zip(row, tokens))

    old_image = format_image(DEFAULT_ROWS[table])
    new_image = format_image(DEFAULT_ROWS[table] | overrides)
    body = (
        f"old-key: {old_image} new-tuple: {new_image}"
        if operation == "UPDATE"
        else new_image
    )
    return make_log_row(position, f"table oltp.{table}: {operation}: {body}", day)


def make_change_log(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a change log DataFrame from the given rows."""
    return make_input_df(spark, "wal_changes", rows)


def message(
    offset: int, lsn: int, op: str, status="ACTIVE", minute=None, delay_s=0
) -> dict:
    """Build a CDC message for contact 1, sent ``minute`` (default ``lsn``) minutes into 2026."""
    sent_epoch_s = at("2026-01-01").timestamp() + 60 * (
        lsn if minute is None else minute
    )
    envelope = {
        "before" if op == "d" else "after": {
            "id": 1,
            "customer_name": "Ada",
            "status": status,
        },
        "source": {"lsn": lsn, "ts_ms": int(sent_epoch_s * 1000)},
        "op": op,
    }
    return {
        "topic_partition": 0,
        "topic_offset": offset,
        "message_value": json.dumps(envelope),
        "received_at": datetime.fromtimestamp(
            sent_epoch_s + delay_s, SNAPSHOT_TIME.tzinfo
        ),
    }


def _outbox_event(
    event_id: int, kind: str, aggregate_id: int, event_type: str, **payload
) -> dict:
    return {
        "event_id": event_id,
        "aggregate_type": kind,
        "aggregate_id": aggregate_id,
        "event_type": event_type,
        "payload": json.dumps(payload),
        "status": "NEW",
        "created_at": at("2026-01-01").replace(minute=event_id),
        "retry_count": 0,
    }


def make_deposit_event(event_id: int, account_id: int, amount: float) -> dict:
    """Build an outbox event for a deposit into an account."""
    event_type = "AccountBalanceChanged"
    return _outbox_event(
        event_id, "ACCOUNT", account_id, event_type, accountId=account_id, amount=amount
    )


def step(
    event_id: int, transfer_id: int, event_type: str, amount: float | None, payer=1
) -> dict:
    """Build an outbox event for one step of a transfer to account 2."""
    payload = {"fromAccountId": payer, "toAccountId": 2, "amount": amount}
    return _outbox_event(event_id, "TRANSFER", transfer_id, event_type, **payload)


class Stopped(Exception):
    """Raised to simulate a job being interrupted at a chosen point."""


def stop(*_arguments, **_options):
    """Raise ``Stopped``; patch this over the step at which the job should be interrupted."""
    raise Stopped
