"""Account balances derived from deposit, debit, credit and refund events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bindery.functions.numbers import TOTAL_TYPE, sum_amounts
from bindery.jobs import job
from bindery.operators.merge import (
    BEFORE_COL,
    among,
    descending_sort_key,
    filter_new_keys,
)
from bindery.operators.quality import Rule, filter_valid_rows
from bindery.plans.metadata import log_errors, build_rule_errors
from bindery.plans.transfers.events import (
    ACCOUNT,
    BALANCE_CHANGED,
    CREDITED,
    DEBITED,
    REFUNDED,
    TRANSFER,
    is_event,
    with_payload,
)
from bindery.sources.inputs import read_table
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse

# Maps each entry type to its source event type and the payload field holding the account ID.
_ENTRY_TYPES = {
    "deposited": (BALANCE_CHANGED, "account_id"),
    "debited": (DEBITED, "from_account_id"),
    "credited": (CREDITED, "to_account_id"),
    "refunded": (REFUNDED, "from_account_id"),
}
_ENTRY_RULES = (Rule.required("account_id"), Rule.required("amount"))


def _build_ledger_entries(events_df: DataFrame) -> DataFrame:
    """Build entries from balance-changing events. Retries of a step share an ``entry_id``."""
    affects_balance = is_event(TRANSFER, DEBITED, CREDITED, REFUNDED) | is_event(
        ACCOUNT, BALANCE_CHANGED
    )
    account_cases = " ".join(
        f"WHEN '{event}' THEN {field}" for event, field in _ENTRY_TYPES.values()
    )
    return with_payload(events_df.where(affects_balance)).selectExpr(
        "event_type",
        f"if(aggregate_type = '{TRANSFER}', aggregate_id, event_id) AS entry_id",
        "event_id",
        f"CASE event_type {account_cases} END AS account_id",
        "amount",
        "created_at",
    )


def _to_balance_deltas(entries_df: DataFrame) -> DataFrame:
    """Convert each valid entry to a delta row that can be aggregated into account balances."""
    amount_exprs = (
        f"if(event_type = '{event}', amount, 0) AS {entry_type}"
        for entry_type, (event, _) in _ENTRY_TYPES.items()
    )
    return filter_valid_rows(entries_df, _ENTRY_RULES).selectExpr(
        "account_id", *amount_exprs, "1L AS movements", "created_at AS last_movement_at"
    )


class Ledger:
    """Maintains the ``ledger_entries`` and ``account_balances`` tables.

    Balances are updated incrementally from new entries. An account is recomputed from all its
    entries only when a late-arriving event supersedes a retry already posted to that account.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.entries = warehouse.table("ledger_entries", ["event_type", "entry_id"])
        self.balances = warehouse.table("account_balances", ["account_id"])

    def post(self, events_df: DataFrame) -> None:
        """Post events, deduplicating retries, and log entries missing an account or amount."""
        entries_df = self.entries.newer(
            _build_ledger_entries(events_df), [descending_sort_key("event_id")]
        )
        entries_df = entries_df.withColumn(
            "_displaced_account", col(f"{BEFORE_COL}.account_id")
        )
        with self.warehouse.transaction():
            posted_df = self.entries.upsert(entries_df.drop(BEFORE_COL)).rows
            errors_df = build_rule_errors(
                posted_df, "outbox_events", "event_id", _ENTRY_RULES
            )
            self.warehouse.together(
                partial(self._update_balances, posted_df),
                partial(log_errors, self.warehouse, errors_df),
            )

    def _update_balances(self, posted_df: DataFrame) -> None:
        amounts_df = _to_balance_deltas(posted_df)
        if not self.balances.exists():
            self.balances.append(_aggregate_balances(amounts_df))
            return
        affected_ids_df = amounts_df.select("account_id").distinct()
        amounts_df = amounts_df.unionByName(
            self.balances.matching(affected_ids_df).drop("balance")
        )
        stale_ids_df = posted_df.selectExpr("_displaced_account AS account_id").dropna()
        if stale_ids_df.isEmpty():
            self.balances.upsert(_aggregate_balances(amounts_df))
            return
        stale_ids_df = materialize(stale_ids_df.distinct())
        recomputed_df = _to_balance_deltas(among(self.entries.read(), stale_ids_df))
        corrected_df = filter_new_keys(
            amounts_df, stale_ids_df, ["account_id"]
        ).unionByName(recomputed_df)
        self.balances.sync(
            _aggregate_balances(corrected_df), scope=stale_ids_df.union(affected_ids_df)
        )


def _aggregate_balances(amounts_df: DataFrame) -> DataFrame:
    totals_df = amounts_df.groupBy("account_id").agg(
        *(sum_amounts(entry_type).alias(entry_type) for entry_type in _ENTRY_TYPES),
        expr("sum(movements) AS movements"),
        expr("max(last_movement_at) AS last_movement_at"),
    )
    balance = expr("deposited - debited + credited + refunded")
    return totals_df.withColumn("balance", balance.cast(TOTAL_TYPE))


@job
def account_ledger_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild every account's balance from the deposits, debits, credits and refunds."""
    ledger = Ledger(Warehouse(spark, target))
    ledger.post(read_table(spark, data_dir, "outbox_events"))
    return ledger.balances.read().select("account_id", *_ENTRY_TYPES, "balance")
