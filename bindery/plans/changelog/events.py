"""Extract deduplicated events for the shop's tables from the change log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from bindery.functions import wal
from bindery.functions.columns import any_of
from bindery.plans.entities import ENTITIES, Entity

SOURCE_SCHEMA = "oltp"
EVENT_KEY = ("source_slot", "source_lsn", "source_xid", "change_hash")
# Lines can share a log position, so the remaining columns act as tiebreakers.
LOG_ORDER = ("log_position", "raw_change", "source_xid", "source_slot", "source_lsn")

# Log columns that identify an event, mapped to their downstream names.
_COLUMN_RENAMES = {
    "slot_name": "source_slot",
    "lsn": "source_lsn",
    "xid": "source_xid",
    "data": "raw_change",
}


def is_table_event(entities: Iterable[Entity]) -> Column:
    """Match log rows for any of ``entities``. Uses plain prefixes to allow predicate pushdown."""
    data = col("data")
    return any_of(
        data.startswith(f"table {SOURCE_SCHEMA}.{entity.name}: ") for entity in entities
    )


def is_row_event() -> Column:
    """Match log rows that are an INSERT, UPDATE or DELETE on one of the shop's tables."""
    prefixes = (
        f"table {SOURCE_SCHEMA}.{entity.name}: {operation}:"
        for entity in ENTITIES
        for operation in ("INSERT", "UPDATE", "DELETE")
    )
    return any_of(map(col("data").startswith, prefixes))


def filter_by_tables(events: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Keep the events, or rows derived from them, whose ``source_table`` is in ``entities``."""
    return events.where(col("source_table").isin([entity.name for entity in entities]))


def with_event_metadata(lines: DataFrame) -> DataFrame:
    """Add event metadata columns derived from ``source_lsn`` and ``raw_change``."""
    return lines.withColumns(
        {
            "source_schema": lit(SOURCE_SCHEMA),
            "source_table": wal.parse_table_name("raw_change", SOURCE_SCHEMA),
            "operation": wal.operation("raw_change"),
            "change_hash": md5("raw_change"),
            "log_position": wal.log_position("source_lsn"),
        }
    )


def _select_table_lines(log: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    return log.where(is_table_event(entities)).withColumnsRenamed(_COLUMN_RENAMES)


def _first_arrival() -> Column:
    return F.min("received_at").alias("ingested_at")


def get_table_events(
    log: DataFrame, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Return deduplicated table events, with the earliest arrival time as ``ingested_at``.

    ``operation`` is null for lines such as TRUNCATE, which are not row changes.
    """
    lines = _select_table_lines(log, entities)
    return with_event_metadata(
        lines.groupBy(*_COLUMN_RENAMES.values()).agg(_first_arrival())
    )


def get_row_events(log: DataFrame, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Return the INSERT, UPDATE and DELETE events, including those with a malformed payload."""
    return get_table_events(log, entities).where("operation IS NOT NULL")


def get_row_event_arrivals(log: DataFrame) -> DataFrame:
    """Return each row event's table, position and ``ingested_at`` without shuffling its payload."""
    raw_events = with_event_metadata(_select_table_lines(log, ENTITIES)).where(
        "operation IS NOT NULL"
    )
    return raw_events.groupBy(*EVENT_KEY, "source_table", "log_position").agg(
        _first_arrival()
    )
