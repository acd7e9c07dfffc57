"""Committed offsets and lag for change log consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from bindery.functions.wal import LSN_TYPE, log_position
from bindery.jobs import job
from bindery.operators.ordered import OrderedRows, RunningMin, RunningSum
from bindery.plans.changelog.events import get_row_event_arrivals
from bindery.sources.inputs import read_table
from bindery.sources.scratch import stage
from bindery.sources.warehouse import Warehouse

OFFSET_KEY = ("consumer_name", "slot_name")


def get_committed_offsets(runs: DataFrame) -> DataFrame:
    """Return the highest LSN among successful or partial runs per pipeline and slot, if any.

    A failed run therefore never advances an offset, and a replay never rewinds it.
    """
    is_committed = expr("status IN ('SUCCESS', 'PARTIAL') AND last_lsn IS NOT NULL")
    offset = struct(log_position("last_lsn"), "run_id", "last_lsn", "finished_at")
    return (
        runs.where("slot_name IS NOT NULL")
        .groupBy(col("pipeline_name").alias("consumer_name"), "slot_name")
        .agg(F.max(when(is_committed, offset)).alias("furthest"))
        .select(
            *OFFSET_KEY, "furthest.last_lsn", "furthest.finished_at", "furthest.run_id"
        )
        .withColumnRenamed("finished_at", "updated_at")
    )


def with_backlog(offsets: DataFrame, changelog: DataFrame) -> DataFrame:
    """Add the count, earliest arrival and byte lag of the slot's row events after each offset.

    A join would pair every consumer with every event in its slot. Instead, offsets and events are
    unioned and sorted by descending LSN per slot, and each offset takes the running aggregates.
    """
    events = get_row_event_arrivals(changelog).groupBy(
        col("source_slot").alias("slot_name"), (-col("log_position")).alias("age")
    )
    events = events.agg(
        count("*").alias("events"), F.min("ingested_at").alias("arrival")
    )
    # Treat a null offset as preceding position 0, so every event is pending.
    negated_lsn = when(isnull("last_lsn"), 1).otherwise(-log_position("last_lsn"))
    combined = offsets.withColumn("age", negated_lsn).unionByName(
        events, allowMissingColumns=True
    )
    combined = stage(combined.withColumn("is_event", isnotnull("events")))

    order_by = ["age", "is_event", "consumer_name"]
    running_totals = OrderedRows.of(
        combined.rows, ["slot_name"], order_by, combined.count
    ).compute(
        pending_events=RunningSum("events"),
        oldest_pending_at=RunningMin("arrival"),
        newest_age=RunningMin(when(col("is_event"), col("age"))),
    )
    lag = zeroifnull(least("age", lit(0)) - col("newest_age")).cast(LSN_TYPE)
    return running_totals.rows.where("NOT is_event").select(
        *offsets.columns, "pending_events", "oldest_pending_at", lag.alias("lag_bytes")
    )


@job
def consumer_offset_lag(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert one offset per consumer and slot, and report its lag behind the change log."""
    offsets = Warehouse(spark, target).table("pipeline_offsets", OFFSET_KEY)
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "pipeline_runs")
    )
    # Retain a stored offset even if the run that set it has been purged from the run log.
    order_by = [isnotnull("last_lsn"), log_position("last_lsn"), "run_id", "updated_at"]
    offsets.advance(committed_offsets, order_by)
    return with_backlog(
        offsets.read().drop("run_id"), read_table(spark, data_dir, "wal_changes")
    )
