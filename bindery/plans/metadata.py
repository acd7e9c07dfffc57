"""Audit metadata shared by all pipelines: the run log and the data quality error log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, greatest, lit

from bindery.operators.quality import Rule, find_violations
from bindery.sources.inputs import schema_of
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse

RUN_LOG_RETENTION = timedelta(days=180)
_LAST_RUN_MARK = "pipeline_runs.last_run_id"
_ERROR_KEY = ("source_table", "row_id", "column_name", "error_type")
ERROR_COLUMNS = (*_ERROR_KEY, "error_message", "raw_payload")


class LoadCounts(NamedTuple):
    """Counts of rows that a load read, wrote, rejected, and skipped as duplicates."""

    rows_read: int = 0
    rows_written: int = 0
    rows_failed: int = 0
    duplicate_rows: int = 0


def run_status() -> Column:
    """Return SUCCESS if no rows failed, else FAILED if none were written, else PARTIAL."""
    return expr("""CASE WHEN rows_failed = 0 THEN 'SUCCESS'
                WHEN rows_written = 0 THEN 'FAILED'
                ELSE 'PARTIAL' END""")


def last_activity() -> Column:
    """Return the later of a run's start and finish timestamps."""
    return greatest("started_at", "finished_at")


def pipeline_runs(warehouse: Warehouse) -> Table:
    """Return the warehouse's run log, with one row per pipeline run in the retention period."""
    return warehouse.table("pipeline_runs")


def record_run(
    warehouse: Warehouse,
    layer: str,
    pipeline_name: str,
    load_fn: Callable[[], LoadCounts],
) -> LoadCounts:
    """Log a run as RUNNING, call ``load_fn``, and commit its writes and final status atomically.

    If the writes are rolled back because ``load_fn`` or an enclosing transaction raises, the run
    is logged as FAILED after the rollback. A run that is killed stays RUNNING.
    """
    run_id = warehouse.marks.get(_LAST_RUN_MARK, 0) + 1
    run = {
        "run_id": run_id,
        "pipeline_name": pipeline_name,
        "layer": layer,
        "started_at": _now(),
    }
    run |= LoadCounts()._asdict()

    def log_failure(error: Exception) -> None:
        outcome = {
            "finished_at": _now(),
            "error_message": f"{type(error).__name__}: {error}",
        }
        _log_run(warehouse, run | outcome, lit("FAILED"))

    _log_run(warehouse, run, lit("RUNNING"))
    with warehouse.transaction():
        warehouse.after_rollback(log_failure)
        counts = load_fn()
        _log_run(
            warehouse, run | counts._asdict() | {"finished_at": _now()}, run_status()
        )
    return counts


def _now() -> datetime:
    return datetime.now(UTC)


def _log_run(warehouse: Warehouse, run: dict[str, Any], status: Column) -> None:
    """Upsert the run into the run log and drop entries older than the retention period.

    The log is rewritten in full, since a single writer's retained runs fit in one small file.
    """
    run_log = pipeline_runs(warehouse)
    columns = (
        lit(run.get(c.name)).cast(c.dataType).alias(c.name)
        for c in schema_of(run_log.name)
    )
    log_df = (
        warehouse.spark.range(0, 1, numPartitions=1)
        .select(*columns)
        .withColumn("status", status)
    )
    if run_log.exists():
        within_retention = last_activity() >= run["started_at"] - RUN_LOG_RETENTION
        log_df = log_df.unionByName(
            run_log.read().where(within_retention & (col("run_id") != run["run_id"]))
        )
    with warehouse.transaction():
        run_log.overwrite(log_df.coalesce(1))
        warehouse.marks[_LAST_RUN_MARK] = max(
            run["run_id"], warehouse.marks.get(_LAST_RUN_MARK, 0)
        )


def quality_errors(warehouse: Warehouse) -> Table:
    """Return the error log of stored or extracted rows that violated a data quality rule."""
    return warehouse.table("quality_errors", _ERROR_KEY)


def build_rule_errors(
    df: DataFrame, source_table: str, row_id: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return violations of ``rules`` in the error log schema."""
    source_cols = {"source_table": lit(source_table), "row_id": col(row_id)}
    return find_violations(df, rules).withColumns(source_cols).select(*ERROR_COLUMNS)


def log_errors(warehouse: Warehouse, errors: DataFrame) -> int:
    """Insert errors that are not already logged, and return the number inserted."""
    log_entries = errors.select(*ERROR_COLUMNS, current_timestamp().alias("logged_at"))
    return quality_errors(warehouse).insert_missing(log_entries).count
