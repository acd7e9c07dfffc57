"""Retention policy enforcement for the platform run log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from bindery.jobs import job
from bindery.operators.merge import filter_new_keys
from bindery.plans.metadata import RUN_LOG_RETENTION, last_activity
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse

_CUTOFF_WATERMARK = "platform_runs.cutoff_micros"


class RunLog:
    """The ``platform_runs`` table, which holds unexpired pipeline runs from all sites."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("platform_runs", ["run_id"])

    def take_in(self, runs: DataFrame) -> None:
        """Upsert runs, skipping those older than the last purge's cutoff watermark."""
        if (cutoff := self.warehouse.marks.get(_CUTOFF_WATERMARK)) is not None:
            runs = runs.where(unix_micros(last_activity()) >= cutoff)
        self.table.sync(runs, scope=runs.select("run_id"))

    def purge(self, retention: timedelta = RUN_LOG_RETENTION) -> int:
        """Delete runs inactive for over ``retention`` as of the latest activity; return the count."""
        activity_micros = unix_micros(last_activity())
        latest_micros = self.table.read().agg(F.max(activity_micros)).first()[0]
        if latest_micros is None:
            return 0
        with self.warehouse.transaction():
            cutoff = latest_micros - retention // timedelta(microseconds=1)
            self.warehouse.marks[_CUTOFF_WATERMARK] = cutoff
            return self.table.delete_where(activity_micros < cutoff)


@job
def run_log_retention_purge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Purge stored runs past the 180-day retention period and report deleted and retained counts.

    ``runs_deleted`` is cumulative per pipeline: it includes runs removed by earlier purges.
    """
    runs = read_table(spark, data_dir, "pipeline_runs")
    run_log = RunLog(Warehouse(spark, target))
    with run_log.warehouse.transaction():
        run_log.take_in(runs)
        run_log.purge()
    retained = run_log.table.read().withColumn("kept_at", last_activity())
    all_runs = retained.unionByName(
        filter_new_keys(runs, retained, ["run_id"]), allowMissingColumns=True
    )
    return all_runs.groupBy("layer", "pipeline_name").agg(
        expr("count_if(kept_at IS NULL) AS runs_deleted"),
        expr("count(kept_at) AS runs_kept"),
        expr("min(kept_at) AS oldest_kept"),
    )
