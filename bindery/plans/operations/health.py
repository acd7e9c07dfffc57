"""Pipeline health and availability metrics computed from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from bindery.functions.columns import is_distinct_from
from bindery.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    calendar_months_between,
    utc_month,
)
from bindery.jobs import job
from bindery.operators.ordered import Lag, Lead, OrderedRows
from bindery.plans.metadata import LoadCounts, last_activity, pipeline_runs
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse

FRESHNESS_MINUTES = 60
AVAILABILITY_TARGET_PCT = 99

_MICROS_PER_SECOND = 1e6
_STATUS_COUNT_COLUMNS = {
    "SUCCESS": "successful_runs",
    "PARTIAL": "partial_runs",
    "FAILED": "failed_runs",
    "RUNNING": "running_runs",
}


def is_finished() -> Column:
    """Return true for runs with a terminal status and an end time at or after the start time."""
    return expr(
        "status IN ('SUCCESS', 'PARTIAL', 'FAILED') AND finished_at >= started_at"
    )


def report_time(runs: DataFrame) -> Column:
    """Return the latest activity timestamp. Unlike wall-clock time, it keeps reports repeatable."""
    return runs.agg(F.max(last_activity())).scalar()


def _sum_row_counts(count: str) -> Column:
    """Sum a row count column across runs, casting to decimal to avoid overflow."""
    return F.sum(zeroifnull(count).cast("decimal(28,0)")).alias(count)


def compute_pipeline_health(runs: DataFrame) -> DataFrame:
    """Aggregate status counts, row counts, durations and freshness per pipeline and per layer.

    Layer subtotal rows have a null ``pipeline_name``. Durations cover finished runs only.
    """
    duration_micros = when(
        is_finished(), unix_micros("finished_at") - unix_micros("started_at")
    )
    success_at = when(is_finished() & (col("status") == "SUCCESS"), col("finished_at"))
    grouping_sets = [["layer", "pipeline_name"], ["layer"]]
    health = runs.groupingSets(grouping_sets, "layer", "pipeline_name").agg(
        F.count("*").alias("runs"),
        *(
            count_if(col("status") == status).alias(name)
            for status, name in _STATUS_COUNT_COLUMNS.items()
        ),
        max_by("status", struct("started_at", "run_id")).alias("last_status"),
        *map(_sum_row_counts, LoadCounts._fields),
        (avg(duration_micros) / _MICROS_PER_SECOND).alias("avg_seconds"),
        (F.max(duration_micros) / _MICROS_PER_SECOND).alias("max_seconds"),
        F.max(success_at).alias("last_success_at"),
    )
    age_micros = unix_micros(report_time(runs)) - unix_micros("last_success_at")
    is_fresh = coalesce(age_micros <= FRESHNESS_MINUTES * MICROS_PER_MINUTE, lit(False))
    return health.withColumn("is_fresh", is_fresh)


def build_availability_periods(runs: DataFrame) -> DataFrame:
    """Build each pipeline's up and down periods, from its first finished run to the report time.

    A pipeline is ``down`` from the end of a failed run until a successful or partial run ends.
    """
    finished_runs = runs.where(is_finished()).selectExpr(
        "pipeline_name", "finished_at AS start", "run_id", "status = 'FAILED' AS down"
    )
    periods = (
        OrderedRows.of(finished_runs, ["pipeline_name"], ["start", "run_id"])
        .compute(was_down=Lag("down"))
        .where(is_distinct_from("down", "was_down"))
        .compute(end=Lead("start"))
        .rows
    )
    end = coalesce("end", report_time(runs)).alias("end")
    return periods.select("pipeline_name", "down", "start", end)


def compute_monthly_availability(runs: DataFrame) -> DataFrame:
    """Compute observed time, outages and availability per pipeline and UTC month."""
    periods = build_availability_periods(runs).withColumn(
        "first_month", utc_month("start")
    )
    month_offsets = sequence(
        lit(0), calendar_months_between("first_month", utc_month("end"))
    )
    months = periods.withColumn("later", explode(month_offsets))
    months = months.withColumn("month_start", add_months("first_month", "later"))

    month_start, month_end = (
        unix_date(add_months("month_start", n)) * MICROS_PER_DAY for n in (0, 1)
    )
    overlap_micros = least(unix_micros("end"), month_end) - greatest(
        unix_micros("start"), month_start
    )
    totals = (
        months.withColumn("micros", overlap_micros)
        .where("micros > 0")
        .groupBy("pipeline_name", "month_start")
        .agg(
            expr("sum(micros) AS observed"),
            expr("sum(if(down, micros, 0)) AS lost"),
            expr("count_if(down) AS outages"),
        )
    )
    observed = col("observed")
    downtime = col("lost")
    return totals.select(
        "pipeline_name",
        "month_start",
        (observed / _MICROS_PER_SECOND).alias("observed_seconds"),
        (downtime / _MICROS_PER_SECOND).alias("down_seconds"),
        "outages",
        (100 * (observed - downtime) / observed).alias("availability_pct"),
        (100 * (observed - downtime) >= AVAILABILITY_TARGET_PCT * observed).alias(
            "meets_sla"
        ),
    )


def _read_runs(spark: SparkSession, data_dir: str, stored_in: str | None) -> DataFrame:
    if stored_in:
        return pipeline_runs(Warehouse(spark, stored_in)).read()
    return read_table(spark, data_dir, "pipeline_runs")


@job
def pipeline_health_report(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report runs, failures, row counts, durations and freshness per layer and pipeline.

    If ``stored_in`` is set, read the run log written by the jobs in that warehouse directory.
    """
    return compute_pipeline_health(_read_runs(spark, data_dir, stored_in))


@job
def monthly_availability_report(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Report each pipeline's monthly outages and availability against the 99% SLA."""
    return compute_monthly_availability(_read_runs(spark, data_dir, stored_in))
