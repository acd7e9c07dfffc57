"""Check the physical plan properties that determine whether a job scales."""

import pytest
from pyspark.sql import DataFrameWriter

from bindery.jobs import get_all_jobs, writes_tables

JOBS = get_all_jobs()
REPORT_JOBS = [name for name, job in JOBS.items() if not writes_tables(job)]
# Together, these jobs cover every type of write operation.
LOAD_JOBS = (
    "medallion_end_to_end",
    "raw_extracts_to_star",
    "saga_debit_pending",
    "scd2_customer_merge",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InArrow",
    "InPandas",
)


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(name: str) -> str:
        JOBS[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def write_plans_of(spark, sample_dir, configure, monkeypatch):
    """Return a function that captures the plans of a job's writes with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    def capture_write_plans(name: str) -> list[str]:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        JOBS[name](spark, sample_dir)
        return plans

    return capture_write_plans


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_avoids_cross_joins_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_writes_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    write_plans_of, name
):
    plans = "".join(write_plans_of(name))
    assert plans and not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "Broadcast")
        if operator in plans
    ]


def test_initial_bronze_load_shuffles_once(write_plans_of):
    [plan] = write_plans_of("wal_bronze_ingest")
    assert plan.count("Exchange") == 1


def test_star_report_pushes_down_filters_prunes_columns_and_forces_no_broadcast(
    plan_of,
):
    plan = plan_of("revenue_by_genre")
    assert (
        "In(order_status, [PAID,SHIPPED])" in plan
        and "GreaterThanOrEqual(placed_at" in plan
    )
    assert not any(
        term in plan for term in ("title", "email", "source_lsn", "Broadcast")
    )


def test_order_items_are_partially_aggregated_before_shuffle(plan_of):
    lines = plan_of("revenue_by_month").splitlines()
    shuffle_inputs = [
        child
        for line, child in zip(lines, lines[1:])
        if "partitioning(order_id" in line
    ]
    assert any(
        "partial_sum(" in operator and "price_each" in operator
        for operator in shuffle_inputs
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_three_orders_per_customer")
    assert "Exchange" not in plan_of("newest_orders")


def test_global_running_total_window_is_partitioned_by_slice(plan_of):
    lines = plan_of("running_total_rows_vs_range").splitlines()
    windows = [line for line in lines if "Window [sum(amount" in line]
    assert windows and all(
        "windowspecdefinition(_slice" in window for window in windows
    )


def test_wal_table_filter_is_pushed_down_to_scan(plan_of):
    assert "StringStartsWith(data,table oltp.orders: )" in plan_of("wal_update_audit")
