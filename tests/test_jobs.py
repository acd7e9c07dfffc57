"""Check every job against its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from bindery.jobs import get_all_jobs, writes_tables
from bindery.operators.budget import MAX_QUEUE_ROWS_SETTING
from bindery.operators.slicing import MIN_SLICE_ROWS_SETTING
from bindery.sources.partitioning import KEYS_PER_RANGE_SETTING
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, get_expected_sql

JOBS = get_all_jobs()
LOAD_JOBS = [name for name, job in JOBS.items() if writes_tables(job)]
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
# Force the edge-case tables through the code paths used for very large inputs.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_SLICE_ROWS_SETTING: 10,
    MAX_QUEUE_ROWS_SETTING: 5,
    KEYS_PER_RANGE_SETTING: 256,
}
# These jobs are covered by property checks in tests/plans.
WITHOUT_SQL = {
    "approx_monthly_buyers",
    "approx_price_quartiles",
    "csv_inferred_load",
    "order_loss_model",
    "partition_row_profile",
}
SURROGATE_KEYS = {
    "dim_book_load": "book_key",
    "dim_customer_initial_load": "customer_key",
    "scd2_customer_merge": "customer_key",
    "scd6_customer_history": "customer_key",
    "wal_bronze_ingest": "raw_event_id",
}
# These jobs report only the current run's changes, so a no-op rerun returns a different result.
RUN_SUMMARY_JOBS = {
    "bronze_retention_purge",
    "outbox_relay",
    "saga_debit_pending",
    "saga_settle_debited",
}


@dataclass
class Run:
    result: pa.Table
    warehouse: Warehouse | None = None


def run_once(spark: SparkSession, name: str, data_dir: str) -> list[Run]:
    return [Run(JOBS[name](spark, data_dir).toArrow())]


def run_twice(spark: SparkSession, name: str, data_dir: str, target: str) -> list[Run]:
    results = (JOBS[name](spark, data_dir, target).toArrow() for _ in range(2))
    return [Run(result, Warehouse(spark, target)) for result in results]


@pytest.fixture(scope="module")
def runs(
    request, spark, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future[list[Run]]]]:
    """Run the jobs for the selected tests concurrently, since each uses only a few cores."""
    tests = (item for item in request.session.items if "runs" in item.fixturenames)
    cases = dict.fromkeys(
        (i.callspec.params["name"], i.callspec.params["data"]) for i in tests
    )
    sessions = {data: spark.newSession() for data in DATA_DIR_FIXTURES}
    for setting, value in LARGE_DATA_SETTINGS.items():
        sessions["odd_dir"].conf.set(setting, value)

    def submit_job(name: str, data: str) -> Future[list[Run]]:
        args = (sessions[data], name, request.getfixturevalue(data))
        if data == "odd_dir" and name in LOAD_JOBS:
            return pool.submit(run_twice, *args, str(tmp_path_factory.mktemp(name)))
        return pool.submit(run_once, *args)

    pool = ThreadPoolExecutor(6)
    yield {case: submit_job(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in JOBS if name not in WITHOUT_SQL])
def test_job_matches_reference_sql(name, data, runs, request):
    first_run = runs[name, data].result()[0]
    assert_matches_sql(
        first_run.result, request.getfixturevalue(data), get_expected_sql(JOBS[name])
    )
    assert (
        first_run.result.num_rows or data == "empty_dir"
    ), "these tables do not exercise the job"


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("name", "key"), SURROGATE_KEYS.items())
def test_surrogate_keys_are_unique_and_non_null(name, key, data, runs):
    keys = runs[name, data].result()[0].result[key].to_pylist()
    assert None not in keys and len(set(keys)) == len(keys)


@pytest.mark.parametrize("data", ["odd_dir"])
@pytest.mark.parametrize("name", ["silver_rule_audit", "wal_quality_errors"])
def test_every_error_has_a_message(name, data, runs):
    assert all(runs[name, data].result()[0].result["error_message"].to_pylist())


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_job_without_sql_returns_no_rows_for_empty_input(name, data, runs):
    assert runs[name, data].result()[0].result.num_rows == 0


@pytest.mark.parametrize("data", ["odd_dir"])
@pytest.mark.parametrize("name", LOAD_JOBS)
def test_load_is_idempotent(name, data, runs):
    first_run, second_run = runs[name, data].result()
    if name not in RUN_SUMMARY_JOBS:
        assert_same_rows(second_run.result, first_run.result)

    assert first_run.warehouse.files.keys() == second_run.warehouse.files.keys()
    for table, files in first_run.warehouse.files.items():
        if table != "pipeline_runs" and files != second_run.warehouse.files[table]:
            snapshots = (
                run.warehouse.table(table).read() for run in (second_run, first_run)
            )
            assert_same_rows(*(df.drop("processed_at") for df in snapshots))
