"""Check that each incremental job, run on partial and then complete input, matches a full load."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from bindery.jobs import get_all_jobs
from bindery.sources.partitioning import KEYS_PER_RANGE_SETTING
from tests.comparison import assert_same_rows, get_expected_sql, run_sql
from tests.odd_tables import EdgeCaseTableGenerator
from tests.tables import write_file, write_tables

JOBS = get_all_jobs()
FEEDS = (
    "wal_changes",
    "customer_topic",
    "customers_raw",
    "order_exports",
    "book_reviews",
    "outbox_events",
    "pipeline_runs",
)
INCREMENTAL_JOBS = [
    *(name for name in JOBS if name.startswith("stream_")),
    "account_ledger_replay",
    "bronze_orders_typed",
    "consumer_offset_lag",
    "customers_bronze_to_silver",
    "fact_reviews_ratings",
    "medallion_end_to_end",
    "raw_extracts_to_star",
    "run_log_retention_purge",
    "scd6_customer_history",
    "silver_books_merge",
    "silver_customers_merge",
    "silver_order_items_merge",
    "silver_orders_merge",
    "transfer_status_replay",
    "wal_bronze_ingest",
    "wal_consumer_resume",
    "wal_quality_errors",
    "wal_run_log",
]


@pytest.fixture(scope="module")
def grown(request, spark, tmp_path_factory):
    """Yield futures for the selected jobs' results after a second file is added to each feed."""
    tables = EdgeCaseTableGenerator(seed=0).all()
    session = spark.newSession()
    session.conf.set(KEYS_PER_RANGE_SETTING, 256)

    def run_incrementally(name: str, folder):
        target = str(folder / "warehouse")
        data_dir = write_tables(
            folder, **tables | {feed: tables[feed][::2] for feed in FEEDS}
        )
        JOBS[name](session, data_dir, target)
        for feed in FEEDS:
            write_file(
                folder / f"{feed}.parquet" / "later.parquet", feed, tables[feed][1::2]
            )
        return JOBS[name](session, data_dir, target).toArrow()

    job_names = [
        i.callspec.params["name"]
        for i in request.session.items
        if "grown" in i.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_incrementally, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_load_matches_full_load(name, grown, odd_dir):
    expected = run_sql(odd_dir, get_expected_sql(JOBS[name]))
    # Bronze keeps the ingested_at it first stored, even if a later file has an earlier delivery.
    columns = [column for column in expected.column_names if column != "ingested_at"]
    assert_same_rows(grown[name].result().select(columns), expected.select(columns))
