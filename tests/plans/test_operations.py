from datetime import date, timedelta

import pytest

from bindery.plans import metadata
from bindery.plans.metadata import LoadCounts, pipeline_runs, record_run
from bindery.plans.operations.health import (
    compute_monthly_availability,
    pipeline_health_report,
)
from bindery.plans.operations.offsets import consumer_offset_lag
from bindery.plans.operations.retention import RunLog
from tests.comparison import assert_same_rows
from tests.events import Stopped, make_change_row, stop
from tests.tables import at, make_input_df, write_tables


def run(run_id, status, finished_at, **overrides):
    timestamps = {"started_at": at(finished_at), "finished_at": at(finished_at)}
    return (
        {"run_id": run_id, "pipeline_name": "orders", "status": status}
        | timestamps
        | overrides
    )


def test_interrupted_run_keeps_running_status(spark, warehouse):
    def interrupt():
        raise KeyboardInterrupt

    record_run(warehouse, "gold", "star", lambda: LoadCounts(5, 4, 1))
    with pytest.raises(KeyboardInterrupt):
        record_run(warehouse, "gold", "star", interrupt)
    health = pipeline_health_report(spark, "", stored_in=warehouse.root)
    columns = ("runs", "partial_runs", "running_runs", "last_status", "rows_read")
    assert_same_rows(health.select(*columns), [(2, 1, 1, "RUNNING", 5)] * 2)


def test_runs_rolled_back_by_outer_transaction_are_logged_as_failed(warehouse):
    with pytest.raises(Stopped), warehouse.transaction():
        record_run(warehouse, "bronze", "log", LoadCounts)
        record_run(warehouse, "silver", "log", stop)
    runs = pipeline_runs(warehouse).read().select("run_id", "layer", "status")
    assert_same_rows(runs, [(1, "bronze", "FAILED"), (2, "silver", "FAILED")])


def test_new_run_purges_expired_runs_from_run_log(warehouse, monkeypatch):
    for day in ("2026-01-01", "2026-03-01", "2026-07-01"):
        monkeypatch.setattr(metadata, "_now", lambda day=day: at(day))
        record_run(warehouse, "gold", "star", LoadCounts)
    assert_same_rows(pipeline_runs(warehouse).read().select("run_id"), [(2,), (3,)])


def test_outage_is_counted_in_each_month_it_spans(spark):
    runs = [
        run(1, "SUCCESS", "2026-01-30"),
        run(2, "FAILED", "2026-01-31"),
        run(3, "FAILED", "2026-02-10"),
        run(4, "PARTIAL", "2026-03-01"),
        run(5, "RUNNING", "2026-03-02"),
    ]
    seconds_per_day = timedelta(1).total_seconds()
    expected = [
        (
            "orders",
            date(2026, 1, 1),
            2 * seconds_per_day,
            seconds_per_day,
            1,
            50.0,
            False,
        ),
        (
            "orders",
            date(2026, 2, 1),
            28 * seconds_per_day,
            28 * seconds_per_day,
            1,
            0.0,
            False,
        ),
        ("orders", date(2026, 3, 1), seconds_per_day, 0.0, 0, 100.0, True),
    ]
    assert_same_rows(
        compute_monthly_availability(make_input_df(spark, "pipeline_runs", runs)),
        expected,
    )


def test_offset_persists_across_runs(spark, tmp_path):
    changes = [make_change_row(9, "orders"), make_change_row(20, "orders")]
    target = str(tmp_path / "warehouse")
    for run_id, lsn in enumerate(["0/10", "0/5"]):
        runs = [run(run_id, "SUCCESS", "2026-01-01", slot_name="main", last_lsn=lsn)]
        data_dir = write_tables(
            tmp_path / str(run_id), pipeline_runs=runs, wal_changes=changes
        )
        lag = consumer_offset_lag(spark, data_dir, target)
        assert_same_rows(
            lag.select("last_lsn", "pending_events", "lag_bytes"), [("0/10", 1, 4)]
        )


def test_purge_retains_runs_at_cutoff_and_purged_runs_are_not_reingested(
    spark, warehouse
):
    end_times = ["2025-12-31 23:59:59.999999", "2026-01-01", "2026-06-30"]
    runs = make_input_df(
        spark,
        "pipeline_runs",
        [run(n, "FAILED", end) for n, end in enumerate(end_times)],
    )
    run_log = RunLog(warehouse)
    for expired_count in (1, 0):
        run_log.take_in(runs)
        assert run_log.purge() == expired_count
    assert_same_rows(run_log.table.read().select("run_id"), [(1,), (2,)])
