import pytest
from pyspark.sql.functions import col, lit

from bindery.plans.transfers.duckdb_sql import ACCOUNT_LEDGER_REPLAY_SQL
from bindery.plans.transfers.ledger import Ledger
from bindery.plans.transfers.outbox import Outbox
from bindery.plans.transfers.saga import (
    TransferSaga,
    saga_debit_pending,
    saga_settle_debited,
)
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.events import Stopped, make_deposit_event, step, stop
from tests.tables import at, make_input_df, write_tables


def make_outbox_df(spark, *events):
    return make_input_df(spark, "outbox_events", events)


def balances(ledger):
    return dict(collect_rows(ledger.balances.read().select("account_id", "balance")))


def statuses(saga):
    return dict(
        collect_rows(saga.transfers.table.read().select("transfer_id", "status"))
    )


def test_late_arriving_original_event_supersedes_its_retry(spark, warehouse):
    ledger = Ledger(warehouse)
    retries = (step(8, 1, "MoneyDebited", 30, payer=3), step(9, 2, "MoneyDebited", 5))
    ledger.post(make_outbox_df(spark, make_deposit_event(1, 1, 100), *retries))
    assert balances(ledger) == {1: 95, 3: -30}

    ledger.post(
        make_outbox_df(
            spark, step(2, 1, "MoneyDebited", 20), step(3, 2, "MoneyDebited", None)
        )
    )
    ledger.post(make_outbox_df(spark, *retries))
    columns = ("account_id", "balance", "movements", "last_movement_at")
    assert_same_rows(
        ledger.balances.read().select(*columns), [(1, 80, 2, at("2026-01-01 00:02"))]
    )
    errors = warehouse.table("quality_errors").read()
    assert_same_rows(errors.select("row_id", "column_name"), [(3, "amount")])


def test_balances_are_correct_with_union_output_partitioning_enabled(
    spark, tmp_path, odd_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.unionOutputPartitioning", True)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    events = read_table(session, odd_dir, "outbox_events")
    ledger = Ledger(Warehouse(session, str(tmp_path)))
    for min_event_id in (400, 200, -(2**63)):
        ledger.post(events.where(col("event_id") >= min_event_id))
    assert_matches_sql(ledger.balances.read(), odd_dir, ACCOUNT_LEDGER_REPLAY_SQL)


def test_saga_completes_or_compensates_transfers_and_preserves_total_balance(
    spark, warehouse
):
    failed_transfer_events = (
        step(2, 1, "MoneyDebited", 10),
        step(3, 1, "MoneyCreditFailed", 10),
    )
    saga = TransferSaga(warehouse).take_in(
        make_outbox_df(spark, make_deposit_event(1, 1, 110), *failed_transfer_events)
    )
    requests_sql = """
        VALUES (2L, 1L, 2L, 70.00), (3L, 1L, 2L, 500.00)
        AS t(transfer_id, from_account_id, to_account_id, amount)"""
    saga.request(spark.sql(requests_sql))

    saga.debit_pending()
    assert statuses(saga) == {1: "DEBITED", 2: "DEBITED", 3: "PENDING"}
    assert balances(saga.ledger) == {1: 30}
    assert saga.settle_debited().count() == 2
    assert statuses(saga) == {1: "COMPENSATED", 2: "COMPLETED", 3: "PENDING"}
    assert balances(saga.ledger) == {1: 40, 2: 70}

    events = saga.outbox.events.read()
    assert events.count() == events.select("event_id").distinct().count() == 8


def test_subsequent_runs_ingest_new_application_events(spark, tmp_path):
    events, target = [], str(tmp_path / "warehouse")

    def run_job(job, *new_events):
        events.extend(new_events)
        data_dir = write_tables(tmp_path / str(len(events)), outbox_events=events)
        return job(spark, data_dir, target)

    first_result = run_job(
        saga_debit_pending,
        make_deposit_event(1, 1, 100),
        step(2, 1, "TransferRequested", 40),
    )
    assert_same_rows(first_result, [(1, 1, 40, "DEBITED", 60)])
    second_result = run_job(saga_debit_pending, step(3, 2, "TransferRequested", 25))
    assert_same_rows(second_result, [(2, 1, 25, "DEBITED", 35)])
    late_events = (step(4, 3, "MoneyDebited", 5), step(5, 1, "TransferFailed", 40))
    assert_same_rows(
        run_job(saga_settle_debited, *late_events).select("aggregate_id"), [(2,), (3,)]
    )

    saga = TransferSaga(Warehouse(spark, target))
    assert statuses(saga) == {1: "FAILED", 2: "COMPLETED", 3: "COMPLETED"}
    assert saga.outbox.events.read().where("event_id <= 5").count() == 5


def test_interrupted_debit_is_rolled_back(spark, warehouse, monkeypatch):
    events = make_outbox_df(
        spark, make_deposit_event(1, 1, 100), step(2, 1, "TransferRequested", 40)
    )
    saga = TransferSaga(warehouse).take_in(events)
    monkeypatch.setattr(saga.ledger, "post", stop)
    with pytest.raises(Stopped):
        saga.debit_pending()

    saga = TransferSaga(Warehouse(spark, warehouse.root))
    assert (statuses(saga), saga.outbox.events.read().count()) == ({1: "PENDING"}, 2)
    saga.debit_pending()
    assert (statuses(saga), balances(saga.ledger)) == ({1: "DEBITED"}, {1: 60})


def test_relay_interrupted_before_mark_sent_publishes_no_duplicates(
    spark, warehouse, monkeypatch
):
    now = lit(at("2026-02-01"))
    failing_outbox = Outbox(warehouse)
    failing_outbox.take_in(
        make_outbox_df(
            spark,
            make_deposit_event(1, 1, 5),
            make_deposit_event(2, 1, 5) | {"status": "FAILED"},
        )
    )
    monkeypatch.setattr(failing_outbox, "mark_sent", stop)
    with pytest.raises(Stopped):
        failing_outbox.relay(now)

    outbox = Outbox(Warehouse(spark, warehouse.root))
    outbox.take_in(make_outbox_df(spark, make_deposit_event(3, 1, 5)))
    outbox.relay(now)
    assert_same_rows(outbox.published.read().select("event_id"), [(1,), (3,)])
    event_statuses = outbox.events.read().select("event_id", "status")
    assert_same_rows(
        event_statuses, [(1, "PUBLISHED"), (2, "FAILED"), (3, "PUBLISHED")]
    )
