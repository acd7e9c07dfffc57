from decimal import Decimal

import pytest

from bindery.plans.changelog.bronze import Bronze, bronze_orders_typed
from bindery.plans.changelog.consumer import LogConsumer, wal_consumer_resume
from bindery.plans.changelog.events import EVENT_KEY
from bindery.plans.changelog.silver import Silver
from bindery.plans.entities import CUSTOMERS, ORDER_ITEMS, ORDERS
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_rows
from tests.events import (
    Stopped,
    make_change_row,
    make_log_row,
    make_change_log,
    make_shop,
    stop,
)
from tests.tables import at, write_tables


def test_bronze_deduplicates_events_and_preserves_ids(spark, warehouse):
    bronze = Bronze(warehouse)
    first_batch = [
        make_change_row(1, "orders"),
        make_change_row(1, "orders"),
        make_change_row(2, "books"),
        make_log_row(3, "COMMIT 2"),
    ]
    assert bronze.land(make_change_log(spark, *first_batch)) == 2
    initial_ids = dict(collect_rows(bronze.read().select("source_lsn", "raw_event_id")))

    duplicate = make_change_row(1, "orders", day="2026-03-01")
    assert (
        bronze.land(make_change_log(spark, duplicate, make_change_row(4, "orders")))
        == 1
    )
    stored_ids = dict(collect_rows(bronze.read().select("source_lsn", "raw_event_id")))
    assert (
        stored_ids.pop("0/4") > max(initial_ids.values()) and stored_ids == initial_ids
    )
    assert bronze.tables["books"].read().count() == 1


def test_purge_retains_events_at_cutoff(spark, warehouse):
    bronze = Bronze(warehouse)
    days = ["2025-12-31 23:59:59.999999", "2026-01-01", "2026-04-01"]
    bronze.land(
        make_change_log(
            spark,
            *(make_change_row(n, "orders", day=day) for n, day in enumerate(days))
        )
    )
    assert bronze.purge()["orders"] == 1
    assert not any(bronze.purge().values())
    assert_same_rows(bronze.read().select("source_lsn"), [("0/1",), ("0/2",)])


def test_purged_event_is_not_reingested_on_redelivery(spark, warehouse):
    bronze = Bronze(warehouse)
    bronze.land(
        make_change_log(
            spark,
            make_change_row(1, "orders"),
            make_change_row(2, "orders", day="2026-06-01"),
        )
    )
    assert bronze.purge()["orders"] == 1
    duplicate = make_change_row(1, "orders", day="2026-06-02")
    late_event = make_change_row(0, "books")
    assert bronze.land(make_change_log(spark, duplicate, late_event)) == 1
    assert_same_rows(bronze.read().select("source_lsn"), [("0/0",), ("0/2",)])


def test_malformed_order_changes_are_quarantined_with_raw_text(spark, tmp_path):
    valid_row = make_change_row(1, "orders", order_status="SHIPPED")
    truncated_row = make_log_row(2, valid_row["data"][:-3])
    data_dir = write_tables(tmp_path, wal_changes=[valid_row, truncated_row])
    target = str(tmp_path / "out")
    typed_df = bronze_orders_typed(spark, data_dir, target)
    assert_same_rows(
        typed_df.select("old_order_status", "order_status"), [("PAID", "SHIPPED")]
    )
    quarantined_df = Warehouse(spark, target).table("bronze_orders_unparsed").read()
    assert_same_rows(quarantined_df.select("raw_change"), [(truncated_row["data"],)])


def test_consumer_resumes_without_loss_or_duplicates_after_failed_offset_commit(
    spark, warehouse, monkeypatch
):
    batch_df = make_change_log(
        spark, make_change_row(9, "orders"), make_change_row(16, "orders")
    )
    failing_consumer = LogConsumer(warehouse)
    monkeypatch.setattr(failing_consumer, "advance_offsets", stop)
    with pytest.raises(Stopped):
        failing_consumer.consume(batch_df)

    consumer = LogConsumer(Warehouse(spark, warehouse.root))
    assert consumer.consume(batch_df) == 0
    assert_same_rows(consumer.offsets(), [("main", "0/10", "16", 2)])
    assert consumer.consume(make_change_log(spark, make_change_row(3, "orders"))) == 1
    assert_same_rows(consumer.offsets(), [("main", "0/10", "16", 3)])


def test_next_run_ingests_earlier_event_from_lagging_slot(spark, tmp_path):
    main_event = make_change_row(5, "orders", day="2026-01-01 10:05")
    lagging_event = make_change_row(9, "orders", day="2026-01-01 10:04") | {
        "slot_name": "slow"
    }
    target = str(tmp_path / "warehouse")
    wal_consumer_resume(
        spark, write_tables(tmp_path / "first", wal_changes=[main_event]), target
    )
    updated_dir = write_tables(
        tmp_path / "second", wal_changes=[main_event, lagging_event]
    )
    offsets = wal_consumer_resume(spark, updated_dir, target)
    assert_same_rows(offsets, [("main", "0/5", "5", 1), ("slow", "0/9", "9", 1)])


def test_each_named_consumer_has_its_own_offset(spark, warehouse):
    nightly = LogConsumer(warehouse, "nightly")
    live = LogConsumer(warehouse, "live")
    nightly.consume(make_change_log(spark, make_change_row(1, "orders")))
    live.consume(make_change_log(spark, make_change_row(2, "orders")))
    assert_same_rows(nightly.offsets(), [("main", "0/1", "1", 1)])
    assert_same_rows(live.offsets(), [("main", "0/2", "2", 2)])


def test_consumer_ingests_inserts_updates_and_deletes_idempotently(spark, warehouse):
    operations = ["INSERT", "INSERT", "UPDATE", "DELETE"]
    log_rows = [make_log_row(8, "BEGIN 1"), make_log_row(40, "COMMIT 1")]
    log_rows += [
        make_change_row(9 + 7 * n, "orders", op, order_id=n % 2)
        for n, op in enumerate(operations)
    ]
    consumer = LogConsumer(warehouse)
    assert [consumer.consume(make_change_log(spark, *log_rows)) for _ in range(2)] == [
        4,
        0,
    ]
    stored_df = consumer.bronze.read().orderBy("log_position")
    assert [row.operation for row in stored_df.collect()] == operations
    assert_same_rows(consumer.offsets(), [("main", "0/1E", "30", 4)])


def test_silver_applies_changes_in_lsn_order_not_arrival_order(spark, warehouse):
    silver = Silver(warehouse, make_shop(spark), [CUSTOMERS])

    def apply_and_collect(*rows):
        silver.apply_log(make_change_log(spark, *rows))
        return collect_rows(
            silver.read(CUSTOMERS).select("segment", "is_deleted", "deleted_at")
        )

    deleted_state = [("RETAIL", True, at("2026-02-01"))]
    assert (
        apply_and_collect(make_change_row(16, "customers", "DELETE", day="2026-03-01"))
        != deleted_state
    )
    assert (
        apply_and_collect(make_change_row(16, "customers", "DELETE", day="2026-02-01"))
        == deleted_state
    )
    assert (
        apply_and_collect(make_change_row(9, "customers", segment="PREMIUM"))
        == deleted_state
    )
    reinsert_row = make_change_row(17, "customers", "INSERT", segment="BUSINESS")
    invalid_row = make_change_row(18, "customers", segment="GOLD")
    assert apply_and_collect(reinsert_row, invalid_row) == [("BUSINESS", False, None)]
    errors = silver.errors.table.read().select(
        "business_key", "error_type", "raw_payload"
    )
    assert_same_rows(errors, [("1", "INVALID_STATUS", invalid_row["data"])])


@pytest.mark.parametrize("copy_snapshot", [True, False])
def test_change_preserves_unlogged_columns_and_links_to_source_event(
    spark, warehouse, copy_snapshot
):
    items = [
        {"promotion_id": "P1", "tax_amount": Decimal("2.00")},
        {"order_item_id": 2},
    ]
    snapshot = make_shop(spark, order_items=items)
    silver = Silver(warehouse, snapshot, [ORDER_ITEMS], copy_snapshot=copy_snapshot)
    bronze = Bronze(warehouse)
    bronze.land(make_change_log(spark, make_change_row(5, "order_items", quantity=3)))
    assert silver.apply(bronze.read()).counts == (1, 1, 0, 0)

    items_df = silver.read(ORDER_ITEMS)
    actual_df = items_df.select(
        "order_item_id", "quantity", "promotion_id", "tax_amount"
    )
    assert_same_rows(actual_df, [(1, 3, "P1", 2), (2, 1, None, None)])
    assert_same_rows(
        items_df.join(bronze.read(), list(EVENT_KEY)).select("order_item_id"), [(1,)]
    )


def test_orphan_row_is_accepted_once_any_parent_change_arrives(spark, warehouse):
    silver = Silver(warehouse, make_shop(spark), [CUSTOMERS, ORDERS])
    silver.apply_log(
        make_change_log(
            spark, make_change_row(2, "orders", "INSERT", order_id=2, customer_id=7)
        )
    )
    assert_same_rows(
        silver.errors.table.read().select("error_type"), [("FK_NOT_FOUND",)]
    )

    silver.apply_log(
        make_change_log(
            spark,
            make_change_row(1, "customers", "INSERT", customer_id=7, email="none"),
        )
    )
    silver.apply_log(
        make_change_log(
            spark, make_change_row(3, "orders", "INSERT", order_id=3, customer_id=7)
        )
    )
    assert_same_rows(silver.read(ORDERS).select("order_id"), [(1,), (2,), (3,)])
    assert_same_rows(
        silver.errors.table.read().select("error_type"), [("INVALID_EMAIL",)]
    )
