from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from bindery.plans.changelog.consumer import LogConsumer
from bindery.plans.metadata import pipeline_runs
from bindery.sources.feeds import stream_files
from bindery.sources.inputs import read_table
from bindery.sources.warehouse import Warehouse
from bindery.streaming import contacts
from bindery.streaming.changelog import get_change_log_feed, stream_medallion
from bindery.streaming.revenue import DailyRevenue
from bindery.streaming.runner import REPLAY_DELIVERIES, replay, start_stream
from tests.comparison import assert_same_rows, collect_rows
from tests.events import (
    DEFAULT_ROWS,
    make_change_row,
    make_change_log,
    message,
    make_shop,
    stop,
)
from tests.tables import at, make_input_df, write_file, write_tables


def topic(spark, *messages):
    return make_input_df(spark, "customer_topic", messages)


def minute(number):
    return at("2026-01-01").replace(minute=number)


def collect_batch_positions(warehouse, data_dir, stop_in_batch=None):
    """Run ``replay`` and return the log positions in each micro-batch it completes."""
    batches = []

    def apply_batch(batch_df):
        if len(batches) == stop_in_batch:
            stop()
        batches.append(sorted(int(row.xid) for row in batch_df.collect()))

    reopened = Warehouse(warehouse.spark, warehouse.root)
    with (
        nullcontext()
        if stop_in_batch is None
        else pytest.raises(StreamingQueryException)
    ):
        replay(get_change_log_feed(str(data_dir)), reopened, "positions", apply_batch)
    return batches


def make_order_changes(*positions):
    return [
        make_change_row(position, "orders", day=f"2026-01-{position:02}")
        for position in positions
    ]


def test_replay_processes_each_row_once(spark, warehouse, odd_dir):
    batches = collect_batch_positions(warehouse, odd_dir)
    assert len(batches) > 1
    assert sum(map(len, batches)) == read_table(spark, odd_dir, "wal_changes").count()


def test_folder_is_streamed_incrementally_in_place(warehouse, tmp_path):
    folder = tmp_path / "wal_changes.parquet"
    folder.mkdir()
    for position in (2, 3):
        write_file(
            folder / f"{position}.parquet", "wal_changes", make_order_changes(position)
        )
    before_failure = collect_batch_positions(warehouse, tmp_path, stop_in_batch=1)
    assert sorted(before_failure + collect_batch_positions(warehouse, tmp_path)) == [
        [2],
        [3],
    ]
    assert collect_batch_positions(warehouse, tmp_path) == []
    write_file(folder / "late.parquet", "wal_changes", make_order_changes(1))
    assert collect_batch_positions(warehouse, tmp_path) == [[1]]
    assert not list(tmp_path.rglob("_landing"))

    write_file(folder / "2.parquet", "wal_changes", make_order_changes(2, 4))
    assert [2, 4] in collect_batch_positions(warehouse, tmp_path)


def test_single_file_is_split_once_and_resumes_from_checkpoint(warehouse, tmp_path):
    file = tmp_path / "wal_changes.parquet"
    write_file(
        file, "wal_changes", make_order_changes(*range(1, 2 * REPLAY_DELIVERIES + 1))
    )
    assert collect_batch_positions(warehouse, tmp_path, stop_in_batch=2) == [
        [1, 2],
        [3, 4],
    ]
    assert collect_batch_positions(warehouse, tmp_path) == [[5, 6]]
    assert collect_batch_positions(warehouse, tmp_path) == []
    write_file(file, "wal_changes", make_order_changes(7))
    assert [7] in collect_batch_positions(warehouse, tmp_path)


def test_stream_medallion_logs_failure_and_retains_orphan_item(
    spark, tmp_path, monkeypatch
):
    item, *parents = (
        make_change_row(1, table, "INSERT") for table in reversed(DEFAULT_ROWS)
    )
    data_dir = write_tables(tmp_path, wal_changes=[item])
    target = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("bindery.plans.star.gold.order_lines", stop)
        stream_medallion(spark, data_dir, target)
    failed_runs = (
        pipeline_runs(Warehouse(spark, target))
        .read()
        .where("error_message LIKE 'Stopped%'")
    )
    assert_same_rows(failed_runs.select("layer", "status"), [("gold", "FAILED")])

    write_file(
        tmp_path / "wal_changes.parquet" / "later.parquet", "wal_changes", parents
    )
    assert_same_rows(
        stream_medallion(spark, data_dir, target), [(2025, 6, "Poetry", 10, 1, 1, 1)]
    )


def test_failed_batch_is_rolled_back_and_reprocessed_on_restart(
    spark, warehouse, tmp_path
):
    consumer = LogConsumer(warehouse)
    landing_dir = str(tmp_path / "landing")
    make_change_log(spark, make_change_row(1, "orders")).write.json(landing_dir)

    def run_stream(apply_batch):
        stream = stream_files(spark, landing_dir, "wal_changes", file_format="json")
        start_stream(stream, warehouse, "bronze", apply_batch).awaitTermination()

    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream(lambda batch_df: stop(consumer.consume(batch_df)))
    assert not warehouse.files
    run_stream(consumer.consume)
    assert_same_rows(consumer.offsets(), [("main", "0/1", "1", 1)])


def test_invalid_messages_are_quarantined_but_tombstones_are_not(spark, warehouse):
    decoded = contacts.DecodedMessages(warehouse)
    valid = message(1, 1, "c")
    unknown_op = message(2, 2, "x")
    tombstone = message(3, 3, "d")
    # Deliberately truncate the JSON payload so that it fails to parse.
    malformed = message(4, 4, "u") | {"message_value": valid["message_value"][:-1]}
    decoded.apply(
        topic(spark, valid, valid, unknown_op, tombstone | {"message_value": None})
    )
    decoded.apply(
        topic(spark, valid, unknown_op, malformed, valid | {"topic_offset": 5})
    )

    assert_same_rows(
        decoded.read().select("topic_offset", "source_lsn"), [(1, 1), (5, 1)]
    )
    rejected_df = decoded.rejected.read().select("error_type", "rejected_value")
    expected = {"UNKNOWN_OPERATION": unknown_op, "PARSE_ERROR": malformed}
    assert_same_rows(
        rejected_df,
        [(reason, row["message_value"]) for reason, row in expected.items()],
    )


def test_contact_state_persists_across_restarts_and_ignores_late_changes(
    spark, warehouse, tmp_path
):
    table = warehouse.table("contacts", ["id"])
    landing_dir = str(tmp_path / "landing")

    def apply_and_get_state(*messages):
        topic(spark, *messages).write.mode("append").parquet(landing_dir)
        stream = contacts.current_contacts(
            stream_files(spark, landing_dir, "customer_topic")
        )
        start_stream(stream, warehouse, "contacts", table.upsert).awaitTermination()
        return collect_rows(table.read().select("status", "source_lsn", "deleted_at"))

    assert apply_and_get_state(message(1, 1, "r"), message(2, 10, "d")) == [
        ("ACTIVE", 10, minute(10))
    ]
    assert apply_and_get_state(message(3, 9, "u", "LATE")) == [
        ("ACTIVE", 10, minute(10))
    ]
    assert apply_and_get_state(message(4, 11, "c", "BACK")) == [("BACK", 11, None)]


def test_stale_contact_changes_are_ignored_after_topic_is_replaced(
    spark, warehouse, tmp_path_factory
):
    def apply_and_get_state(*messages):
        data_dir = write_tables(
            tmp_path_factory.mktemp("topic"), customer_topic=list(messages)
        )
        state_df = contacts.stream_topic_current_state(spark, data_dir, warehouse.root)
        return collect_rows(state_df.select("status", "source_lsn"))

    assert apply_and_get_state(message(1, 10, "u", "NEW")) == [("NEW", 10)]
    assert apply_and_get_state(message(2, 9, "u", "OLD")) == [("NEW", 10)]
    assert apply_and_get_state(message(3, 11, "u", "NEWER")) == [("NEWER", 11)]


def test_late_change_splits_or_merges_history_versions(spark, warehouse):
    history = contacts.ContactHistory(warehouse)

    def apply_and_get_intervals(*messages):
        history.apply(topic(spark, *messages))
        versions = collect_rows(
            history.table.read().select("source_lsn", "valid_to", "status")
        )
        return sorted(
            (start, end and end.minute, status) for start, end, status in versions
        )

    initial_messages = (
        message(1, 1, "c", "A"),
        message(2, 5, "u", "A"),
        message(3, 9, "u", "B"),
    )
    assert apply_and_get_intervals(*initial_messages) == [(1, 9, "A"), (9, None, "B")]
    assert apply_and_get_intervals(message(4, 3, "d")) == [
        (1, 3, "A"),
        (5, 9, "A"),
        (9, None, "B"),
    ]
    assert apply_and_get_intervals(message(5, 7, "u", "B")) == [
        (1, 3, "A"),
        (5, 7, "A"),
        (7, None, "B"),
    ]


def test_lag_and_hour_bucket_use_earliest_delivery(spark, warehouse):
    lag = contacts.FeedLag(warehouse)
    redelivered = message(9, 1, "c", minute=70, delay_s=301)
    lag.apply(topic(spark, redelivered))
    assert_same_rows(lag.table.read(), [(at("2026-01-01 01:00"), 1, 1, 301_000, 0)])
    lag.apply(topic(spark, redelivered, message(2, 1, "c", delay_s=300)))
    assert_same_rows(lag.table.read(), [(at("2026-01-01"), 1, 0, 300_000, 1)])


def test_message_with_out_of_range_timestamp_is_decoded_and_logged(spark, warehouse):
    valid = message(1, 1, "c")
    out_of_range_payload = valid["message_value"].replace('"ts_ms": ', '"ts_ms": 999')
    messages = topic(spark, valid | {"message_value": out_of_range_payload})
    decoded = contacts.DecodedMessages(warehouse)
    lag = contacts.FeedLag(warehouse)
    decoded.apply(messages)
    lag.apply(messages)
    assert_same_rows(decoded.read().select("source_lsn", "source_time"), [(1, None)])
    assert lag.table.read().isEmpty()
    errors = warehouse.table("quality_errors").read()
    assert_same_rows(errors.select("row_id", "error_type"), [(1, "INVALID_DATE")])


def test_daily_revenue_updates_when_items_and_orders_change(spark, warehouse):
    revenue = DailyRevenue(
        warehouse, make_shop(spark, order_items=[{}, {"order_item_id": 2}])
    )
    june, july = date(2025, 6, 1), date(2025, 7, 1)

    def apply_and_get_revenue(*changes):
        revenue.apply(make_change_log(spark, *changes))
        return sorted(collect_rows(revenue.table.read()))

    orphan_item = make_change_row(
        2, "order_items", "INSERT", order_item_id=3, order_id=2, quantity=5
    )
    assert apply_and_get_revenue(orphan_item) == [(june, 20, 1)]
    parent_order = make_change_row(
        1, "orders", "INSERT", order_id=2, placed_at=at("2025-07-01")
    )
    moved_item = make_change_row(3, "order_items", order_id=2)
    assert apply_and_get_revenue(parent_order, moved_item, orphan_item) == [
        (june, 10, 1),
        (july, 60, 1),
    ]
    assert apply_and_get_revenue(
        make_change_row(4, "order_items", "DELETE", order_item_id=2)
    ) == [(july, 60, 1)]
    assert (
        apply_and_get_revenue(
            make_change_row(5, "orders", order_id=2, order_status="REFUNDED")
        )
        == []
    )
