from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds

from bindery.sources.feeds import split_by_arrival, to_topic_messages
from bindery.sources.generators import STATUS_WEIGHTS, generate_orders
from bindery.sources.inputs import schema_of
from tests.comparison import collect_rows
from tests.tables import at


def test_split_by_arrival_returns_each_row_once_in_order(spark):
    df = spark.range(90).withColumn("arrived_at", timestamp_seconds(expr("id div 4")))
    batches = split_by_arrival(df, "arrived_at", 3)
    ids_by_batch = [sorted(row.id for row in batch.collect()) for batch in batches]
    assert [id for ids in ids_by_batch for id in ids] == list(range(90))
    assert [len(ids) for ids in ids_by_batch] == pytest.approx([30, 30, 30], abs=5)


def test_kafka_records_are_converted_to_topic_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages = to_topic_messages(
        spark.createDataFrame([(b"k", None, 2, 7, at("2026-01-01"))], schema)
    )
    assert messages.schema == schema_of("customer_topic")
    assert collect_rows(messages) == [(7, 2, "k", None, at("2026-01-01"))]


def test_generated_orders_match_status_weights_and_fall_within_last_year(spark):
    now = at("2026-01-01")
    orders = generate_orders(spark, 100_000, now)
    percentages = {
        status: count / 1_000
        for status, count in orders.groupBy("status").count().collect()
    }
    assert percentages == pytest.approx(STATUS_WEIGHTS, abs=0.5)
    [(earliest, latest)] = collect_rows(
        orders.agg(F.min("placed_at"), F.max("placed_at"))
    )
    assert now - timedelta(365) <= earliest < latest <= now
