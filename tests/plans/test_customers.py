"""Tests for the customer dimension and its history, using synthetic data."""

import pytest
from pyspark.sql.functions import col, count_distinct, lit, pmod

from bindery.operators.quality import DataQualityError
from bindery.plans.customers import dimension
from bindery.plans.customers.duckdb_sql import SCD6_CUSTOMER_HISTORY_SQL
from bindery.plans.customers.extracts import find_extract_errors
from bindery.plans.customers.history import CustomerHistory
from bindery.sources.inputs import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.events import make_shop
from tests.tables import at, make_input_df

JAN, FEB, MAR, APR = (at(f"2025-0{month}-01") for month in range(1, 5))


def make_customer_extracts(spark, *records):
    columns = ("raw_event_id", "updated_at", "segment")
    rows = [
        dict(zip(columns, record), source_customer_id=1, ingested_at=APR)
        for record in records
    ]
    return make_input_df(spark, "customers_raw", rows)


def merge(customer_dim, changed_at, *records):
    updates_df = make_shop(
        customer_dim.warehouse.spark, customers=list(records)
    ).customers
    return customer_dim.merge(
        updates_df.withColumn("changed_at", lit(changed_at)), "test", "customer_id"
    )


def test_merge_preserves_surrogate_keys_and_logs_late_arriving_change(warehouse):
    customer_dim = dimension.CustomerDimension(warehouse)
    merge(customer_dim, FEB, {})
    [(first_key,)] = collect_rows(customer_dim.current().select("customer_key"))

    assert merge(customer_dim, MAR, {"segment": "PREMIUM"}, {"customer_id": 6}) == 3
    assert merge(customer_dim, JAN, {"segment": "BUSINESS"}) == 0
    versions = customer_dim.table.read().select(
        "customer_id",
        "segment",
        "valid_from",
        "valid_to",
        col("customer_key") == first_key,
    )
    expired_row = (1, "RETAIL", FEB, MAR, True)
    current_rows = [(1, "PREMIUM", MAR, None, False), (6, "RETAIL", MAR, None, False)]
    assert_same_rows(versions, [expired_row, *current_rows])
    errors = warehouse.table("quality_errors").read()
    assert_same_rows(errors.select("row_id", "error_type"), [(1, "INVALID_DATE")])


def test_merge_producing_two_current_versions_is_not_published(warehouse):
    customer_dim = dimension.CustomerDimension(warehouse)
    merge(customer_dim, JAN, {})
    duplicate_df = (
        customer_dim.current().drop("customer_key").withColumn("valid_from", lit(FEB))
    )
    customer_dim.table.append(duplicate_df)
    rows_before = collect_rows(customer_dim.table.read())
    with pytest.raises(DataQualityError):
        merge(customer_dim, MAR, {"segment": "PREMIUM"})
    assert_same_rows(customer_dim.table.read(), rows_before)


def test_backfill_updates_only_current_versions(spark, warehouse):
    customer_dim = dimension.CustomerDimension(warehouse)
    merge(customer_dim, JAN, {}, {"customer_id": 2})
    merge(customer_dim, FEB, {"segment": "PREMIUM"})
    source_df = spark.sql("SELECT 1L AS customer_id, 'north' AS region")
    dimension.backfill_current_versions(
        customer_dim.table, source_df, "customer_id", "region"
    )
    backfilled_df = customer_dim.table.read().select(
        "customer_id", "is_current", "region"
    )
    assert_same_rows(
        backfilled_df, [(1, False, None), (1, True, "north"), (2, True, None)]
    )


def test_late_arriving_extract_turns_unchanged_record_into_new_version(
    spark, warehouse
):
    history = CustomerHistory(warehouse)
    columns = (
        "segment",
        "previous_segment",
        "current_segment",
        "valid_from",
        "valid_to",
    )
    history.load(make_customer_extracts(spark, (1, JAN, "RETAIL"), (2, MAR, "RETAIL")))
    assert_same_rows(
        history.table.read().select(*columns), [("RETAIL", None, "RETAIL", JAN, None)]
    )
    first_key = history.table.read().select("customer_key", "valid_from").first()

    history.load(
        make_customer_extracts(spark, (3, FEB, "PREMIUM"), (4, APR, "BUSINESS"))
    )
    expected = [
        ("RETAIL", None, "BUSINESS", JAN, FEB),
        ("PREMIUM", "RETAIL", "BUSINESS", FEB, MAR),
        ("RETAIL", "PREMIUM", "BUSINESS", MAR, APR),
        ("BUSINESS", "RETAIL", "BUSINESS", APR, None),
    ]
    assert_same_rows(history.table.read().select(*columns), expected)
    assert (
        first_key in history.table.read().select("customer_key", "valid_from").collect()
    )


def test_history_is_independent_of_batching(spark, warehouse, odd_dir):
    history = CustomerHistory(warehouse)
    raw_df = read_table(spark, odd_dir, "customers_raw")
    for batch_id in (2, 0, 1):
        history.load(raw_df.where(pmod("raw_event_id", lit(3)) == batch_id))
    versions = history.table.read()
    assert_matches_sql(versions, odd_dir, SCD6_CUSTOMER_HISTORY_SQL)
    assert versions.agg(count_distinct("customer_key")).first()[0] == versions.count()


def test_extracts_with_missing_id_or_invalid_date_are_flagged(spark):
    rows = [
        {"raw_event_id": 1, "source_customer_id": 1},
        {"raw_event_id": 2, "created_at": " 2025-01-01 "},
        {"raw_event_id": 3, "source_customer_id": 1, "created_at": "2025-02-30"},
    ]
    errors = find_extract_errors(make_input_df(spark, "customers_raw", rows)).select(
        "row_id", "error_type"
    )
    assert_same_rows(errors, [(2, "MISSING_REQUIRED_FIELD"), (3, "INVALID_DATE")])
