"""Tests for the order export jobs, using synthetic orders and customers."""

from datetime import date
from decimal import Decimal

import pytest

from bindery.operators.quality import DataQualityError
from bindery.plans.exports import cleaning, countries, reading
from bindery.sources.csv_files import get_published_csv_path, read_csv
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_rows
from tests.events import make_shop
from tests.tables import make_input_df, write_tables

ORDERS_CSV = """\
order_id,customer_id,book_id,placed_at,status,channel,quantity,price_each,amount,country
1,1,1,2025-01-12,paid,web,2,50.0,100.00,Poland
2,2,1,2025-03-03,paid,web,1,40.0,40.00,PL
3,2,1,2025-03-04,paid,,3,60.5,invalid,"Korea, Republic of"
4,1,1,2025-03-10,pending,web,9,25.0,225.00,Poland
5,1,1,2025-04-10,paid,web,4,25.0,100.00,Poland
"""


@pytest.fixture
def order_file(tmp_path):
    """Write the orders CSV and return job kwargs that read it instead of a table."""
    (tmp_path / "orders.csv").write_text(ORDERS_CSV)
    return {"data_dir": str(tmp_path), "csv_path": str(tmp_path / "orders.csv")}


@pytest.fixture
def paid(spark):
    columns = ("order_id", "customer_id", "placed_at", "status", "channel", "amount")
    rows = [
        (1, 1, "2026-05-01", " paid ", " Web", "60.10"),
        (2, 1, "2026-05-01", "pending", "app", "5.00"),
        (3, 9, "2026-05-02", "Paid", "web", "200"),
        (4, 1, "2026-05-02", "PAID", None, "199.99"),
        (5, 1, "2026-05-02", "paid", "web", "invalid"),
    ]
    raw_df = make_input_df(
        spark, "order_exports", [dict(zip(columns, row)) for row in rows]
    )
    return cleaning.filter_paid_orders(cleaning.clean_orders(raw_df))


def test_paid_orders_are_classified_enriched_and_aggregated(spark, warehouse, paid):
    customers = make_shop(spark, customers=[{"country": "PL"}]).customers
    enriched_df = cleaning.publish_enriched(warehouse, paid, customers)
    assert sorted(
        collect_rows(enriched_df.select("order_id", "channel", "customer_match_status"))
    ) == [
        (1, "web", "MATCHED"),
        (3, "web", "MISSING"),
        (4, "unknown", "MATCHED"),
    ]
    assert enriched_df.where("is_paid AND processed_at IS NOT NULL").count() == 3
    assert_same_rows(
        warehouse.table("high_value_orders").read().select("order_id"), [(3,)]
    )
    assert collect_rows(cleaning.compute_daily_country_sales(enriched_df)) == [
        (date(2026, 5, 1), "PL", 1, Decimal("60.10")),
        (date(2026, 5, 2), "PL", 1, Decimal("199.99")),
    ]


def test_join_fan_out_from_duplicate_customer_blocks_publishing(spark, warehouse, paid):
    with pytest.raises(DataQualityError, match="3 paid orders became 5"):
        cleaning.publish_enriched(
            warehouse, paid, make_shop(spark, customers=[{}, {}]).customers
        )
    assert not warehouse.files


def test_reports_from_order_files_are_sorted(spark, order_file):
    korea = "Korea, Republic of"
    revenue_by_code = collect_rows(
        countries.compute_paid_revenue_by_code(
            reading.read_order_files(spark, **order_file)
        )
    )
    assert revenue_by_code == [("PL", 240, 3), (korea, 181.5, 1)]
    country_months = [
        row[:2]
        for row in collect_rows(countries.country_month_revenue(spark, **order_file))
    ]
    assert country_months == sorted(country_months) and len(country_months) == 4
    unit_totals = collect_rows(countries.country_unit_totals(spark, **order_file))
    assert unit_totals == [
        ("Poland", 15, 6, 425, 10),
        (korea, 3, 3, 181.5, 10),
        ("PL", 1, 1, 40, 10),
    ]


def test_report_ignores_csv_file_next_to_input_table(spark, tmp_path):
    row = {
        "order_id": 1,
        "status": "paid",
        "quantity": 1,
        "price_each": 5.0,
        "country": "Poland",
    }
    data_dir = write_tables(tmp_path, order_exports=[row])
    (tmp_path / "order_exports.csv").write_text(ORDERS_CSV)
    assert collect_rows(countries.csv_country_revenue(spark, data_dir)) == [
        ("PL", 5, 1)
    ]


def test_best_months_are_exported_with_ties_broken_by_earliest_month(
    spark, order_file, warehouse
):
    best_months = countries.best_month_per_country(
        spark, target=warehouse.root, **order_file
    )
    assert ("Poland", "2025-01", 100, 1) in collect_rows(best_months)
    path = get_published_csv_path(
        Warehouse(spark, warehouse.root), "best_month_per_country"
    )
    assert_same_rows(read_csv(spark, path, best_months.schema.toDDL()), best_months)


def test_column_types_are_inferred_from_all_rows(spark, order_file):
    preview = reading.csv_inferred_load(spark, **order_file)
    expected = {
        "order_id": "int",
        "placed_at": "date",
        "price_each": "double",
        "amount": "string",
    }
    assert expected.items() <= set(preview.dtypes)
    assert [row.order_id for row in preview.collect()] == [1, 2, 3, 4, 5]


def test_inferred_load_stores_all_rows_and_returns_preview(spark, odd_dir, warehouse):
    assert (
        reading.csv_inferred_load(spark, odd_dir, warehouse.root).count()
        == reading.PREVIEW_ROWS
    )
    stored_df = Warehouse(spark, warehouse.root).table("orders_inferred").read()
    assert_same_rows(stored_df, reading.read_exports(spark, odd_dir))


def test_partition_profile_matches_actual_partition_sizes(spark, odd_dir):
    orders = reading.read_exports(spark, odd_dir)
    profile = reading.partition_row_profile(spark, odd_dir).collect()
    for layout, df in {
        "as_read": orders,
        "by_country": orders.repartition(8, "country"),
    }.items():
        partition_sizes = (
            df.selectExpr("spark_partition_id() AS id").groupBy("id").count().collect()
        )
        layout_profile = [row for row in profile if row.layout == layout]
        assert {row.partition_id: row.row_count for row in layout_profile} == dict(
            partition_sizes
        )
        assert sum(row.share for row in layout_profile) == pytest.approx(1)
