import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from bindery.plans.customers.extracts import ATTRIBUTES
from bindery.plans.metadata import pipeline_runs
from bindery.plans.operations.health import compute_pipeline_health
from bindery.plans.star.duckdb_sql import MEDALLION_END_TO_END_SQL
from bindery.plans.star.gold import Gold
from bindery.plans.star.medallion import Medallion, gold_star_reports
from bindery.plans.star.reports import (
    monthly_genre_revenue,
    revenue_by_genre,
    build_sales_summaries,
)
from bindery.sources.inputs import ShopTables, filter_active, read_table
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.events import Stopped, make_change_row, make_change_log, make_shop, stop
from tests.shuffles import measure_shuffle_bytes
from tests.tables import at


def test_loading_log_in_arbitrary_batches_matches_full_load(spark, warehouse, odd_dir):
    change_log = read_table(spark, odd_dir, "wal_changes")
    medallion = Medallion(warehouse, ShopTables.read(spark, odd_dir))
    for batch_id in range(2):
        medallion.run(
            change_log.where(pmod(F.hash("data", "received_at"), lit(2)) == batch_id)
        )
    report = monthly_genre_revenue(medallion.gold.star())
    assert_matches_sql(report, odd_dir, MEDALLION_END_TO_END_SQL)
    silver_df = filter_active(medallion.silver.shop().customers).select(
        "customer_id", *ATTRIBUTES
    )
    gold_df = medallion.gold.customers.current().select(silver_df.columns)
    assert silver_df.subtract(gold_df).isEmpty()


def test_failure_in_each_layer_is_logged_and_recovered_on_restart(
    spark, warehouse, monkeypatch
):
    snapshot = make_shop(spark)
    change_log = make_change_log(
        spark,
        make_change_row(1, "order_items", quantity=3),
        make_change_row(2, "books", price=0),
    )

    def make_pipeline():
        return Medallion(Warehouse(spark, warehouse.root), snapshot)

    failure_points = (
        "bindery.plans.changelog.consumer.LogConsumer.advance_offsets",
        "bindery.plans.changelog.errors.ChangeErrors.record",
        "bindery.plans.star.gold.order_lines",
    )
    for failure_point in failure_points:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(failure_point, stop)
            make_pipeline().run(change_log)
        assert not make_pipeline().gold.books.exists()
    make_pipeline().run(change_log)

    recovered = make_pipeline()
    assert_same_rows(
        monthly_genre_revenue(recovered.gold.star()), [(2025, 6, "Poetry", 30, 3, 1, 1)]
    )
    assert_same_rows(
        recovered.silver.errors.table.read().select("error_type"), [("INVALID_PRICE",)]
    )
    assert_same_rows(recovered.consumer.offsets(), [("main", "0/2", "2", 2)])
    layer_health = compute_pipeline_health(
        pipeline_runs(recovered.warehouse).read()
    ).where("pipeline_name IS NULL")
    expected = [("bronze", 4, 1, 4), ("silver", 3, 1, 0), ("gold", 2, 1, 0)]
    assert_same_rows(
        layer_health.select("layer", "runs", "failed_runs", "duplicate_rows"), expected
    )
    assert {row.last_status for row in layer_health.collect()} == {"SUCCESS"}


def test_gold_follows_lsn_order_regardless_of_change_timestamps(spark, warehouse):
    shop = make_shop(spark, customers=[{"updated_at": at("2025-12-01")}])
    medallion = Medallion(warehouse, shop)
    medallion.gold.customers.add_new(shop.customers, col("updated_at"))
    backdated = {"segment": "PREMIUM", "updated_at": at("2020-01-01")}
    medallion.run(
        make_change_log(
            spark, make_change_row(1, "customers", day="2026-02-01", **backdated)
        )
    )
    medallion.run(
        make_change_log(
            spark,
            make_change_row(2, "customers", segment="BUSINESS", updated_at="soon"),
        )
    )
    versions = medallion.gold.customers.table.read().select(
        "segment", "valid_from", "is_current"
    )
    expected = [
        ("RETAIL", at("2025-12-01"), False),
        ("PREMIUM", at("2026-02-01"), False),
        ("BUSINESS", at("2026-02-01 00:00:00.000001"), True),
    ]
    assert_same_rows(versions, expected)


def test_reports_use_only_stored_star_and_customer_version_at_load_time(
    spark, warehouse
):
    medallion = Medallion(warehouse, make_shop(spark))
    medallion.update_gold()
    new_line = make_change_row(2, "order_items", "INSERT", order_item_id=2, quantity=4)
    medallion.run(
        make_change_log(
            spark, make_change_row(1, "customers", segment="PREMIUM"), new_line
        )
    )

    missing_dir = f"{warehouse.root}/nothing"
    assert_same_rows(
        revenue_by_genre(spark, missing_dir, warehouse.root), [("Poetry", 50, 5, 2)]
    )
    reports = gold_star_reports(spark, missing_dir, warehouse.root, refresh=False)
    segments = reports.where("report = 'segment'").select(
        "label", "revenue", "orders_count"
    )
    assert_same_rows(segments, [("RETAIL", 10, 1), ("PREMIUM", 40, 1)])
    assert medallion.gold.lines.read().where("loaded_at IS NULL").isEmpty()


def test_facts_track_dimensions_without_rewrite_on_attribute_change(spark, warehouse):
    medallion = Medallion(warehouse, make_shop(spark))
    gold = medallion.gold

    def apply_and_collect(*rows):
        medallion.run(make_change_log(spark, *rows))
        lines = gold.lines.read().join(gold.customers.table.read(), "customer_key")
        enriched_df = lines.join(gold.books.read(), "book_key")
        return sorted(
            collect_rows(
                enriched_df.select("order_item_id", "quantity", "segment", "genre")
            )
        )

    assert apply_and_collect() == [(1, 1, "RETAIL", "Poetry")]
    files_before = gold.lines.read().inputFiles()
    upgrade = make_change_row(
        1, "customers", segment="PREMIUM", updated_at=at("2026-01-01")
    )
    assert apply_and_collect(upgrade, make_change_row(2, "books", genre="Crime")) == [
        (1, 1, "RETAIL", "Crime")
    ]
    assert gold.lines.read().inputFiles() == files_before

    item_changes = (
        make_change_row(3, "order_items", quantity=2),
        make_change_row(4, "order_items", order_item_id=2),
    )
    assert apply_and_collect(*item_changes) == [
        (1, 2, "RETAIL", "Crime"),
        (2, 1, "PREMIUM", "Crime"),
    ]
    assert apply_and_collect(make_change_row(5, "authors", "DELETE")) == []


def test_reports_count_distinct_orders_without_shuffling_labels_with_facts(
    spark, warehouse
):
    gold = Gold(warehouse)
    long_name_expr = (
        "array_join(transform(sequence(1, 8), n -> md5(string(id * 8 + n))), '')"
    )
    author_exprs = (
        f"{long_name_expr} AS author_name",
        "string(NULL) AS author_country",
    )
    key_exprs = ("id AS book_id", "id AS book_key")
    gold.books.append(
        spark.range(1_000).selectExpr(*key_exprs, "'Poetry' AS genre", *author_exprs)
    )
    key_exprs = (
        "1L AS customer_id",
        "id AS customer_key",
        "timestamp(id) AS valid_from",
    )
    versions = spark.range(2).selectExpr(
        *key_exprs, "'Ann' AS full_name", "'RETAIL' AS segment"
    )
    gold.customers.table.append(versions)
    gold.dates.append(
        spark.sql("SELECT 20250601 AS date_key, date'2025-06-01' AS full_date")
    )
    lines = spark.range(100_000).selectExpr(
        "id AS order_item_id",
        "id DIV 2 AS order_id",
        "id % 1000 AS book_key",
        "bigint(id % 100 = 0) AS customer_key",
        "20250601 AS date_key",
        "'PAID' AS order_status",
        "1 AS quantity",
        "2.00 AS line_total",
    )
    gold.lines.append(lines)

    rows = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: rows.extend(build_sales_summaries(gold).collect())
        )
        < 6_000_000
    )
    totals = {(row.report == "author", *row[3:]) for row in rows}
    assert totals == {
        (True, 200, 100, 100, 100),
        (False, 200_000, 100_000, 100_000, 50_000),
    }
    assert len(rows) == 1_005
