import pytest
from pyspark.sql.functions import lit

from bindery.plans.audits import stored_tables
from bindery.plans.entities import ENTITIES
from bindery.plans.star import amounts, gold, published, reports, reviews
from bindery.plans.star.duckdb_sql import EXACT_MONTHLY_BUYERS_SQL
from bindery.plans.star.model import Star
from bindery.sources.inputs import ShopTables, read_table, get_table_path
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.events import make_change_row, make_change_log, make_shop
from tests.shuffles import measure_shuffle_bytes


def assert_one_to_one(df, surrogate_key, natural_key):
    pairs = set(collect_rows(df.select(surrogate_key, natural_key)))
    surrogate_keys, natural_keys = map(set, zip(*pairs))
    assert None not in surrogate_keys and len(surrogate_keys) == len(
        natural_keys
    ) == len(pairs)


def assert_referential_integrity(fact_df, dimension, *columns):
    assert (
        fact_df.select(*columns).subtract(dimension.read().select(*columns)).isEmpty()
    )


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("star"))
    return gold.fact_order_line_refresh(spark, odd_dir, target), Warehouse(
        spark, target
    )


@pytest.mark.parametrize("copy", ["", "_insert_only", "_upserted"])
def test_fact_foreign_keys_exist_in_dimensions(refreshed, copy):
    _, warehouse = refreshed
    fact_df = warehouse.table(f"fact_order_line{copy}").read()
    assert_referential_integrity(
        fact_df, warehouse.table("dim_customer"), "customer_key", "customer_id"
    )
    assert_referential_integrity(
        fact_df, warehouse.table("dim_book"), "book_key", "book_id"
    )
    assert_referential_integrity(fact_df, warehouse.table("dim_date"), "date_key")
    assert_one_to_one(fact_df, "book_key", "book_id")


@pytest.mark.parametrize(
    ("side", "copy"), [("kept", "insert_only"), ("upserted", "upserted")]
)
def test_refresh_report_matches_insert_only_and_upserted_tables(refreshed, side, copy):
    report, warehouse = refreshed
    stored_df = warehouse.table(f"fact_order_line_{copy}").read()
    assert_same_rows(
        report.select("order_item_id", f"{side}_status", f"{side}_total"),
        stored_df.select("order_item_id", "order_status", "line_total"),
    )


def test_refresh_copies_fact_table_without_shuffling_it(
    spark, warehouse, configure, tmp_path
):
    shop = make_shop(spark)
    data_dir = str(tmp_path / "input")
    tables = {entity.table: entity.rows_in(shop) for entity in ENTITIES}
    ids_df = spark.range(100_000).selectExpr(
        "id AS order_item_id", "md5(string(id)) AS source_lsn"
    )
    tables["order_items"] = ids_df.crossJoin(shop.order_items.drop(*ids_df.columns))
    tables["wal_changes"] = make_change_log(
        spark, make_change_row(1, "order_items", quantity=3)
    )
    for name, df in tables.items():
        df.write.parquet(get_table_path(data_dir, name))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def refresh():
        results.append(gold.fact_order_line_refresh(spark, data_dir, warehouse.root))

    results = []
    assert measure_shuffle_bytes(spark, refresh) < 20_000_000
    outcomes = results[0].groupBy("outcome").count()
    assert_same_rows(outcomes, [("UNCHANGED", 99_999), ("UPDATED", 1)])


def test_reports_on_stored_star_match_reports_on_source_tables(
    spark, warehouse, odd_dir
):
    shop = ShopTables.read(spark, odd_dir)
    gold_layer = gold.Gold(warehouse)
    gold_layer.load(shop)
    assert_one_to_one(gold_layer.lines.read(), "customer_key", "customer_id")
    for build_report in (
        reports.genre_revenue,
        reports.quarterly_revenue,
        reports.customer_revenue,
    ):
        assert_same_rows(build_report(gold_layer.star()), build_report(Star.over(shop)))


@pytest.mark.parametrize("subject", ["genre", "author", "customer", "segment"])
def test_revenue_reports_are_sorted_descending(spark, odd_dir, subject):
    report = getattr(reports, f"revenue_by_{subject}")(spark, odd_dir)
    revenues = [row.revenue for row in report.collect()]
    assert revenues == sorted(revenues, reverse=True)


def test_books_reference_category_by_surrogate_key(spark, odd_dir, tmp_path):
    report = reports.category_month_snowflake(spark, odd_dir, str(tmp_path))
    assert_one_to_one(report, "category_key", "category_name")
    warehouse = Warehouse(spark, str(tmp_path))
    books = warehouse.table("dim_book_snowflake").read()
    assert_referential_integrity(books, warehouse.table("dim_category"), "category_key")


def test_lines_without_promotion_reference_default_dimension_row(
    spark, odd_dir, tmp_path
):
    fact_df = amounts.fact_order_items_amounts(spark, odd_dir, str(tmp_path))
    assert_one_to_one(fact_df, "promotion_key", "promotion_id")
    promotions = Warehouse(spark, str(tmp_path)).table("dim_promotion")
    assert_referential_integrity(
        fact_df, promotions, "promotion_key", "promotion_id", "promotion_name"
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approx_order_and_buyer_counts_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = sorted(collect_rows(run_sql(data_dir, EXACT_MONTHLY_BUYERS_SQL)))
    approx_rows = sorted(collect_rows(reports.approx_monthly_buyers(spark, data_dir)))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_approx_counts_for_large_groups_are_accurate_and_deterministic(spark):
    lines = spark.range(600_000).selectExpr(
        "id div 2 AS order_id",
        "id div 2 % 5000 AS customer_id",
        "1L AS book_id",
        "'PAID' AS order_status",
        "timestamp'2025-06-15' AS placed_at",
    )
    customers = spark.range(5_000).toDF("customer_id")
    books = spark.sql("SELECT 1L AS book_id, 'Poetry' AS genre")
    partitioned_dfs = (lines, lines.repartition(5), lines.coalesce(1))
    [row] = {
        reports.estimate_monthly_distinct_counts(Star(df, customers, books)).first()
        for df in partitioned_dfs
    }
    assert (row.approx_orders, row.approx_buyers) == pytest.approx(
        (300_000, 5_000), rel=0.03
    )


def test_orders_table_is_registered_in_catalog_and_rejects_second_target(
    spark, odd_dir, tmp_path
):
    result = published.managed_orders_table(
        spark, odd_dir, str(tmp_path / "one"), schema="shop"
    )
    assert_same_rows(spark.sql("SELECT * FROM shop.orders"), result)
    with pytest.raises(ValueError, match="exists already"):
        published.managed_orders_table(
            spark, odd_dir, str(tmp_path / "two"), schema="shop"
        )


def test_each_target_has_its_own_orders_table(spark, odd_dir, empty_dir, tmp_path):
    assert not published.managed_orders_table(
        spark, odd_dir, str(tmp_path / "one")
    ).isEmpty()
    assert published.managed_orders_table(
        spark, empty_dir, str(tmp_path / "two")
    ).isEmpty()
    schemas = spark.sql("SHOW SCHEMAS").collect()
    published.managed_orders_table(spark, empty_dir)
    assert spark.sql("SHOW SCHEMAS").collect() == schemas


def test_invalid_reviews_are_logged(spark, warehouse, odd_dir):
    submissions = read_table(spark, odd_dir, "book_reviews")
    reviews.load_reviews(warehouse, submissions)
    invalid_df = submissions.where(
        "customer_id IS NULL OR (rating BETWEEN 1 AND 5) IS NOT TRUE"
    )
    logged_ids = warehouse.table("quality_errors").read().select("row_id")
    assert_same_rows(logged_ids.distinct(), invalid_df.select("review_id").distinct())


def test_audits_share_one_error_log(spark, odd_dir, tmp_path):
    target = str(tmp_path)
    rule_violations = stored_tables.silver_rule_audit(spark, odd_dir, target)
    fk_violations = stored_tables.foreign_key_audit(spark, odd_dir, target)
    orphans = fk_violations.where("parent_state = 'MISSING'")
    duplicates = stored_tables.duplicate_business_keys(spark, odd_dir, target)
    expected = (
        rule_violations.select("source_table", "business_key", "error_type")
        .union(orphans.select("source_table", "business_key", lit("FK_NOT_FOUND")))
        .union(
            duplicates.select("source_table", "row_id", lit("DUPLICATE_BUSINESS_KEY"))
        )
    )
    error_log = Warehouse(spark, target).table("quality_errors").read()
    detailed_errors = error_log.where(
        "error_message <> '' AND contains(raw_payload, string(row_id))"
    )
    assert_same_rows(
        detailed_errors.select("source_table", "row_id", "error_type"), expected
    )
