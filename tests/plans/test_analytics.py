"""Small analytics examples with hand-computed expected results. Employee names are fictional."""

from datetime import date
from decimal import Decimal

from bindery.plans.analytics import customer_value, hierarchies, orders
from tests.comparison import assert_same_rows, collect_rows
from tests.events import make_shop
from tests.tables import at, make_input_df


def sales(spark, *rows):
    """Build orders and one item per order from (customer, time, amount) rows; IDs start at 1."""
    numbered = list(enumerate(rows, 1))
    headers = [
        {"order_id": n, "customer_id": c, "placed_at": at(t)}
        for n, (c, t, _) in numbered
    ]
    items = [
        {"order_id": n, "price_each": Decimal(amount)} for n, (_, _, amount) in numbered
    ]
    shop = make_shop(spark, orders=headers, order_items=items)
    return shop.orders, shop.order_items


def test_tied_timestamps_share_running_total_in_range_frame_but_not_rows_frame(spark):
    times = ["09:00", "09:00", "09:05", "09:10", "09:10", "09:15"]
    sales_dfs = sales(
        spark, *((1, f"2025-05-01 {time}", 10 * n) for n, time in enumerate(times, 1))
    )
    totals = orders.compute_running_totals(*sales_dfs).orderBy("order_id").collect()
    assert [row.running_sum_rows for row in totals] == [10, 30, 60, 100, 150, 210]
    assert [row.running_sum_range for row in totals] == [30, 30, 60, 150, 150, 210]


def test_trailing_average_skips_days_without_sales(spark):
    daily_df = orders.compute_daily_revenue(
        *sales(spark, (1, "2025-01-01", 10), (1, "2025-03-01", 30))
    )
    assert_same_rows(
        daily_df, [(date(2025, 1, 1), 10, 10, 10.0), (date(2025, 3, 1), 30, 40, 20.0)]
    )


def test_recent_orders_include_order_exactly_thirty_days_before_latest(spark):
    times = ["2025-01-31", "2025-01-01", "2024-12-31 23:59:59.999999"]
    orders_df, _ = sales(spark, *((1, time, 1) for time in times))
    recent_df = orders.get_latest_order_lists(orders_df).where("list_name = 'recent'")
    assert_same_rows(recent_df.select("list_rank", "order_id"), [(1, 1), (2, 2)])


def test_cohort_retention_spans_year_boundary(spark):
    first_orders = [(customer, "2024-12-31 23:00", 1) for customer in (1, 2, 3)]
    orders_df, _ = sales(
        spark, *first_orders, (1, "2025-02-01", 1), (1, "2025-02-20", 1)
    )
    december = date(2024, 12, 1)
    expected = [(december, 0, 3, 3, 100), (december, 2, 1, 3, Decimal("33.33"))]
    assert_same_rows(customer_value.compute_cohort_retention(orders_df), expected)


def test_rfm_scores_put_larger_buckets_first_and_break_ties_by_customer_id(spark):
    sales_dfs = sales(spark, *((n, f"2025-01-0{n}", 100 - n) for n in range(1, 8)))
    scored_df = customer_value.with_rfm_scores(
        customer_value.compute_rfm_metrics(*sales_dfs)
    )
    scores = collect_rows(
        scored_df.orderBy("customer_id").select("r_score", "f_score", "m_score")
    )
    ascending_scores = (1, 1, 2, 2, 3, 4, 5)
    assert list(zip(*scores)) == [
        ascending_scores,
        ascending_scores,
        ascending_scores[::-1],
    ]


def test_null_manager_name_propagates_to_chain_but_not_totals(spark):
    columns = ("id", "manager_id", "name", "salary")
    reachable = [
        (1, None, "Ada", 9),
        (2, 1, "Bo", None),
        (3, 2, None, 4),
        (4, 3, "Cy", 2),
    ]
    unreachable = [(5, 5, "Self", 1), (6, 77, "Stray", 1)]
    employees_df = make_input_df(
        spark, "employees", [dict(zip(columns, row)) for row in reachable + unreachable]
    )
    report_df = hierarchies.build_management_chains(employees_df).drop("name", "salary")
    expected = [
        (1, 0, "Ada", 6),
        (2, 1, "Ada > Bo", 6),
        (3, 2, None, 2),
        (4, 3, None, None),
    ]
    assert_same_rows(report_df, expected)
