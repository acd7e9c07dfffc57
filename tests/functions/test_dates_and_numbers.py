import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from bindery.functions import columns, dates, numbers
from tests.functions.evaluation import assert_maps, evaluate
from tests.tables import at


def test_truncates_to_day_month_and_hour_in_utc(spark):
    timestamps = [at("2024-02-29 23:59:59.999999"), at("1969-12-31 23:59:59.5")]
    truncate_fns = (dates.utc_date, dates.utc_month, dates.utc_hour)
    days, months, hours = (
        evaluate(spark, fn, timestamps, "timestamp") for fn in truncate_fns
    )
    assert days == [date(2024, 2, 29), date(1969, 12, 31)]
    assert months == [date(2024, 2, 1), date(1969, 12, 1)]
    assert hours == [at("2024-02-29 23:00"), at("1969-12-31 23:00")]


def test_calendar_months_between_ignores_day_of_month(spark):
    cases = {date(2024, 12, 1): 0, date(2025, 1, 1): 1, date(2026, 12, 31): 24}
    start = lit(date(2024, 12, 31))
    assert_maps(
        spark, lambda end: dates.calendar_months_between(start, end), cases, "date"
    )


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    cases = {-1: at("1969-12-31 23:59:59.999"), 2**63 - 1: None}
    min_ms, max_ms = dates.EPOCH_MILLIS_RANGE
    cases |= {min_ms - 1: None, max_ms: at("9999-12-31 23:59:59.999"), max_ms + 1: None}
    assert_maps(spark, dates.from_epoch_millis, cases, "bigint")


def test_finite_returns_null_for_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_percentage_rounds_half_up(spark):
    cases = {800: Decimal("0.13"), 3: Decimal("33.33"), 1: Decimal("100.00")}
    assert_maps(spark, lambda total: numbers.percentage(lit(1), total), cases, "bigint")


def test_bucketize_includes_lower_bound_and_validates_label_count(spark):
    cases = {49.99: "low", 50.0: "mid", 150.0: "high", None: None}
    labels = ["low", "mid", "high"]
    assert_maps(
        spark,
        lambda price: columns.bucketize(price, [50, 150], labels),
        cases,
        "double",
    )
    with pytest.raises(ValueError, match="need 2 labels"):
        columns.bucketize("price", [50], labels)


def test_map_values_returns_null_without_exact_match(spark):
    cases = {"Poland": "PL", "poland": None, None: None}
    assert_maps(spark, lambda name: columns.map_values(name, {"Poland": "PL"}), cases)
