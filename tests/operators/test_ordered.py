from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lag, last, lead, row_number, zeroifnull

from bindery.operators import ordered
from bindery.operators.ordered import OrderedRows
from bindery.operators.slicing import MIN_SLICE_ROWS_SETTING, SliceBoundaries
from bindery.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.tables import at


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two hot keys (one null), many small groups, ties and null values."""
    choice = Random(1).choice
    days = [None, 1, 1, 2, 9]
    values = [
        (
            choice(["hot", "hot", None, f"g{n % 40}"]),
            choice(days),
            n,
            choice([None, None, n]),
        )
        for n in range(400)
    ]
    return materialize(
        spark.createDataFrame(values, "owner string, day int, id int, value int")
    )


@pytest.mark.parametrize("group", [["owner"], []], ids=["grouped", "global"])
def test_ordered_functions_match_native_window_functions(rows, group, any_slicing):
    result = OrderedRows.of(rows, group, ["day", "id"]).compute(
        number=ordered.RowNumber(),
        so_far=ordered.RunningSum("value"),
        before=ordered.Lag("value"),
        after=ordered.Lead("value"),
        final=ordered.LastValue("value"),
        last=ordered.RunningLast("value"),
        first=ordered.RunningFirst("value"),
        rest_of_day=ordered.RemainingSum("value", among=("day",)),
    )

    window = Window.partitionBy(*group).orderBy("day", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rest_of_day_window = window.partitionBy(*group, "day").rowsBetween(
        1, Window.unboundedFollowing
    )
    expected = rows.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        lag("value").over(window),
        lead("value").over(window),
        last("value").over(unbounded_window),
        last("value", ignorenulls=True).over(window),
        first("value", ignorenulls=True).over(window),
        zeroifnull(F.sum("value").over(rest_of_day_window)),
    )
    assert_same_rows(result.rows, expected)


def test_compute_after_where_uses_only_filtered_rows(rows, any_slicing):
    result = (
        OrderedRows.of(rows, ["owner"], ["id"])
        .compute(before=ordered.Lag("day"))
        .where(expr("before = 9 AND day = 1"))
        .compute(next_id=ordered.Lead("id"))
    )
    window = Window.partitionBy("owner").orderBy("id")
    filtered_df = rows.withColumn("before", lag("day").over(window)).where(
        "before = 9 AND day = 1"
    )
    assert_same_rows(
        result.rows, filtered_df.withColumn("next_id", lead("id").over(window))
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("double", [float("-inf"), -0.1, 1e-300, float("inf"), float("nan")]),
        ("string", ["", '"', "a\n", "￮", "\U0001f4da"]),
        (
            "timestamp",
            [at("1500-01-01"), at("2025-01-01"), at("2025-01-01 00:00:00.000001")],
        ),
        ("date", [date(1, 1, 1), date(9999, 12, 31)]),
        ("decimal(38,2)", [Decimal("-0.01"), Decimal("1e30")]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_slice_boundaries_preserve_sort_order_across_data_types(
    spark, configure, kind, values
):
    configure(MIN_SLICE_ROWS_SETTING, 3)
    sorted_values = [value for value in [None, *values] for _ in range(12)]
    df = spark.createDataFrame(
        list(enumerate(sorted_values, 1)), f"id long, value {kind}"
    )
    result = OrderedRows.of(materialize(df), [], ["value", "id"]).compute(
        n=ordered.RowNumber()
    )
    assert result.slicing.cut_count > len(values)
    assert result.rows.where("id <> n").count() == 0


def test_only_hot_key_is_split_across_slices(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 500, id div 100) AS owner", "id"
    )
    sliced_df = SliceBoundaries.of(df, ["owner"], ["id"]).assign(df, "slice")
    sizes_df = sliced_df.groupBy("owner", "slice").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 20_000
    assert_same_rows(
        sizes_df.groupBy("owner").count().where("count > 1").select("owner"), [(500,)]
    )


def test_tie_columns_must_be_prefix_of_sort_order(rows):
    with pytest.raises(ValueError, match="does not lead"):
        OrderedRows.of(rows, [], ["day", "id"]).compute(
            x=ordered.RemainingSum("value", ("id",))
        )
