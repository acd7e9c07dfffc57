from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from bindery.operators.ranking import exact_quantiles, ntile, top_n_per_group
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("count", [1, 2, 103])
def test_quantiles_interpolate_like_numpy(spark, any_slicing, count):
    rng = Random(count)
    values = [rng.choice([7.0, rng.uniform(-50, 50)]) for _ in range(count)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    expected = np.quantile(values, probabilities)
    assert exact_quantiles(df, "value", probabilities) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("count", [0, 3, 58])
def test_ntile_matches_native_window_function(spark, any_slicing, count):
    df = spark.range(count).selectExpr("nullif(id * 7 % 4, 0) AS value", "id")
    expected = df.select("id", F.ntile(5).over(Window.orderBy("value", "id")))
    assert_same_rows(df.select("id", ntile(df, 5, ["value", "id"])), expected)


def test_top_n_ranks_rows_within_each_group(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), ("a", 2), (None, 5)], "owner string, n int"
    )
    top_df = top_n_per_group(df, ["owner"], [desc("n")], 2, "rank")
    assert_same_rows(top_df, [("a", 3, 1), ("a", 2, 2), (None, 5, 1)])
