import itertools

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from bindery.operators import features
from bindery.operators.clustering import ConvergenceError, fit_kmeans, nearest_centroid
from tests.comparison import assert_same_rows


def test_constant_columns_scale_to_zero_and_have_null_correlation(spark):
    df = spark.range(7).selectExpr("id", "0.1D AS same", "id = 0 AS alone")
    [stats] = features.compute_column_stats(df, "same")
    scaled_df = features.with_group_z_score(df, "alone", "same", "z")
    result_df = scaled_df.select(
        stats.unit_scaled("same"), stats.standardised("same"), "z"
    )
    assert_same_rows(result_df, [(0.0, 0.0, 0.0)] * 7)
    assert df.agg(features.correlation("id", "same")).first()[0] is None


def test_checked_finite_raises_on_nan(spark):
    df = spark.range(1).select(lit(float("nan")).alias("scaled"))
    with pytest.raises(SparkRuntimeException, match="scaled is not a finite number"):
        df.select(features.checked_finite("scaled")).collect()


def test_categories_are_indexed_in_code_point_order(spark, any_slicing):
    names = ["", " a", "B", "a", "é", "￮", "\U0001f4da"]
    df = spark.createDataFrame(
        [(name,) for name in [None, *names[::-1], "a"]], "name string"
    )
    assert_same_rows(
        features.index_categories(df, "name", "place"), zip(names, range(7))
    )


def compute_inertia(points, labels):
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in set(labels))
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def test_kmeans_matches_brute_force_optimum_on_small_input(spark):
    points = np.random.default_rng(6).normal(size=(8, 2))
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    cluster_col = nearest_centroid(["x", "y"], fit_kmeans(df, "x", ["x", "y"], 3))
    labels = np.array([label for (label,) in df.select(cluster_col).collect()])
    min_inertia = min(
        compute_inertia(points, np.array(assignment))
        for assignment in itertools.product(range(3), repeat=8)
    )
    assert compute_inertia(points, labels) == pytest.approx(min_inertia)


def test_kmeans_finds_small_distant_clusters_in_large_input(spark):
    centroid_sql = "CASE WHEN id < 100 THEN 9 WHEN id < 200 THEN -9 ELSE 0 END"
    df = spark.range(30_000).selectExpr(
        f"{centroid_sql} + randn(1) / 9 AS x", "randn(2) / 9 AS y"
    )
    centroids = fit_kmeans(df, "x", ["x", "y"], 3)
    assert np.array(centroids) == pytest.approx(
        np.array([[-9, 0], [0, 0], [9, 0]]), abs=0.05
    )
    assert np.array_equal(centroids, fit_kmeans(df.repartition(3), "x", ["x", "y"], 3))


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("bindery.operators.clustering.MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        fit_kmeans(spark.range(9).selectExpr("id", "double(id) AS x"), "id", ["x"], 2)
