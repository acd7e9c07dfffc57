"""Tests comparing approximate aggregates and ML models with NumPy reference implementations."""

import numpy as np
import pytest

from bindery.operators.clustering import ConvergenceError
from bindery.plans.analytics.customer_value import rfm_clusters
from bindery.plans.exports.features import REG_PARAM, OrderLossModel, order_loss_model
from bindery.plans.exports.prices import approx_price_quartiles
from bindery.plans.exports.reading import read_exports
from bindery.sources.warehouse import Warehouse
from tests.tables import write_tables


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    prices_by_country = {}
    for country, price in (
        read_exports(spark, data_dir).select("country", "price_each").collect()
    ):
        if price is not None and np.isfinite(price):
            prices_by_country.setdefault(country, []).append(price)

    for country, count, *quartiles in approx_price_quartiles(spark, data_dir).collect():
        prices = np.array(prices_by_country.pop(country))
        assert count == len(prices) and quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in prices
            assert (prices < quartile).sum() <= (probability + 0.01) * count + 1
            assert (prices <= quartile).sum() >= (probability - 0.01) * count - 1
    assert not prices_by_country


def reference_loss_probabilities(orders):
    """Return probabilities from an L2-regularised logistic regression fit by Newton's method."""
    price = orders.price_each.to_numpy()
    quantity = orders.quantity.to_numpy(float)
    scaled = [
        (price - price.min()) / np.ptp(price),
        (quantity - quantity.mean()) / quantity.std(),
    ]
    indicators = [orders.country == name for name in orders.country.dropna().unique()]
    features = np.column_stack([np.ones(len(orders)), *scaled, *indicators])
    penalty = np.diag([0] + [2 * REG_PARAM * len(orders)] * (features.shape[1] - 1))

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (predicted - orders.is_lost) + penalty @ weights
        hessian = (features.T * predicted * (1 - predicted)) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return predicted


def test_loss_model_matches_reference_solution(spark, data_dir):
    predictions = order_loss_model(spark, data_dir).toArrow().to_pandas()
    expected = reference_loss_probabilities(predictions)
    assert predictions.loss_probability.to_numpy() == pytest.approx(expected, rel=0.002)


@pytest.mark.parametrize(
    ("statuses", "probability"),
    [(["paid"] * 2, 0), ([" Refunded"] * 2, 1), (["paid"] * 3 + ["cancelled"], 0.25)],
)
def test_saved_model_predicts_base_rate_when_features_are_constant(
    spark, tmp_path, statuses, probability
):
    rows = [
        {"order_id": 1, "status": status, "quantity": 2, "price_each": 5.0}
        for status in statuses
    ]
    target = str(tmp_path / "warehouse")
    order_loss_model(spark, write_tables(tmp_path, order_exports=rows), target)
    unseen_df = spark.sql(
        "SELECT 'Chile' AS country, 9 AS quantity, 1.0D AS price_each"
    )
    prediction = OrderLossModel.load(Warehouse(spark, target)).score(unseen_df).first()
    assert prediction.loss_probability == pytest.approx(probability)


def test_unconverged_model_is_not_saved(spark, odd_dir, warehouse, monkeypatch):
    monkeypatch.setattr("bindery.plans.exports.features._MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        order_loss_model(spark, odd_dir, warehouse.root)
    assert not Warehouse(spark, warehouse.root).files


def compute_squared_centroid_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def find_min_inertia(points, n_clusters, n_init=60):
    """Return the lowest inertia from ``n_init`` randomly initialised runs of Lloyd's algorithm."""

    def compute_inertia(seed):
        centroids = np.random.default_rng(seed).choice(
            points, n_clusters, replace=False
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = compute_squared_centroid_distances(
                points, distances.argmin(axis=1)
            )
        return distances.min(axis=1).sum()

    return min(map(compute_inertia, range(n_init)))


def test_rfm_clusters_have_near_optimal_inertia(spark, data_dir):
    customers = rfm_clusters(spark, data_dir).toArrow().to_pandas()
    features = customers[["recency_days", "frequency", "monetary"]].to_numpy(float)
    log_features = np.log1p(features.clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers.cluster.to_numpy()

    assert set(labels) == {0, 1, 2, 3, 4}
    distances = compute_squared_centroid_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 1.05 * find_min_inertia(
        points, 5
    )
