"""k-means for a few standardised features, with results that are independent of partitioning.

A single random initialisation often converges to a poor local optimum, so many k-means++
initialisations run together. They share each pass over the data, and only centroids are collected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    inline,
    lit,
    log,
    min_by,
    nullif,
    xxhash64,
)

NUM_INITS = 20
MAX_PASSES = 200
CONVERGENCE_THRESHOLD = 0.01
# Floating-point sums vary with the order of addition; round to a precision that is stable.
ROUNDING_DIGITS = 9

Centroids = list[list[float]]


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the row's nearest centroid, breaking ties by lowest index."""
    return _argmin(_squared_distances(features, lit(centroids), len(centroids)))


def fit_kmeans(
    df: DataFrame, key_col: str, features: Sequence[str], k: int
) -> Centroids:
    """Return ``k`` centroids in ascending order, or fewer if there are fewer distinct points.

    Each initialisation runs Lloyd's algorithm until the fraction of reassigned rows is at most
    ``CONVERGENCE_THRESHOLD``. Seeds are sampled by hashing ``key_col``, which must be unique.
    """
    seeds = _init_centroids(df, key_col, features, k)
    active_inits = {init_id: (centroids, None) for init_id, centroids in seeds.items()}
    converged = []
    for _ in range(MAX_PASSES):
        for init_id, (cost, reassigned_fraction, means) in _run_lloyd_step(
            df, features, k, active_inits
        ).items():
            active_inits[init_id] = (means, active_inits[init_id][0])
            if reassigned_fraction <= CONVERGENCE_THRESHOLD:
                converged.append((cost, sorted(active_inits.pop(init_id)[0])))
        if not active_inits:
            return min(converged)[1] if converged else [[0.0] * len(features)]
    raise ConvergenceError(f"k-means did not settle in {MAX_PASSES} passes")


def _squared_distances(features: Sequence[str], centroids: Column, k: int) -> Column:
    """Return the row's squared distances to the first ``k`` centroids; null for missing ones."""

    def squared_distance(centroid: Column) -> Column:
        diffs = [col(name) - centroid[dim] for dim, name in enumerate(features)]
        return sum(diff * diff for diff in diffs)

    return array(*(squared_distance(get(centroids, index)) for index in range(k)))


def _argmin(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _replicate_per_init(
    df: DataFrame, inits: dict[int, tuple[Centroids, Centroids | None]]
) -> DataFrame:
    """Replicate each row per initialisation, attaching its current and previous centroids."""
    records = [
        {"start": init_id, "centres": current, "previous": previous}
        for init_id, (current, previous) in inits.items()
    ]
    schema = "array<struct<start int, centres array<array<double>>, previous array<array<double>>>>"
    return df.select("*", inline(from_json(lit(json.dumps(records)), schema)))


def _init_centroids(
    df: DataFrame, key_col: str, features: Sequence[str], k: int
) -> dict[int, Centroids]:
    """Sample k-means++ seeds, weighting points by squared distance to the nearest existing seed.

    Each draw selects the point with the smallest ratio of hash-based exponential variate to weight.
    """
    seeds = {init_id: [] for init_id in range(NUM_INITS)}
    for centroid_index in range(k):
        distance = array_min(_squared_distances(features, col("centres"), k))
        weight = nullif(coalesce(distance, lit(1.0)), lit(0.0))
        variate = -log(xxhash64(key_col, "start", lit(centroid_index)) / 2.0**64 + 0.5)
        replicated_df = _replicate_per_init(
            df, {init_id: (centroids, None) for init_id, centroids in seeds.items()}
        )
        sampled_point = min_by(array(*features), variate / weight).alias("point")
        for init_id, point in (
            replicated_df.groupBy("start").agg(sampled_point).dropna().collect()
        ):
            seeds[init_id].append(point)
    return {init_id: centroids for init_id, centroids in seeds.items() if centroids}


def _run_lloyd_step(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    inits: dict[int, tuple[Centroids, Centroids | None]],
) -> dict[int, tuple[float, float, Centroids]]:
    """Return each initialisation's mean squared distance, reassigned fraction and new centroids."""
    distances = col("centres")
    previous_distances = col("previous")
    distances_df = _replicate_per_init(df.select(*features), inits).withColumns(
        {
            name: _squared_distances(features, col(name), k)
            for name in ("centres", "previous")
        }
    )
    cluster_stats = distances_df.groupBy(
        "start", _argmin(distances).alias("cluster")
    ).agg(
        count("*").alias("size"),
        count_if(~_argmin(distances).eqNullSafe(_argmin(previous_distances))).alias(
            "moved"
        ),
        F.sum(array_min(distances)).alias("cost"),
        array(*(F.round(avg(name), ROUNDING_DIGITS) for name in features)).alias(
            "mean"
        ),
    )
    cluster_stats, results = sorted(cluster_stats.collect()), {}
    for init_id in inits:
        init_stats = [row for row in cluster_stats if row.start == init_id]
        size, reassigned, cost = (
            sum(row[name] for row in init_stats) for name in ("size", "moved", "cost")
        )
        results[init_id] = (
            round(cost / size, ROUNDING_DIGITS),
            reassigned / size,
            [row.mean for row in init_stats],
        )
    return results
