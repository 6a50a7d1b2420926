"""Cluster symbols by liquidity using k-means on spread, activity and price.

MLlib's k-means depends on how its input is partitioned and may leave a cluster empty. Here the
initial centroids come from a fixed-size grid summary of the symbols, and Lloyd's iterations then
run as aggregations until convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    transform,
)

from quotegauge.functions.numbers import clamp
from quotegauge.functions.prices import spread_level
from quotegauge.operators.quotes import filter_tradable
from quotegauge.session import truncate_lineage

FEATURES = ("spread_level", "activity", "price_level")

_AXES = range(len(FEATURES))
# Four cells per standard deviation, clamped to +/-4 standard deviations: at most 33**3 cells.
_CELLS_PER_SD = 4
_MAX_CELL_INDEX = 16
_N_RESTARTS = 20
_ITERATIONS_PER_RESTART = 25
# Differences below this are rounding noise.
_TOLERANCE = 1e-9


def _standardise_features(symbols: DataFrame) -> DataFrame:
    stats = symbols.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if (stddev or 0) > _TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    return symbols.withColumn("position", array(*z_scores))


def _centroid() -> Column:
    return array(*[avg(col("position")[axis]) for axis in _AXES]).alias("centroid")


def _init_centroids(symbols: DataFrame, k: int) -> list[list[float]]:
    """Return the best centroids of several k-means++ runs on cells weighted by symbol count."""
    cell = transform(
        "position", lambda z: clamp(floor(z * _CELLS_PER_SD), _MAX_CELL_INDEX)
    )
    cells = sorted(
        symbols.groupBy(cell).agg(_centroid(), count("*").alias("n")).collect()
    )
    if len(cells) <= k:
        return [row.centroid for row in cells]
    points = np.array([row.centroid for row in cells])
    weights = np.array([row.n for row in cells])
    rng = np.random.default_rng(0)

    def sq_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def run_kmeans() -> list[list[float]]:
        centroids, seed_weights = [], weights
        while len(centroids) < k:
            centroids.append(
                points[rng.choice(len(points), p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * sq_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            nearest = sq_distances(centroids).argmin(axis=1)
            masks = [nearest == index for index in np.unique(nearest)]
            centroids = [
                np.average(points[mask], 0, weights[mask]).tolist() for mask in masks
            ]
        return centroids

    runs = [run_kmeans() for _ in range(_N_RESTARTS)]
    return min(
        runs,
        key=lambda centroids: round(weights @ sq_distances(centroids).min(axis=1), 9),
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the nearest centroid's ``distance`` and ``index``."""
    candidates = []
    for index, centroid in enumerate(centroids):
        sq_dist = sum((col("position")[axis] - centroid[axis]) ** 2 for axis in _AXES)
        candidates.append(
            struct(sqrt(sq_dist).alias("distance"), lit(index).alias("index"))
        )
    return array_min(array(*candidates))


def _fit_centroids(
    symbols: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters at the farthest symbol."""
    while True:
        outlier = F.max(struct("nearest.distance", "position")).alias("outlier")
        assigned = symbols.withColumn("nearest", _nearest_centroid(centroids))
        clusters = assigned.groupBy("nearest.index").agg(_centroid(), outlier).collect()
        updated = sorted(cluster.centroid for cluster in clusters)
        farthest = max(cluster.outlier for cluster in clusters)
        if len(updated) < k and farthest.distance > _TOLERANCE:
            updated = sorted([*updated, farthest.position])
        elif len(updated) == len(centroids) and np.allclose(
            updated, centroids, rtol=0, atol=_TOLERANCE
        ):
            return centroids
        centroids = updated


def cluster_by_liquidity(quotes: DataFrame, k: int = 4) -> DataFrame:
    """Return each symbol's features and ``cluster_id``, numbered from tightest to widest spread.

    Features are standardised across symbols. There are fewer than ``k`` clusters only if there are
    fewer than ``k`` distinct feature vectors.
    """
    features = (
        filter_tradable(quotes)
        .groupBy("symbol")
        .agg(
            avg(spread_level()).alias("spread_level"),
            log(count("*")).alias("activity"),
            avg(log("bid_price")).alias("price_level"),
        )
    )
    symbols = _standardise_features(truncate_lineage(features))
    seeds = sorted(_init_centroids(symbols, k))
    cluster = (
        _nearest_centroid(_fit_centroids(symbols, seeds, k))["index"]
        if seeds
        else lit(0)
    )
    return symbols.select("symbol", *FEATURES, cluster.alias("cluster_id"))
