"""K-means with explicit initial centroids.

Spark's built-in estimator only supports randomized initialization. Meaningful initial centroids
make the result reproducible and keep cluster IDs stable across runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, least, struct

Centroid = Sequence[float]


def nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""

    def squared_distance(centroid: Centroid) -> str:
        diffs = (f"(`{name}` - {value!r}D)" for name, value in zip(features, centroid))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return least(
        *(
            expr(
                f"struct({squared_distance(centroid)} AS distance, {cluster} AS cluster)"
            )
            for cluster, centroid in enumerate(centroids)
        )
    )


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    initial_centroids: Sequence[Centroid],
    tolerance: float = 1e-3,
) -> list[Centroid]:
    """Run Lloyd's algorithm on two or more centroids until none moves more than ``tolerance``.

    Each iteration is one aggregation that returns a row per cluster. An empty cluster is reseeded
    with the point farthest from its assigned centroid. Every iteration reduces the sum of squared
    distances, so the loop terminates.
    """
    centroids = list(initial_centroids)
    while True:
        clusters = (
            points.withColumn("nearest", nearest_centroid(features, centroids))
            .groupBy("nearest.cluster")
            .agg(
                array(*map(avg, features)).alias("mean"),
                F.max(struct("nearest.distance", *features)).alias("farthest"),
            )
            .collect()
        )
        means = {row.cluster: row.mean for row in clusters}
        reseed_points = [
            point
            for distance, *point in sorted(r.farthest for r in clusters)
            if distance > 0
        ]
        new_centroids = [
            means.get(cluster) or (reseed_points.pop() if reseed_points else centroid)
            for cluster, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, centroids, new_centroids)) <= tolerance:
            return centroids
        centroids = new_centroids
