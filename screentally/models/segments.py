"""Viewer segmentation: devices clustered by the time of day at which they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, floor, hour

from screentally.operators.clustering import fit_centroids, nearest_centroid
from screentally.plans.viewing.sessions import get_distinct_device_plays
from screentally.sources.tables import load
from screentally.workspace import materialize

DAY_PARTS = ("night", "morning", "afternoon", "evening")


def viewer_segments(plays: DataFrame) -> DataFrame:
    """Compute each device's share of plays per daypart and assign its ``segment``.

    Segment n is initialized with a one-hot centroid for the n-th daypart.
    """
    day_part = floor(hour("start_time") * len(DAY_PARTS) / 24)
    device_features = materialize(
        get_distinct_device_plays(plays)
        .groupBy("mac")
        .agg(
            count("dur").alias("vv"),
            *(
                avg((day_part == n).cast("int")).alias(name)
                for n, name in enumerate(DAY_PARTS)
            ),
        )
    )
    initial_centroids = [
        [float(name == part) for name in DAY_PARTS] for part in DAY_PARTS
    ]
    centroids = fit_centroids(device_features, DAY_PARTS, initial_centroids)
    return device_features.withColumn(
        "segment", nearest_centroid(DAY_PARTS, centroids)["cluster"]
    )


def run_viewer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster devices into four segments by the time of day at which they watch.

    Returns one row per upper-cased ``mac`` with its play count (``vv``), its share of plays in each
    six-hour daypart, and its ``segment`` from 0 through 3.
    """
    return viewer_segments(load(spark, source, "plays"))
