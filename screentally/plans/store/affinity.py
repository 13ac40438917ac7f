"""App affinity based on co-installs and navigation between detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif

from screentally.functions.clock import SECOND, to_micros
from screentally.functions.numbers import sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.operators.graph import page_rank
from screentally.operators.similarity import find_similar_items
from screentally.operators.timeline import with_previous_value
from screentally.plans.store.events import get_app_events
from screentally.rules import EXPOSURE, INSTALL
from screentally.sources.tables import load
from screentally.workspace import materialize


def similar_apps(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each app's most similar apps by Jaccard similarity of their installing devices."""
    installs = get_app_events(log, INSTALL).withColumnsRenamed(
        {"mac": "member", "apk": "item"}
    )
    return find_similar_items(installs, top_n).select(
        col("item").alias("apk"),
        "place",
        col("other").alias("other_apk"),
        col("shared").alias("shared_devices"),
        "similarity",
    )


def app_browse_rank(
    log: DataFrame, gap_seconds: int = 1800, damping: float = 0.85
) -> DataFrame:
    """Rank apps by PageRank over devices' transitions between detail pages."""
    views = (
        get_app_events(log.dropna(subset="event_time"), EXPOSURE)
        .select("mac", to_micros("event_time").alias("at"), "apk")
        .distinct()
    )
    # A view not preceded by another app's page has a null src, which only adds the app as a node.
    edges = materialize(
        with_previous_value(views, "mac", "at", "apk", gap_seconds * SECOND)
        .groupBy(nullif("previous", "apk").alias("src"), col("apk").alias("dst"))
        .agg(count("at").alias("weight"))
    )
    transitions = edges.dropna(subset="src")
    metrics = union_by_name(
        page_rank(edges, damping),
        transitions.select("dst", "weight").toDF("node", "moves_in"),
        transitions.select("src", "weight").toDF("node", "moves_out"),
    )
    return metrics.groupBy(col("node").alias("apk")).agg(
        sum_or_zero("moves_in").alias("moves_in"),
        sum_or_zero("moves_out").alias("moves_out"),
        F.max("score").alias("score"),
    )


def run_similar_apps(spark: SparkSession, source: str) -> DataFrame:
    """Find the five most similar apps for each app, based on co-installs.

    One row per ``apk`` and rank (``place``). ``similarity`` is the Jaccard index:
    ``shared_devices`` divided by the number of devices that installed either app.
    """
    return similar_apps(load(spark, source, "client_log"))


def run_app_browse_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank apps by PageRank over the detail page navigation graph.

    One row per viewed ``apk`` with its transition counts (``moves_in``, ``moves_out``) and
    ``score``. A transition is a page change within 30 minutes. Scores sum to 1.
    """
    return app_browse_rank(load(spark, source, "client_log"))
