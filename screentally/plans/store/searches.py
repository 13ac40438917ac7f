"""App store search keywords and the views and downloads attributed to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lower, trim, when

from screentally.functions.clock import SECOND, to_micros
from screentally.functions.ids import is_present, is_valid_device_id
from screentally.operators.frames import union_by_name
from screentally.operators.ranking import top_n_per_group
from screentally.operators.timeline import as_of_join
from screentally.plans.store.events import store_events
from screentally.rules import DOWNLOAD, EXPOSURE, SEARCH
from screentally.sources.tables import load
from screentally.workspace import materialize


def store_search_report(log: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Attribute each view and download to its device's latest search, and aggregate by keyword.

    Ties between searches with the same timestamp go to the keyword that sorts first.
    """
    valid_log = log.where(
        is_valid_device_id("mac") & col("event_time").isNotNull()
    ).withColumns(
        {
            "at": to_micros("event_time"),
            "keyword": trim(lower(col("payload")["keyword"])),
        }
    )
    searches = store_events(valid_log.where(is_present("keyword")), SEARCH)
    searches = materialize(searches.select("mac", "at", "keyword").distinct())
    deduped_searches = searches.groupBy("mac", "at").agg(
        F.min("keyword").alias("keyword")
    )

    downloaded_app = when(
        (col("event_name") == DOWNLOAD) & is_present("apk"), col("apk")
    )
    events = store_events(valid_log, EXPOSURE, DOWNLOAD).withColumn(
        "apk", downloaded_app
    )
    events = events.select("mac", "at", "event_name", "apk").distinct()
    joined = as_of_join(
        events, deduped_searches, ["mac"], "at", "searched_at", window_seconds * SECOND
    )
    attributed = materialize(joined.dropna(subset="keyword").drop("at").distinct())

    app_downloads = attributed.dropna(subset="apk").groupBy("keyword", "apk").count()
    facts = union_by_name(
        searches.groupBy("keyword", "mac").agg(count("at").alias("searches")),
        attributed.drop("apk").distinct(),
        top_n_per_group(app_downloads, ["keyword"], [desc("count"), "apk"], 1),
    )
    return facts.groupBy("keyword").agg(
        F.sum("searches").alias("searches"),
        count("searches").alias("devices"),
        count_if(col("event_name") == EXPOSURE).alias("viewed"),
        count_if(col("event_name") == DOWNLOAD).alias("downloaded"),
        F.max("apk").alias("top_apk"),
    )


def run_store_search_report(spark: SparkSession, source: str) -> DataFrame:
    """Report search volume and conversions to page views and downloads by keyword.

    One row per lowercased ``keyword``: its ``searches`` and ``devices``, the searches after which
    an app was ``viewed`` or ``downloaded`` within 30 minutes, and the ``top_apk`` by downloads.
    """
    return store_search_report(load(spark, source, "client_log"))
