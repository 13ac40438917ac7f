"""Game recommendations using item-based collaborative filtering.

A game's score for a device is the sum of its affinities to the games that the device uses, plus a
small popularity term. Affinities are kept only for each game's nearest neighbours. All other games
are scored by popularity alone, so only the most popular need to be candidates. This gives the exact
top N without scoring the whole catalogue for every device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    desc,
    first,
    inline,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from screentally import defaults
from screentally.operators.frames import union_by_name
from screentally.operators.joins import dimension_join
from screentally.operators.ranking import top_n_per_group
from screentally.operators.similarity import find_similar_items
from screentally.plans.store.catalogue import game_packages
from screentally.plans.store.events import get_app_events, filter_log_through_day
from screentally.rules import APP_START, DOWNLOAD, INSTALL
from screentally.sources.tables import load
from screentally.workspace import materialize

POPULARITY_WEIGHT = 0.01


def game_recommendations(
    log: DataFrame, games: DataFrame, cutoff: str, top_n: int = 10, neighbours: int = 20
) -> DataFrame:
    """Recommend to each device games used only by others, based on the log through ``cutoff``.

    ``neighbours`` is the number of most similar games kept for each game.
    """
    interactions = get_app_events(
        filter_log_through_day(log, cutoff), DOWNLOAD, INSTALL, APP_START
    ).select("mac", "apk")
    history = materialize(
        dimension_join(interactions.distinct(), games, ["apk"], "left_semi")
    )

    # Look up candidates by each game a device used, and by enough popularity ranks to fill top_n.
    game_keys = transform("used", lambda game: _candidate_key(game, lit(0)))
    ranks = sequence(lit(1), F.size("used") + top_n)
    rank_keys = transform(ranks, lambda rank: _candidate_key(lit(""), rank))
    candidate_keys = (
        history.groupBy("mac")
        .agg(collect_set("apk").alias("used"))
        .select("mac", inline(concat(game_keys, rank_keys)))
    )
    score = (F.sum("weight") + F.max("popularity")).cast("double")
    scores = (
        dimension_join(
            candidate_keys,
            _build_recommendation_model(history, neighbours),
            ["game", "rank"],
        )
        .groupBy("mac", "apk")
        .agg(score.alias("score"), count("is_own").alias("own"))
        .where(col("own") == 0)
    )
    recommendations = top_n_per_group(scores, ["mac"], [desc("score"), "apk"], top_n)
    return recommendations.select("mac", "place", "apk", "score")


def _build_recommendation_model(history: DataFrame, num_neighbours: int) -> DataFrame:
    """Map each join key to its candidate ``apk`` values, with ``weight`` and ``popularity``.

    Both are decimals, so their sums do not depend on summation order.
    """
    neighbours = find_similar_items(
        history.withColumnsRenamed({"mac": "member", "apk": "item"}),
        num_neighbours,
        _affinity,
    ).select(col("item").alias("game"), col("other").alias("apk"), "similarity")
    # An unpartitioned window is safe here: there is only one row per game in the catalogue.
    popularity_window = Window.orderBy(desc("count"), "apk")
    device_counts = history.groupBy("apk").count()
    ranked_games = device_counts.select(
        row_number().over(popularity_window).alias("rank"),
        "apk",
        (
            POPULARITY_WEIGHT * col("count") / first("count").over(popularity_window)
        ).alias("share"),
    )
    self_pairs = device_counts.select(
        col("apk").alias("game"), "apk", lit(True).alias("is_own")
    )
    score_terms = {"weight": zeroifnull("similarity"), "popularity": col("share")}
    return (
        union_by_name(neighbours, ranked_games.drop("share"), self_pairs)
        .fillna({"game": "", "rank": 0})
        .join(ranked_games.drop("rank"), "apk")
        .withColumns(
            {name: term.cast("decimal(18,12)") for name, term in score_terms.items()}
        )
        .select("game", "rank", "apk", "is_own", *score_terms)
    )


def _candidate_key(game: Column, rank: Column) -> Column:
    return struct(game.alias("game"), rank.alias("rank"))


def _affinity(shared: Column, size: Column, other_size: Column) -> Column:
    """Return an asymmetric cosine similarity that penalizes popular games half as strongly."""
    return shared / (sqrt(size) * F.pow(other_size, 0.25))


def run_game_recommendations(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.STORE_DAY,
    neighbours: int = 20,
) -> DataFrame:
    """Recommend to each device ten games that it has not used as of ``day``.

    Returns one row per ``mac`` and ``place``, for devices that have downloaded, installed or
    started any game. Each game contributes to the scores of its ``neighbours`` most similar games.
    """
    games = game_packages(load(spark, source, "app_info"), day)
    log = load(spark, source, "client_log")
    return game_recommendations(log, games, day, neighbours=neighbours)
