"""Test the generic operators against plain Python, lowering thresholds to cover each code path."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, create_map, greatest, lit, spark_partition_id
from screentally.operators.clustering import fit_centroids
from screentally.operators.cumulative import count_rolling_distinct
from screentally.operators.frames import partition_finely, repeat_rows
from screentally.operators.funnel import compute_funnel_depth
from screentally.operators.intervals import merge_intervals, compute_peak_concurrency
from screentally.operators.joins import dimension_join, salted_join, splittable_join
from screentally.operators.ranking import with_quantile_scores
from screentally.operators.timeline import as_of_join, with_previous_value
from screentally.session import settings
from tests.support import (
    NO_AUTOMATIC_BROADCAST,
    assert_rows,
    create_df,
    get_physical_plan,
)

SKEWED_KEYS = ["busy", "busy", "busy", "quiet", "", None]
JOIN_STRATEGIES = {
    "measured broadcast": dimension_join,
    "too large to broadcast": lambda *args: dimension_join(*args, max_bytes=0),
    "splittable": splittable_join,
    "salted": lambda *args: salted_join(*args, rows_per_shard=5),
}


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("method", JOIN_STRATEGIES)
def test_join_strategy_matches_plain_join(spark, draw, method, how):
    facts = [(draw.choice(SKEWED_KEYS), draw.randrange(20)) for _ in range(80)]
    lookup = [("busy", 1), ("busy", 2), ("", 3), (None, 4), ("unused", 5)]
    input_dfs = create_df(spark, "key string, fact int", facts), create_df(
        spark, "key string, v int", lookup
    )
    matches = {
        key: [v for lookup_key, v in lookup if lookup_key == key is not None]
        for key in SKEWED_KEYS
    }
    expected = {
        "inner": [(*fact, v) for fact in facts for v in matches[fact[0]]],
        "left": [(*fact, v) for fact in facts for v in matches[fact[0]] or [None]],
        "left_semi": [fact for fact in facts if matches[fact[0]]],
        "left_anti": [fact for fact in facts if not matches[fact[0]]],
    }
    assert_rows(JOIN_STRATEGIES[method](*input_dfs, ["key"], how), expected[how])


def test_dimension_is_broadcast_only_within_size_limit(spark):
    fact_df = spark.range(1000)
    dim_df = spark.range(100)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "SortMergeJoin" not in get_physical_plan(
            dimension_join(fact_df, dim_df, ["id"])
        )
        assert "SortMergeJoin" in get_physical_plan(
            dimension_join(fact_df, dim_df, ["id"], max_bytes=100)
        )


def test_dimension_is_computed_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    dim_df = spark.range(100, numPartitions=1).mapInArrow(count_rows, "id bigint")
    assert dimension_join(spark.range(1000), dim_df, ["id"]).count() == 100
    assert row_counter.value == 100


def test_salted_join_spreads_hot_key_across_partitions(spark):
    columns = {"key": greatest("id", lit(8000)), "payload": create_map("id", "id")}
    fact_df = spark.range(16_000).withColumns(columns)
    lookup_df = spark.range(16_000).toDF("key")
    with settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_join(fact_df, lookup_df, ["key"], rows_per_shard=100)
        rows_per_partition = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(rows_per_partition.values()) == 16_000
    assert max(rows_per_partition.values()) < 4000


def test_rows_are_repeated_across_blocks(spark):
    df = create_df(
        spark, "key string, copies bigint", [("a", 7), (None, 3), ("b", 1), ("c", 0)]
    )
    assert_rows(repeat_rows(df, "copies", block=3), zip(["a"] * 7 + [None] * 3 + ["b"]))


@pytest.mark.parametrize(
    "width",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_partition_finely_scales_with_shuffle_partitions(spark, width):
    with settings(spark, {width: "21"}):
        assert partition_finely(spark.range(100), "id").rdd.getNumPartitions() == 3 * 21


def test_rolling_distinct_counts(spark, draw):
    start_date = date(2019, 12, 20)
    events = [
        (draw.randrange(9), start_date + timedelta(draw.randrange(25)))
        for _ in range(40)
    ]

    def count_keys(day, window_days):
        return len(
            {
                key
                for key, event_day in events
                if 0 <= (day - event_day).days < window_days
            }
        )

    calendar = [start_date + timedelta(offset) for offset in range(40)]
    counts_df = count_rolling_distinct(
        create_df(spark, "key int, day date", events), "key", "day", (1, 5), "uv"
    )
    expected = [
        (day, count_keys(day, 1), count_keys(day, 5))
        for day in calendar
        if count_keys(day, 5)
    ]
    assert_rows(counts_df.fillna(0), expected)


def test_quantile_scores_are_exact_across_buckets_and_equal_for_ties(spark, draw):
    amounts = [Decimal(draw.randrange(-200_000, 500_000)).scaleb(-2) for _ in range(40)]
    amounts += [Decimal("1000.00")] * 21
    df = create_df(spark, "amount decimal(18,2)", zip(amounts))
    assert_rows(
        with_quantile_scores(df, {"score": col("amount")}, levels=5),
        [
            (amount, 1 + 5 * sum(other < amount for other in amounts) // len(amounts))
            for amount in amounts
        ],
    )


def test_empty_cluster_centroid_moves_to_farthest_point(spark):
    points_df = create_df(spark, "x double", zip([0.0, 1.0, 9.0, 11.0]))
    assert fit_centroids(points_df, ["x"], [[0.0], [1000.0]]) == [[0.5], [10.0]]


class TestIntervals:
    SCHEMA = "key string, start bigint, end bigint, n bigint"

    @pytest.fixture
    def intervals(self, draw):
        starts = [draw.randrange(-300, 300, 2) for _ in range(90)]
        return [
            (draw.choice(SKEWED_KEYS), s, s + draw.choice([4, 4, 6, 20, 70]), 1)
            for s in starts
        ]

    @pytest.mark.parametrize("partitioned", [False, True])
    def test_merges_intervals_into_sessions(self, spark, intervals, partitioned):
        expected = []
        for key in set(SKEWED_KEYS):
            sessions: list[list[range]] = []
            for _, start, end, _ in sorted(row for row in intervals if row[0] == key):
                if not sessions or start - max(span.stop for span in sessions[-1]) > 10:
                    sessions.append([])
                sessions[-1].append(range(start, end))
            for spans in sessions:
                covered = set().union(*spans)
                expected.append(
                    (key, min(covered), max(covered) + 1, len(spans), len(covered))
                )
        df = create_df(spark, self.SCHEMA, intervals)
        merged_df = merge_intervals(
            df, "key", gap=10, grain=4, sums=["n"], partitioned=partitioned
        )
        assert_rows(merged_df, expected)

    @pytest.mark.parametrize("slot", [1, 5, 20])
    def test_peak_concurrency(self, spark, intervals, slot):
        concurrency = Counter(
            (key, t) for key, start, end, _ in intervals for t in range(start, end)
        )
        start_counts = Counter(
            (key, start // 20 * 20) for key, start, _, _ in intervals
        )
        assert_rows(
            compute_peak_concurrency(
                create_df(spark, self.SCHEMA, intervals), "key", period=20, slot=slot
            ),
            [
                (
                    key,
                    bucket,
                    start_counts[key, bucket],
                    max(concurrency[key, bucket + t] for t in range(20)),
                )
                for key, bucket in {(key, t // 20 * 20) for key, t in concurrency}
            ],
        )


class TestTimelines:
    def times(self, rng, count):
        return sorted(
            {
                (rng.choice(SKEWED_KEYS[:-1]), rng.randrange(-90, 90))
                for _ in range(count)
            }
        )

    @pytest.mark.parametrize("tolerance", [None, 0, 4])
    def test_as_of_join(self, spark, draw, tolerance):
        left = self.times(draw, 120) * 2
        right = self.times(draw, 70)
        lookback = 1000 if tolerance is None else tolerance
        input_dfs = (
            create_df(spark, "key string, at bigint", rows) for rows in (left, right)
        )

        def find_latest_match(key, time):
            return max(
                (t for k, t in right if k == key and 0 <= time - t <= lookback),
                default=None,
            )

        assert_rows(
            as_of_join(*input_dfs, ["key"], "at", "matched", tolerance),
            [(key, time, find_latest_match(key, time)) for key, time in left],
        )

    def test_finds_previous_value_across_time_buckets(self, spark, draw):
        events = sorted(
            {(*row, draw.choice("abc")) for row in self.times(draw, 150) * 2}
        )
        expected = [
            (
                key,
                time,
                value,
                prev_value if prev_key == key and time - prev_time <= 3 else None,
            )
            for (prev_key, prev_time, prev_value), (key, time, value) in zip(
                [(None, 0, 0), *events], events
            )
        ]
        df = create_df(spark, "key string, at bigint, value string", events)
        assert_rows(with_previous_value(df, "key", "at", "value", reach=3), expected)

    @pytest.mark.parametrize("slot", [1, 3, 5])
    @pytest.mark.parametrize("stages", ["abc", "abcd"])
    def test_funnel_depth_matches_longest_valid_sequence(
        self, spark, draw, stages, slot
    ):
        events = [
            (draw.randrange(90), draw.randrange(30), draw.choice(stages))
            for _ in range(999)
        ]

        def reaches_depth(key, depth):
            stage_times = (
                [t for k, t, kind in events if (k, kind) == (key, s)]
                for s in stages[:depth]
            )
            return any(
                list(seq) == sorted(seq) and seq[-1] - seq[0] <= 5
                for seq in product(*stage_times)
            )

        keys = {key for key, _, _ in events}
        depths = range(1, len(stages) + 1)
        expected = [
            (key, sum(reaches_depth(key, depth) for depth in depths)) for key in keys
        ]
        assert {depth for _, depth in expected} == {0, *depths}
        df = create_df(spark, "key int, at bigint, kind string", events)
        assert_rows(
            compute_funnel_depth(df, ["key"], "at", "kind", stages, 5, slot), expected
        )
