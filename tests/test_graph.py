"""Tests for graph and similarity operators against Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from screentally.operators import similarity
from screentally.operators.graph import (
    connected_components,
    find_nearest_sources,
    bipartite_components,
    page_rank,
)
from tests.support import assert_rows, create_df, list_scratch_tables


def make_chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    """Build ``(node, hub)`` edges for a chain of ``length + 1`` nodes; hubs reuse node IDs."""
    return [
        (f"{prefix}{n + offset:02}", f"{prefix}{n:02}")
        for n in range(length)
        for offset in (0, 1)
    ]


def compute_hop_distances(edges: list[tuple[str, str]], source: str) -> dict[str, int]:
    hops, frontier = {}, {source}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
        hubs = {hub for node, hub in edges if node in frontier}
        frontier = {node for node, hub in edges if hub in hubs} - set(hops)
    return hops


def test_nodes_that_share_hubs_form_components(spark):
    star_edges = [(f"visitor{n}", "shop") for n in range(12)] + [("a03", "shop")]
    edges = [
        *make_chain_edges("a", 9),
        *make_chain_edges("b", 2),
        *star_edges,
        ("alone", "hut"),
        ("alone", "shed"),
    ]
    rows = bipartite_components(
        create_df(spark, "node string, hub string", edges)
    ).collect()

    nodes_by_component = defaultdict(set)
    hub_counts = defaultdict(int)
    for row in rows:
        nodes_by_component[row.component].add(row.node)
        hub_counts[row.component] += row.anchored_hubs
    assert sorted(row.node for row in rows) == sorted({node for node, _ in edges})
    for label, members in nodes_by_component.items():
        assert members == set(compute_hop_distances(edges, label))
        assert hub_counts[label] == len({hub for node, hub in edges if node in members})


def test_components_handle_long_chain_and_skewed_hub_and_leave_one_scratch_table(spark):
    node_ids = random.Random(1).sample(range(1000), 400)
    edges = [
        *zip(node_ids, node_ids[1:]),
        *((2000, n) for n in range(1000, 1300)),
        (5000, 5000),
    ]
    tables_before = list_scratch_tables(spark)
    labels_df = connected_components(
        create_df(spark, "src int, dst int", edges), rows_per_shard=50
    )
    expected = [(n, min(node_ids)) for n in node_ids] + [
        (n, 1000) for n in (*range(1000, 1300), 2000)
    ]
    assert_rows(labels_df, [(node, label) for node, label in expected if node != label])
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_nearest_sources_break_ties_by_smallest_id(spark):
    edges = [
        *make_chain_edges("long", 30),
        *make_chain_edges("short", 4),
        *make_chain_edges("cut_off", 1),
        ("alone", "hut"),
    ]
    edges += [
        (node, f"set{n}") for n in range(40) for node in ("short03", f"visitor{n}")
    ]
    sources = ["long30", "long00", "long00", "short00", "alone", "unlinked"]
    actual_df = find_nearest_sources(
        create_df(spark, "node string, hub string", edges),
        create_df(spark, "node string", zip(sources)),
        rows_per_shard=10,
    )

    candidates = {node: [] for node, _ in edges}
    for source in candidates.keys() & sources:
        for node, hops in compute_hop_distances(edges, source).items():
            candidates[node].append((hops, source))
    assert_rows(
        actual_df,
        [
            (node, *min(paths, default=(None, None)))
            for node, paths in candidates.items()
        ],
    )


@pytest.mark.parametrize(("rows_per_shard", "tolerance"), [(20_000, 1e-10), (4, 1e-3)])
def test_page_rank_matches_exact_solution(spark, rows_per_shard, tolerance):
    damping = 0.85
    nodes = ["a", "b", "c", "dead_end", "unlinked"]
    edges = [
        ("a", "b", 3),
        ("a", "c", 1),
        ("b", "a", 2),
        ("b", "dead_end", 1),
        ("c", "b", 5),
    ]
    node_rows = [(None, node, 1) for node in nodes]
    edges_df = create_df(
        spark, "src string, dst string, weight bigint", edges + node_rows
    )
    scores = dict(page_rank(edges_df, damping, tolerance, rows_per_shard).collect())

    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    assert scores == pytest.approx(
        dict(zip(nodes, expected)), abs=tolerance / (1 - damping)
    )


@pytest.mark.parametrize("items_per_slice", [1, 4, similarity.ITEMS_PER_SLICE])
def test_similar_items_are_exact_with_high_degree_members_for_any_slice_size(
    spark, items_per_slice
):
    rng = random.Random(3)
    items = [f"app{n:02}" for n in range(30)]
    degrees = [30, 30, *range(7, 30)] + [1, 1, 2, 3] * 8
    interactions = [
        (m, item)
        for m, degree in enumerate(degrees)
        for item in rng.sample(items, degree)
    ]
    members_by_item = {
        item: {m for m, other in interactions if other == item} for item in items
    }

    expected = []
    for item, members in members_by_item.items():
        scored_pairs = [
            (
                item,
                other,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other, other_members in members_by_item.items()
            if other != item
        ]
        top_k = sorted(scored_pairs, key=lambda row: (-row[3], row[1]))[:4]
        expected += [(*row, rank) for rank, row in enumerate(top_k, 1)]
    df = create_df(
        spark,
        "member int, item string",
        [*interactions, *interactions[:9], (99, "unshared")],
    )
    assert_rows(
        similarity.find_similar_items(df, 4, items_per_slice=items_per_slice), expected
    )
