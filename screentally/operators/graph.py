"""Connected components, multi-source shortest paths and PageRank.

Each algorithm is a loop of joins and aggregations. Every few iterations it checkpoints its state to
shared storage, so recovering from a lost executor is cheap, and deletes the previous checkpoint.
Skewed keys (high-degree nodes) are detected once per stored edge set and salted in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from screentally.operators.frames import union_by_name
from screentally.operators.joins import (
    ROWS_PER_SHARD,
    find_skewed_keys,
    salted_join,
    join_with_skewed_keys,
)
from screentally.workspace import Scratch, materialize

ITERATIONS_PER_CHECKPOINT = 6
# Fraction of its score that the teleport node retains per iteration, which prevents oscillation.
_TELEPORT_SELF_LOOP_WEIGHT = 0.25


def connected_components(
    edges: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, which itself has no row.

    ``edges`` has the columns ``src`` and ``dst``, of any orderable type. Alternating large-star and
    small-star steps reconnect each node's larger and then smaller neighbours to the minimum of its
    neighbourhood, until only stars remain. Each step halves the length of a path (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014).
    """
    oriented_edges = edges.where(col("src") != col("dst")).select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    scratch = Scratch(edges.sparkSession)
    stars, edge_count = scratch.store_counted(oriented_edges.distinct())
    changed_count = edge_count
    while changed_count:
        endpoints = stars.select(explode(array("src", "dst")).alias("node"))
        skewed_keys = (
            find_skewed_keys(endpoints, ["node"], rows_per_shard)
            if edge_count > rows_per_shard
            else None
        )
        contracted, metrics = scratch.store_observed(
            _contract_stars(stars, skewed_keys),
            size=count("src"),
            moved=count_if("moved"),
        )
        scratch.release(stars)
        stars = contracted
        edge_count = metrics["size"]
        changed_count = metrics["moved"]
    return stars.select(col("src").alias("node"), col("dst").alias("component"))


def bipartite_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component, given distinct ``node``-``hub`` links.

    Nodes that share a hub are connected. Each hub is represented by its smallest node (its anchor),
    which gives one edge per link rather than one per node pair. Summing ``anchored_hubs`` gives a
    component's hub count.
    """
    anchors = links.groupBy("hub").agg(F.min("node").alias("dst"))
    edges = salted_join(links, anchors, ["hub"]).withColumnRenamed("node", "src")
    return (
        union_by_name(
            links.select("node"),
            anchors.toDF("hub", "node"),
            connected_components(edges),
        )
        .groupBy("node")
        .agg(
            count("hub").alias("anchored_hubs"),
            coalesce(F.min("component"), "node").alias("component"),
        )
    )


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return each linked ``node`` with its nearest source (``origin``) and distance in ``hops``.

    ``links`` holds distinct ``node``-``hub`` pairs, and nodes that share a hub are one hop apart.
    Ties are broken by the smallest source; both values are null if no source is reachable.

    The search traverses hubs via the nodes that link to more than one. Each node then takes the
    minimum over its hubs. The number of iterations grows with the longest distance found.
    """
    sources = sources.select("node", lit(0).alias("hops"), col("node").alias("origin"))
    source_hubs = (
        salted_join(links, sources.select("node").distinct(), ["node"])
        .groupBy(_vertex_id("hub").alias("vertex"))
        .agg(lit(1).alias("hops"), F.min("node").alias("origin"))
    )
    hub_distances = _shortest_paths(
        _build_hub_edges(links), source_hubs, rows_per_shard
    )
    node_hubs = links.select("node", _vertex_id("hub").alias("vertex"))
    candidate = when(col("origin").isNotNull(), struct("hops", "origin"))
    return (
        union_by_name(
            salted_join(node_hubs, hub_distances, ["vertex"], "left"), sources
        )
        .groupBy("node")
        .agg(F.min(candidate).alias("nearest"), count("vertex").alias("hubs"))
        .where(col("hubs") > 0)
        .select("node", "nearest.*")
    )


def page_rank(
    edges: DataFrame,
    damping: float,
    tolerance: float = 1e-10,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, iterating until convergence.

    ``edges`` has ``src``, ``dst`` and ``weight``. Every node must occur as a ``dst``; a row with a
    null ``src`` only declares its node. Teleport probability and the scores of dangling nodes are
    distributed uniformly through a virtual node, so an iteration needs no global sum.
    """
    with Scratch(edges.sparkSession) as scratch:
        transitions, edge_count = scratch.store_counted(
            _with_teleport_edges(edges, damping)
        )
        skewed_keys = _materialize_hubs(
            scratch, transitions, edge_count, rows_per_shard
        )
        scores = scratch.store(
            transitions.where("src.node IS NULL")
            .select("dst", "share")
            .toDF("src", "score")
        )
        delta = 1.0
        while delta > tolerance:
            previous_checkpoint = scores
            for _ in range(ITERATIONS_PER_CHECKPOINT):
                previous_scores = scores.select("src", "score")
                scores = (
                    join_with_skewed_keys(
                        transitions, previous_scores, ["src"], skewed_keys
                    )
                    .groupBy(col("dst").alias("src"))
                    .agg(
                        F.sum(col("share") * col("score")).alias("score"),
                        F.max(when(col("src") == col("dst"), col("score"))).alias(
                            "before"
                        ),
                    )
                )
            scores, metrics = scratch.store_observed(
                scores,
                change=F.sum(F.abs(col("score") - col("before"))),
                on_nodes=F.sum(when(col("src.node").isNotNull(), col("score"))),
            )
            scratch.release(previous_checkpoint)
            delta = metrics["change"] or 0.0
        normalized = scores.select(
            "src.node", (col("score") / metrics["on_nodes"]).alias("score")
        )
        return materialize(normalized.dropna(subset="node"))


def _contract_stars(edges: DataFrame, skewed_keys: DataFrame | None) -> DataFrame:
    """Apply one large-star and one small-star step to edges oriented so that ``src > dst``."""
    edges = edges.select("src", "dst")
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "lowest")
    large_star = join_with_skewed_keys(
        edges, min_neighbours, ["dst"], skewed_keys, "left"
    ).select(
        "src",
        coalesce("lowest", "dst").alias("dst"),
        col("lowest").isNotNull().alias("moved"),
    )
    min_neighbours = large_star.groupBy("src").agg(F.min("dst").alias("lowest"))
    is_rewired = col("dst") != col("lowest")
    return (
        join_with_skewed_keys(large_star, min_neighbours, ["src"], skewed_keys)
        .select(
            when(is_rewired, col("dst")).otherwise(col("src")).alias("src"),
            col("lowest").alias("dst"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("src", "dst")
        .agg(bool_or("moved").alias("moved"))
    )


def _materialize_hubs(
    scratch: Scratch, edges: DataFrame, edge_count: int, rows_per_shard: int
) -> DataFrame | None:
    """Materialize the skewed ``src`` keys of ``edges``, or return ``None`` if there are none."""
    if edge_count <= rows_per_shard:
        return None
    skewed_keys, key_count = scratch.store_counted(
        find_skewed_keys(edges, ["src"], rows_per_shard)
    )
    return skewed_keys if key_count else None


def _vertex_id(vertex_type: str, id_col: str | None = None) -> Column:
    """Prefix an ID with its vertex type, since hub and node IDs may collide."""
    return concat(lit(f"{vertex_type}:"), id_col or vertex_type)


def _build_hub_edges(links: DataFrame) -> DataFrame:
    """Build directed edges, weighted by ``length``, that connect hubs through shared nodes.

    A node with two hubs becomes an edge between them. One with more becomes an intermediate vertex.
    """
    nodes = links.groupBy("node").agg(
        count("hub").alias("hubs"),
        F.min("hub").alias("first"),
        F.max("hub").alias("last"),
    )

    def build_edge_pair(
        u: Column, v: Column, forward_length: int, reverse_length: int
    ) -> Column:
        directions = (u, v, forward_length), (v, u, reverse_length)
        edges = (
            struct(src.alias("src"), dst.alias("dst"), lit(length).alias("length"))
            for src, dst, length in directions
        )
        return inline(array(*edges))

    high_degree_links = salted_join(
        links, nodes.where("hubs > 2").select("node"), ["node"]
    )
    direct_edges = build_edge_pair(
        _vertex_id("hub", "first"), _vertex_id("hub", "last"), 1, 1
    )
    return union_by_name(
        nodes.where("hubs = 2").select(direct_edges),
        high_degree_links.select(
            build_edge_pair(_vertex_id("hub"), _vertex_id("node"), 0, 1)
        ),
    )


def _shortest_paths(
    edges: DataFrame, sources: DataFrame, rows_per_shard: int
) -> DataFrame:
    """Propagate ``hops`` and ``origin`` from ``sources`` by relaxing edges until convergence.

    Each batch of iterations starts only from the frontier: the vertices that improved in the last
    iteration of the previous batch.
    """
    best_path = F.min(struct("hops", "origin", "step")).alias("best")
    is_self_loop = col("src") == col("dst")
    with Scratch(edges.sparkSession) as scratch:
        self_loops = edges.select(
            "src", col("src").alias("dst"), lit(0).alias("length")
        )
        edges, edge_count = scratch.store_counted(
            union_by_name(edges, self_loops).distinct()
        )
        skewed_keys = _materialize_hubs(scratch, edges, edge_count, rows_per_shard)
        distances, frontier_size = scratch.store_counted(
            sources.withColumn("step", lit(0))
        )
        step = 0
        while frontier_size:
            reached = distances.where(col("step") == step)
            for step in range(step + 1, step + 1 + ITERATIONS_PER_CHECKPOINT):
                src_distances = reached.withColumnRenamed("vertex", "src")
                messages = join_with_skewed_keys(
                    edges, src_distances, ["src"], skewed_keys
                )
                candidates = messages.select(
                    col("dst").alias("vertex"),
                    (col("hops") + col("length")).alias("hops"),
                    "origin",
                    when(is_self_loop, col("step")).otherwise(step).alias("step"),
                )
                reached = (
                    candidates.groupBy("vertex")
                    .agg(best_path)
                    .select("vertex", "best.*")
                )
            new_distances, metrics = scratch.store_observed(
                union_by_name(distances, reached)
                .groupBy("vertex")
                .agg(best_path)
                .select("vertex", "best.*"),
                moving=count_if(col("step") == step),
            )
            scratch.release(distances)
            distances, frontier_size = new_distances, metrics["moving"]
        return materialize(distances.drop("step"))


def _with_teleport_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return the transition probability (``share``) from each ``src`` to each ``dst``.

    IDs are wrapped in a struct whose ``node`` field is null for the teleport node. Every node also
    has a self-loop, which makes its previous score available in the next iteration.
    """

    def transition(src: Column, dst: Column, probability: Column) -> Column:
        endpoints = struct(src.alias("node")).alias("src"), struct(
            dst.alias("node")
        ).alias("dst")
        return struct(*endpoints, probability.alias("share"))

    links = edges.dropna(subset="src")
    out_weights = (
        union_by_name(links, edges.select(col("dst").alias("src")))
        .groupBy("src")
        .agg(F.sum("weight").alias("total"))
    )
    node = col("src")
    teleport = lit(None).cast(edges.schema["dst"].dataType)
    link_transition = transition(
        node, col("dst"), damping * col("weight") / col("total")
    )
    teleport_transitions = array(
        transition(node, node, lit(0.0)),
        transition(
            node, teleport, when(col("total").isNull(), 1.0).otherwise(1 - damping)
        ),
        transition(
            teleport,
            node,
            lit((1 - _TELEPORT_SELF_LOOP_WEIGHT) / max(out_weights.count(), 1)),
        ),
    )
    return union_by_name(
        salted_join(links, out_weights, ["src"]).select(inline(array(link_transition))),
        out_weights.select(inline(teleport_transitions)),
        edges.sparkSession.range(1).select(
            inline(
                array(transition(teleport, teleport, lit(_TELEPORT_SELF_LOOP_WEIGHT)))
            )
        ),
    )
