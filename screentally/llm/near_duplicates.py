"""Near-duplicate detection using a similarity self-join on word shingles.

1. Compute each document's MinHash signature, and collapse exact duplicates (same normalized words).
2. Re-read only the texts that share an LSH forest node with another text.
3. Compare the leaves of each oversized node with a pivot leaf. This groups near duplicates into
   *pivot clusters* (the ``family`` column), whose internal pairs need no further comparison.
4. Compute exact similarities for all other pairs in each node, in tiles, so that a node of any size
   is distributed across tasks. Tasks count links and connect texts without emitting the pairs.
5. Weight each link by ``1 / recall`` at its similarity to estimate the total. While the estimated
   recall is below target, shorten the prefixes by one symbol and repeat step 4 on the new pairs.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from screentally.llm.lsh_forest import (
    LSHForestConfig,
    verify_candidate_pairs,
    near_pivots,
    sign,
)
from screentally.llm.rows import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    broadcast_if_small,
    map_slices,
    pack_rows,
    row_key,
    text_of,
    unpack_rows,
)
from screentally.operators.frames import union_by_name
from screentally.operators.graph import connected_components
from screentally.operators.joins import (
    find_skewed_keys,
    salted_join,
    join_with_skewed_keys,
)
from screentally.operators.ranking import top_n_per_group
from screentally.workspace import Scratch, materialize

logger = logging.getLogger(__name__)

_NODE_KEYS = ["tree", "prefix"]
_SIGNATURE_SCHEMA = f"key {KEY_TYPE}, wording binary, size int, paths array<bigint>"
_LINK_SCHEMA = f"key {KEY_TYPE}, root {KEY_TYPE}, partners bigint, links bigint, implied array<double>"


def with_duplicate_classes(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Add each document's ``class_id`` and its number of similar documents, ``n_links``.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``,
    or null if all its ids are null. Case, punctuation and whitespace are ignored. A text shorter
    than one shingle only matches texts with the same words, so all texts without words, including
    nulls, form one class. Duplicate rows are linked to each other.
    """
    classes = _find_duplicate_classes(documents, forest, count_links=True)
    joined = pack_rows(documents, row_key()).join(classes, "key", "left")
    class_id = nullif(coalesce("leader.id", "key.id"), lit(NULL_ID_SENTINEL))
    return unpack_rows(joined, class_id=class_id, n_links=zeroifnull("n_links"))


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per class, as defined by :func:`with_duplicate_classes`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content.
    """
    classes = _find_duplicate_classes(documents, forest, count_links=False)
    joined = pack_rows(documents, row_key()).join(classes, "key", "left")
    canonical = joined.where(col("leader").isNull() | (col("leader") == col("key")))
    has_duplicate_key = zeroifnull("rows") > 1
    if classes.where(has_duplicate_key).isEmpty():
        return unpack_rows(canonical)
    deduplicated = top_n_per_group(
        canonical.where(has_duplicate_key), ["key"], [xxhash64(to_json("row"))], 1
    )
    return unpack_rows(union_by_name(canonical.where(~has_duplicate_key), deduplicated))


def _find_duplicate_classes(
    documents: DataFrame, forest: LSHForestConfig, count_links: bool
) -> DataFrame:
    """Return each linked key with its canonical key (``leader``), ``n_links`` and ``rows`` count.

    If ``count_links`` is false, ``n_links`` also counts indirectly connected pivot cluster members.
    """
    doc_texts = documents.select(row_key(), text_of().alias("text"))
    with Scratch(documents.sparkSession) as scratch:
        with_size = doc_texts.withColumn("size", octet_length("text"))
        signatures = scratch.store(
            map_slices(with_size, partial(sign, forest), _SIGNATURE_SCHEMA)
        )
        representative = F.min(struct("key", "size", "paths"))
        distinct_texts = scratch.store(
            signatures.groupBy("wording")
            .agg(F.count("key").alias("copies"), representative.alias("one"))
            .select("wording", "copies", "one.*")
        )
        candidates, oversized_nodes = _fetch_candidate_texts(
            distinct_texts, doc_texts, forest, scratch
        )
        clusters = _cluster_by_pivot(
            candidates, oversized_nodes, forest, count_links, scratch
        )
        with_clusters = candidates.join(clusters.select("key", "root"), "key", "left")
        links = union_by_name(clusters, _find_links(with_clusters, forest, scratch))
        components = connected_components(
            links.select("key", "root").toDF("src", "dst")
        )
        text_classes = (
            union_by_name(
                distinct_texts.drop("paths"), links, components.toDF("key", "leader")
            )
            .groupBy("key")
            .agg(
                F.max("wording").alias("wording"),
                coalesce(F.max("leader"), "key").alias("leader"),
                (F.max("copies") - 1 + zeroifnull(F.sum("partners"))).alias("n_links"),
            )
            .where("n_links > 0")
            .drop("key")
        )
        skewed_keys = find_skewed_keys(distinct_texts, ["wording"], counted="copies")
        classes = (
            join_with_skewed_keys(
                signatures.select("key", "wording"),
                text_classes,
                ["wording"],
                skewed_keys,
            )
            .groupBy("key", "leader", "n_links")
            .agg(F.count("key").alias("rows"))
        )
        return broadcast_if_small(materialize(classes))


def _explode_leaves(
    texts: DataFrame, forest: LSHForestConfig, length: int, *columns: str
) -> DataFrame:
    """Return one row per text and ``tree``, with its ``path`` and ``length``-symbol ``prefix``."""
    leaves = texts.select(*columns, posexplode("paths").alias("tree", "path"))
    return leaves.withColumn("prefix", shiftright("path", forest.cut(length)))


def _filter_leaves_by_nodes(
    nodes: DataFrame, leaves: DataFrame, counted: str, *columns: str
) -> DataFrame:
    """Join leaves to ``nodes``, adding ``columns``; the leaf count ``counted`` identifies skew."""
    skewed_keys = find_skewed_keys(nodes, _NODE_KEYS, counted=counted)
    return join_with_skewed_keys(
        leaves, nodes.select(*_NODE_KEYS, *columns), _NODE_KEYS, skewed_keys
    )


def _fetch_candidate_texts(
    signatures: DataFrame,
    doc_texts: DataFrame,
    forest: LSHForestConfig,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame | None]:
    """Fetch the ``text`` of documents that share a node at the shortest searchable prefix length.

    Also returns the nodes with more than ``forest.crowd`` leaves, or None if there are none.
    """
    leaves = _explode_leaves(signatures, forest, forest.lengths()[-1], "key").drop(
        "path"
    )
    is_oversized = col("count") > forest.crowd
    nodes, metrics = scratch.store_observed(
        leaves.groupBy(*_NODE_KEYS).count().where("count > 1"),
        crowds=count_if(is_oversized),
    )
    candidate_leaves = _filter_leaves_by_nodes(nodes, leaves, "count")
    keys = broadcast_if_small(scratch.store(candidate_leaves.select("key").distinct()))
    candidate_texts = doc_texts.join(keys, "key", "left_semi").dropDuplicates(["key"])
    candidates = (
        signatures.drop("wording")
        .join(keys, "key", "left_semi")
        .join(candidate_texts, "key")
    )
    return scratch.store(candidates), (
        nodes.where(is_oversized) if metrics["crowds"] else None
    )


def _cluster_by_pivot(
    texts: DataFrame,
    crowds: DataFrame | None,
    forest: LSHForestConfig,
    count_links: bool,
    scratch: Scratch,
) -> DataFrame:
    """Assign each ``key`` near a pivot a cluster ``root``, counting other rows as ``partners``.

    Jaccard distance is a metric, so all texts within half the maximum distance of a pivot are
    linked to each other. If ``count_links`` is false, a cluster only needs to be connected through
    its pivots.
    """
    if crowds is None:
        return texts.select(
            "key", col("key").alias("root"), lit(0).alias("partners")
        ).limit(0)
    min_similarity = (1 + forest.threshold) / 2 if count_links else forest.threshold
    pairs = _with_pivots(texts, crowds, forest, scratch)
    matches = map_slices(
        pairs,
        partial(near_pivots, forest, min_similarity),
        f"key {KEY_TYPE}, root {KEY_TYPE}",
    )
    if not count_links:
        components = connected_components(matches.toDF("src", "dst")).toDF(
            "key", "root"
        )
        matches = components.withColumn("key", explode(array("key", "root")))
    roots = matches.groupBy("key").agg(F.min("root").alias("root"))
    members = scratch.store(roots.join(texts.select("key", "copies"), "key"))
    cluster_sizes = members.groupBy("root").agg(F.sum("copies").alias("total"))
    neighbor_count = (col("total") - col("copies")).alias("partners")
    return scratch.store(
        salted_join(members, cluster_sizes, ["root"]).select(
            "key", "root", neighbor_count
        )
    )


def _with_pivots(
    texts: DataFrame, crowds: DataFrame, forest: LSHForestConfig, scratch: Scratch
) -> DataFrame:
    """Pair each ``text`` in an oversized node with the ``root_text`` of its pivot (minimum key)."""
    leaves = _filter_leaves_by_nodes(
        crowds, _explode_leaves(texts, forest, forest.lengths()[-1], "key"), "count"
    )
    pivots = scratch.store(
        leaves.groupBy(*_NODE_KEYS).agg(
            F.min("key").alias("root"), F.count("key").alias("count")
        )
    )
    pairs = scratch.store(
        _filter_leaves_by_nodes(pivots, leaves, "count", "root")
        .select("key", "root")
        .distinct()
    )
    doc_texts = texts.select("key", "text")
    pivot_keys = broadcast_if_small(pivots.select("root"))
    pivot_texts = doc_texts.toDF("root", "root_text").join(
        pivot_keys, "root", "left_semi"
    )
    skewed_keys = find_skewed_keys(pairs, ["root"], forest.block_texts)
    return join_with_skewed_keys(
        pairs.join(doc_texts, "key"), pivot_texts, ["root"], skewed_keys
    )


def _find_links(
    texts: DataFrame, forest: LSHForestConfig, scratch: Scratch
) -> DataFrame:
    """Verify pairs at decreasing prefix lengths until the estimated recall reaches the target."""
    estimate_aggs = {
        str(n): F.sum(col("implied")[i]) for i, n in enumerate(forest.lengths())
    }
    visited_nodes = []
    link_dfs = []
    totals = Counter()
    for length in forest.lengths():
        split_nodes = _split_into_blocks(
            _find_candidate_nodes(texts, forest, length, visited_nodes),
            texts,
            forest,
            length,
        )
        nodes, node_metrics = scratch.store_observed(split_nodes, size=F.sum("sent"))
        num_tasks = max(math.ceil((node_metrics["size"] or 0) / forest.block_bytes), 1)
        verified = _verified(
            _assign_tiles(texts, nodes, forest, length), forest, length, num_tasks
        )
        links, link_metrics = scratch.store_observed(
            verified, links=F.sum("links"), **estimate_aggs
        )
        visited_nodes.append(nodes)
        link_dfs.append(links.select("key", "root", "partners"))
        totals.update({name: value or 0 for name, value in link_metrics.items()})
        # Assume one extra link at the threshold to avoid stopping early when few links are found.
        pseudocount = 1 / forest.recall(forest.threshold, length)
        recall = (totals["links"] + 1) / (totals[str(length)] + pseudocount)
        logger.info(
            "%d links at %d symbols, estimated recall %.7f",
            totals["links"],
            length,
            recall,
        )
        if recall >= forest.target_recall:
            break
    return union_by_name(*link_dfs)


def _find_candidate_nodes(
    texts: DataFrame,
    forest: LSHForestConfig,
    length: int,
    visited_nodes: list[DataFrame],
) -> DataFrame:
    """Find nodes with more than one leaf, along with the total ``size`` of their texts.

    Near duplicates collide in most trees, so only the first node per set of ``members`` is kept.
    """
    members = struct(
        F.count("key").alias("count"), bit_xor(xxhash64("key")).alias("digest")
    )
    nodes = (
        _explode_leaves(texts, forest, length, "key", "size")
        .groupBy(*_NODE_KEYS)
        .agg(
            members.alias("members"),
            F.sum("size").alias("size"),
            lit(length).alias("length"),
        )
        .where("members.count > 1")
    )
    first_node = min_by(
        struct("length", *_NODE_KEYS, "size"), struct(-col("length"), "tree")
    )
    return (
        union_by_name(nodes, *visited_nodes)
        .groupBy("members")
        .agg(first_node.alias("first"))
        .select("members", "first.*")
        .where(col("length") == length)
    )


def _split_into_blocks(
    nodes: DataFrame, texts: DataFrame, forest: LSHForestConfig, length: int
) -> DataFrame:
    """Split each node into ``settled`` blocks (its ``largest`` cluster) and ``open`` blocks.

    Settled blocks need no comparison with each other. ``sent`` is the total size in bytes of the
    node's tiles.
    """

    def count_blocks(count: Column, size: Column) -> Column:
        return ceil(greatest(count / forest.block_texts, size / forest.block_bytes))

    largest_clusters = (
        _explode_leaves(texts.dropna(subset="root"), forest, length, "root", "size")
        .groupBy(*_NODE_KEYS, "root")
        .agg(F.count("root").alias("count"), F.sum("size").alias("size"))
        .groupBy(*_NODE_KEYS)
        .agg(F.max(struct("count", "size", "root")).alias("family"))
    )
    cluster_rows = zeroifnull("family.count")
    cluster_bytes = zeroifnull("family.size")
    other_rows = col("members.count") - cluster_rows
    other_bytes = col("size") - cluster_bytes
    cluster_blocks = count_blocks(cluster_rows, cluster_bytes)
    other_blocks = count_blocks(other_rows, other_bytes)
    return nodes.join(largest_clusters, _NODE_KEYS, "left").select(
        *nodes.columns,
        col("family.root").alias("largest"),
        cluster_blocks.alias("settled"),
        other_blocks.alias("open"),
        (col("size") * other_blocks + other_bytes * cluster_blocks).alias("sent"),
    )


def _assign_tiles(
    texts: DataFrame, nodes: DataFrame, forest: LSHForestConfig, length: int
) -> DataFrame:
    """Assign each leaf to a block and replicate it to every tile that compares that block."""
    leaves = _explode_leaves(texts, forest, length, "key")
    candidate_leaves = _filter_leaves_by_nodes(
        nodes.where("open > 0"), leaves, "members.count", "largest", "settled", "open"
    )
    in_largest_cluster = col("root") == col("largest")
    key_hash = xxhash64("key")
    cluster_blocks = col("settled")
    other_blocks = col("open")
    cluster_block_id = other_blocks + pmod(key_hash, cluster_blocks)
    other_block_id = pmod(key_hash, other_blocks)
    num_tiles = when(in_largest_cluster, other_blocks).otherwise(
        other_blocks + cluster_blocks
    )
    return (
        candidate_leaves.join(texts.drop("size"), "key")
        .withColumn("family", xxhash64(coalesce("root", "key"), isnull("root")))
        .withColumn(
            "block",
            when(in_largest_cluster, cluster_block_id).otherwise(other_block_id),
        )
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("root", "largest", "settled", "open", "other")
    )


def _verified(
    tiles: DataFrame, forest: LSHForestConfig, length: int, tasks: int
) -> DataFrame:
    """Hash-partition the tiles into ``tasks`` groups and verify each group's candidate pairs."""
    task_id = pmod(xxhash64(*_NODE_KEYS, "low", "high"), lit(tasks))
    grouped = tiles.withColumn("task", task_id).groupBy("task")
    return grouped.applyInArrow(
        lambda leaves: verify_candidate_pairs(forest, length, leaves), _LINK_SCHEMA
    )
