"""Algorithms on undirected, weighted graphs.

A graph is a materialized DataFrame of ``node``, ``neighbour`` and ``weight`` with each edge in both directions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.workspace import (
    fits_broadcast,
    materialize,
    release_materialized,
    repartition_across_cores,
)

HOPS_PER_JUMP = 4
ITERATIONS_PER_PLAN = 5


def build_undirected_graph(edges: DataFrame) -> DataFrame:
    """Build a graph from an edge list with three columns: source, destination and weight."""
    both_directions = "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    return materialize(
        edges.toDF("a", "b", "weight").selectExpr(both_directions, "weight")
    )


def compute_node_degrees(graph: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``strength`` (the sum of its edge weights)."""
    return graph.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("strength")
    )


def pagerank(graph: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return node degrees with the weighted PageRank ``score`` after ``iterations`` steps from uniform scores."""
    nodes = materialize(compute_node_degrees(graph))
    n_nodes = max(nodes.count(), 1)
    transition_prob = (F.col("weight") / F.col("strength")).alias("share")
    transitions = materialize(
        lookup_join(repartition_across_cores(graph), nodes, "node").select(
            "node", "neighbour", transition_prob
        )
    )
    # The scores are never larger than the nodes table, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(nodes)

    scores = checkpoint = nodes.select("node", F.lit(1 / n_nodes).alias("score"))
    next_score = (1 - damping) / n_nodes + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for iteration in range(1, iterations + 1):
        contributions = (
            transitions.join(F.broadcast(scores), "node")
            if can_broadcast
            else lookup_join(transitions, scores, "node")
        )
        scores = (
            contributions.groupBy("neighbour").agg(next_score).toDF("node", "score")
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            previous_checkpoint = checkpoint
            scores = materialize(scores)
            checkpoint = scores
            release_materialized(previous_checkpoint)
    return nodes.join(scores, "node")


def connected_components(graph: DataFrame) -> DataFrame:
    """Return node degrees with ``group`` (the smallest node in the connected component) and ``group_size``."""

    def select_smallest_neighbour(current_graph: DataFrame) -> DataFrame:
        return (
            current_graph.filter("neighbour < node")
            .groupBy("node")
            .agg(F.min("neighbour").alias("target"))
        )

    return _merge_until_converged(graph, select_smallest_neighbour)


def modularity_communities(graph: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return node degrees with ``group`` (the smallest node in the detected community) and ``group_size``.

    Uses greedy agglomeration (Clauset, Newman and Moore, 2004) with parallel merges: each community finds the
    neighbour with the largest positive modularity gain and merges into it if that neighbour has the higher strength.
    """
    total_weight = graph.agg(F.sum("weight")).first()[0] or 1

    def select_best_neighbour(current_graph: DataFrame) -> DataFrame:
        strengths = current_graph.groupBy("node").agg(F.sum("weight").cast("double"))
        edges = lookup_join(
            current_graph.filter("node != neighbour"),
            strengths.toDF("node", "own"),
            "node",
        )
        edges = lookup_join(edges, strengths.toDF("neighbour", "other"), "neighbour")
        gain = (
            F.col("weight") - resolution * F.col("own") * F.col("other") / total_weight
        )
        candidates = edges.withColumn("gain", gain).filter("gain > 0")
        best = candidates.groupBy("node", "own").agg(
            F.max(F.struct("gain", "other", "neighbour")).alias("best")
        )
        merges = best.filter(
            "best.other > own OR (best.other = own AND best.neighbour > node)"
        )
        return merges.select("node", F.col("best.neighbour").alias("target"))

    return _merge_until_converged(graph, select_best_neighbour)


def _merge_until_converged(
    graph: DataFrame, select_targets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Contract the graph by merging each ``node`` into its ``target`` until ``select_targets`` returns no rows.

    The targets must not form a cycle. Edges within a merged node become one self-loop, which preserves its strength.
    """
    mappings, current_graph = [], graph
    while not (targets := materialize(select_targets(current_graph))).isEmpty():
        mappings.append(_compress_paths(targets))
        remapped_edges = _remap_nodes(
            _remap_nodes(current_graph, "node", mappings[-1]), "neighbour", mappings[-1]
        )
        contracted = materialize(
            remapped_edges.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            )
        )
        if current_graph is not graph:
            release_materialized(current_graph)
        current_graph = contracted

    nodes = compute_node_degrees(graph).withColumn("root", F.col("node"))
    for mapping in mappings:
        nodes = _remap_nodes(nodes, "root", mapping)
    nodes = materialize(nodes)
    release_materialized(targets, *mappings, *([current_graph] if mappings else []))
    groups = nodes.groupBy("root").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return lookup_join(nodes, groups, "root").drop("root")


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, if it has one."""
    joined = lookup_join(
        df, mapping.select("node", "target").toDF(column, "_target"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _compress_paths(mapping: DataFrame) -> DataFrame:
    """Resolve each target to its root by pointer jumping. The number of rounds is logarithmic in the path length."""
    while True:
        compressed = mapping
        for _ in range(HOPS_PER_JUMP):
            compressed = _remap_nodes(
                compressed.withColumn("previous", F.col("target")), "target", mapping
            )
        previous_mapping = mapping
        mapping = materialize(compressed)
        release_materialized(previous_mapping)
        if mapping.filter("target != previous").isEmpty():
            return mapping
