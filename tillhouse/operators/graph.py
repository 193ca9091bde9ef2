"""Iterative algorithms on an undirected graph, represented as one ``(node, other)`` row per edge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    SkewJoinSalter,
    lookup_join,
    get_shuffle_partitions,
)
from tillhouse.storage.scratch import checkpoint, materialize

CHECKPOINT_INTERVAL = 5

MIN_EDGES_PER_PARTITION = 100_000
"""Spark can't coalesce partitions that are cached across iterations, so a small graph starts with few partitions."""


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", *extra_cols
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``, labeling each connected component with the ID of one of its nodes.

    The graph is contracted until no edges remain: each node merges into the node with the lowest hash
    among itself and its neighbours (Bögeholz, Brand and Todor, ICDE 2020). Reseeding the hash at each step
    shrinks any graph by a constant factor on average, so even a long chain takes only O(log n) steps,
    each on fewer rows than the last. The merge mappings are then composed in reverse, smallest first.
    """
    mappings = [nodes.withColumn("merged", F.col("node"))]
    edges = checkpoint(edges.select("node", "other").filter("node <> other"))
    while not edges.isEmpty():
        hashed_endpoints = (
            f"struct(xxhash64({len(mappings)}, {endpoint}), {endpoint} AS id)"
            for endpoint in ("node", "other")
        )
        min_hash_node = F.expr(
            f"min(least({', '.join(hashed_endpoints)})).id AS merged"
        )
        mapping = materialize(
            _symmetrize_edges(edges).groupBy("node").agg(min_hash_node)
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, mapping, "node"), mapping, "other", keys_like=edges
        ).filter("node <> other")
        edges = checkpoint(
            contracted.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
    composed = reduce(
        lambda acc, earlier: _relabel_nodes(earlier, acc, "merged"), reversed(mappings)
    )
    return composed.withColumnRenamed("merged", "component")


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, column: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into."""
    joined = lookup_join(
        df,
        mapping.selectExpr(f"node AS {column}", "merged AS target"),
        column,
        "left",
        keys_like,
    )
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run a fixed number of PageRank iterations over edges with a ``weight`` and return ``(node, degree, score)``.

    Edges are partitioned once and cached, with those of high-degree nodes salted across all partitions.
    Each iteration shuffles only the scores.
    """
    directed_edges = _symmetrize_edges(checkpoint(edges), "weight")
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.expr("count(*) AS degree"), F.expr("sum(weight) AS strength")
        )
    )
    node_count, edge_count = nodes.selectExpr(
        "count(*)", "coalesce(sum(degree), 0)"
    ).first()
    uniform_score = 1 / max(node_count, 1)
    num_partitions = min(
        edge_count // MIN_EDGES_PER_PARTITION + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    (salter,) = SkewJoinSalter.for_joins(directed_edges, [["node"]])
    transitions = salter.spread(
        lookup_join(directed_edges, nodes, "node").selectExpr(
            "node", "other", "weight / strength AS share"
        )
    )
    transitions = transitions.repartition(num_partitions, *salter.join_keys).persist()
    score_agg = F.expr(
        f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(score * share) AS score"
    )
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    try:
        # Populate the cache first; until then the planner doesn't know its partitioning.
        transitions.count()
        for iteration in range(1, iterations + 1):
            contributions = transitions.join(
                salter.copy(scores).hint("shuffle_hash"), salter.join_keys
            )
            scores = contributions.groupBy(F.expr("other AS node")).agg(score_agg)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpoint(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "node").drop("strength")
