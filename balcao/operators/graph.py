"""Algorithms on undirected graphs, represented as (`node`, `neighbour`) edge DataFrames.

Neighbours are only aggregated or joined, never collected, so high-degree nodes are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
)

from balcao.operators.joins import lookup, annotate_hot_keys
from balcao.operators.sizes import is_broadcastable_count
from balcao.sources.scratch import checkpoint_rows, stash

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the member
    of its neighbourhood with the lowest hash, with a new seed per iteration. Each iteration removes
    a constant fraction of the nodes, so even a long chain takes O(log n) iterations. The first one
    orders by node id instead, which immediately contracts a star centred on its smallest node.
    """
    remaining = stash(_symmetrize_edges(edges.select("node", "neighbour")))
    mappings = []
    while not remaining.isEmpty():
        candidates = (
            _random_rank(endpoint, len(mappings)) for endpoint in ("node", "neighbour")
        )
        representative = F.min(least(*candidates))["node"]
        mapping = stash(
            remaining.groupBy("node").agg(representative.alias("component"))
        )
        remaining = annotate_hot_keys(remaining, ["node", "neighbour"])
        relabelled = relabel(relabel(remaining, "node", mapping), "neighbour", mapping)
        remaining = stash(relabelled.filter("node != neighbour").distinct())
        mappings.append(mapping)

    components = mappings.pop() if mappings else remaining.toDF("node", "component")
    while mappings:
        components = relabel(
            annotate_hot_keys(mappings.pop(), ["component"]), "component", components
        )
    return components


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmapped nodes unchanged."""
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    relabelled = lookup(df, targets, column).withColumn(
        column, coalesce("_target", column)
    )
    return relabelled.select(*df.columns)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the `degree` and weighted PageRank `score` of each `node`. Scores sum to 1.

    Every edge must be listed once, with a positive `weight`.
    """
    directed_edges = stash(_symmetrize_edges(edges))
    nodes = checkpoint_rows(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    node_count = max(nodes.count(), 1)
    can_broadcast = is_broadcastable_count(edges.sparkSession, node_count)

    def join_on_node(df: DataFrame, node_values: DataFrame) -> DataFrame:
        return lookup(
            df,
            broadcast(node_values) if can_broadcast else node_values,
            "node",
            "inner",
        )

    transitions = checkpoint_rows(
        join_on_node(directed_edges, nodes).selectExpr(
            "node", "neighbour", "weight / strength share"
        )
    )
    if can_broadcast:
        # Scores are broadcast, so partitioning edges by destination avoids further shuffles.
        transitions = transitions.repartition("neighbour")
    else:
        transitions = annotate_hot_keys(transitions, ["node"])

    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    next_score = (1 - damping) / node_count + damping * F.sum(
        col("score") * col("share")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_on_node(transitions, scores)
            .groupBy("neighbour")
            .agg(next_score)
            .toDF("node", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = stash(scores)
    return join_on_node(nodes, scores).select("node", "degree", "score")


def _random_rank(column: str, seed: int) -> Column:
    rank = xxhash64(lit(seed), column) if seed else lit(0)
    return struct(rank.alias("rank"), col(column).alias("node"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    attribute_columns = [
        name for name in edges.columns if name not in ("node", "neighbour")
    ]
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        *attribute_columns,
    )
