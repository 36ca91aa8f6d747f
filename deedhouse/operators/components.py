"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the nearby node with the lowest hash, shrinking the graph by a constant factor
regardless of topology. Even long paths therefore take O(log n) iterations, each on less data than the last. Only
aggregations and joins are used, so the edges of a high-degree node never have to fit in one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

# At or below this row count, processing in a single task is faster than setting up a shuffle.
ONE_TASK_ROWS = 20_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of a two-column undirected edge list, ignoring duplicates, self-loops and nulls.

    Return one row per linked `node` with its degree (`n_links`), `component` (the minimum node) and component `size`.
    """
    leader_mappings = []
    edges = _materialize_and_coalesce(_deduplicate_edges(pairs))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            _materialize_and_coalesce(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = _materialize_and_coalesce(_contract_graph(edges, leader_mappings[-1]))

    nodes, *later_mappings = leader_mappings
    if later_mappings:
        nodes = _propagate_leaders(
            _materialize_and_coalesce(
                reduce(_propagate_leaders, reversed(later_mappings))
            ),
            nodes,
        )
    components = nodes.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return nodes.join(_materialize_and_coalesce(components), "leader").select(
        "node", "n_links", "component", "size"
    )


def _materialize_and_coalesce(rows: DataFrame) -> DataFrame:
    materialized = materialize(rows)
    return (
        materialized.coalesce(1)
        if materialized.count() <= ONE_TASK_ROWS
        else materialized
    )


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").filter(col("a") != col("b"))
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the lowest-hash node within two hops as `leader`, which collapses a star in one iteration."""

    def hash_sort_key(node_column: str) -> Column:
        return struct(
            xxhash64(node_column, lit(seed)).alias("hash"),
            col(node_column).alias("node"),
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_min = symmetric_edges.groupBy("neighbour").agg(
        F.min(least(hash_sort_key("node"), hash_sort_key("neighbour"))).alias("lowest")
    )
    two_hop_candidates = join_groups(symmetric_edges, one_hop_min, ["neighbour"])
    return two_hop_candidates.groupBy("node").agg(
        F.min("lowest").node.alias("leader"), count("*").alias("n_links")
    )


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its leader, dropping self-loops and duplicates."""
    for endpoint in ("a", "b"):
        edges = edges.join(
            leaders.select(
                col("node").alias(endpoint), col("leader").alias(f"leader_{endpoint}")
            ),
            endpoint,
        )
    return _deduplicate_edges(edges.select("leader_a", "leader_b"))


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map nodes from an earlier iteration to their final leader. Leaders with no remaining edges are unchanged."""
    final_leaders = later.select(
        col("node").alias("leader"), col("leader").alias("final")
    )
    return (
        earlier.join(final_leaders, "leader", "left")
        .withColumn("leader", coalesce("final", "leader"))
        .drop("final")
    )
