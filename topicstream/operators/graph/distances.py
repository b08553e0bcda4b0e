"""Multi-source breadth-first search."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import materialize, materialize_with_metrics

# Early frontiers are large and later ones small, so later iterations run more hops per query plan.
_INITIAL_STRIDE = 3
_MAX_STRIDE = 12
_MAX_VISITED_PARTS = 16


def find_nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its distance in ``hops`` from the nearest ``seed``.

    ``edges`` are directed from ``source`` to ``target``. ``seeds`` has one row per starting
    ``node``. Ties are broken by lowest seed ID.
    """
    forward_edges = edges.select(
        col("source").alias("node"), "target", lit(1).alias("length")
    )
    self_loops = edges.select(
        col("target").alias("node"), "target", lit(0).alias("length")
    )
    transitions = materialize(forward_edges.unionByName(self_loops).distinct())

    frontier = materialize(seeds.selectExpr("node", "0 AS hops", "node AS seed"))
    visited = [frontier]
    depth, stride = 0, _INITIAL_STRIDE
    while True:
        reached = frontier
        for hops in range(depth, depth + stride):
            reached = _expand_frontier(reached, transitions, hops)
        new_nodes = reached.join(reduce(DataFrame.unionByName, visited), "node", "anti")
        new_nodes, metrics = materialize_with_metrics(new_nodes, farthest=F.max("hops"))
        visited.append(new_nodes)
        depth = depth + stride
        stride = min(2 * stride, _MAX_STRIDE)
        if metrics["farthest"] != depth:
            return reduce(DataFrame.unionByName, visited)
        frontier = new_nodes.filter(col("hops") == depth)
        if len(visited) >= _MAX_VISITED_PARTS:
            visited = [materialize(reduce(DataFrame.unionByName, visited))]


def _expand_frontier(
    reached: DataFrame, transitions: DataFrame, hops: int
) -> DataFrame:
    """Extend the reached nodes with the successors of those at distance ``hops``."""
    route = struct((col("hops") + col("length")).alias("hops"), "seed")
    return (
        join_lookup(transitions, reached, "node")
        .filter((col("length") == 0) | (col("hops") == hops))
        .groupBy(col("target").alias("node"))
        .agg(F.min(route).alias("route"))
        .select("node", "route.*")
    )
