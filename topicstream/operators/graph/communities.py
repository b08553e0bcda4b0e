"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted to a single node, and the process repeats on the smaller graph. Only a subset of nodes,
selected by hash, may move in each round, to stop neighbours from repeatedly swapping communities.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.joins import join_lookup, with_group_aggregates
from topicstream.operators.pairs import symmetrise_pairs
from topicstream.sources.scratch import materialize, materialize_with_metrics

_MOVES_PER_LEVEL = 3
_MOVING_PERCENT = 65


def find_communities(edges: DataFrame, min_gain: float = 0.03) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``.

    ``edges`` must hold distinct undirected edges between ``first`` and ``second``. Stops after the
    first level that improves modularity by less than ``min_gain``.
    """
    arcs = symmetrise_pairs(edges).select(
        col("first").alias("node"),
        col("second").alias("neighbour"),
        lit(1).alias("weight"),
    )
    arcs, metrics = materialize_with_metrics(arcs, total=F.count("*"))
    total_weight = max(metrics["total"], 1)
    result = singletons = materialize(_init_singleton_communities(arcs))
    modularity = 0.0
    for level in count():
        assignments = singletons
        for move in range(_MOVES_PER_LEVEL):
            assignments = materialize(
                _move_nodes(
                    arcs,
                    assignments,
                    total_weight,
                    seed=level * _MOVES_PER_LEVEL + move,
                )
            )
        arcs, internal_metrics = materialize_with_metrics(
            _contract_graph(arcs, assignments),
            weight=F.sum(when(col("node") == col("neighbour"), col("weight"))),
        )
        singletons, expected_metrics = materialize_with_metrics(
            _init_singleton_communities(arcs),
            share=F.sum(F.pow(col("degree") / total_weight, 2)),
        )
        gain = (
            (internal_metrics["weight"] or 0) / total_weight
            - (expected_metrics["share"] or 0)
            - modularity
        )
        if gain > 0:
            result = _map_to_communities(result, "community", assignments)
        if gain < min_gain:
            return result
        modularity += gain


def _init_singleton_communities(arcs: DataFrame) -> DataFrame:
    degrees = arcs.groupBy("node").agg(F.sum("weight").alias("degree"))
    return degrees.withColumn("community", col("node"))


def _move_nodes(
    arcs: DataFrame, assignments: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Assign a subset of nodes to their highest-gain community, which may be their current one."""
    may_move = hash_bucket(100, "node", lit(seed)) < _MOVING_PERCENT
    outgoing_arcs = arcs.filter(may_move & (col("node") != col("neighbour")))
    with_volume = with_group_aggregates(
        assignments, "community", volume=F.sum("degree")
    ).drop("degree")
    neighbour_communities = join_lookup(
        outgoing_arcs, with_volume.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    candidates = (
        neighbour_communities.selectExpr(
            "node", "community", "volume", "weight", "false AS home"
        )
        .unionByName(with_volume.selectExpr("*", "0 AS weight", "true AS home"))
        .groupBy("node", "community", "volume")
        .agg(F.sum("weight").alias("weight"), bool_or("home").alias("home"))
    )
    volume_without_node = col("volume") - when(col("home"), col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_node / total_weight)
    return (
        join_lookup(candidates, assignments.select("node", "degree"), "node")
        .groupBy("node", "degree")
        .agg(F.max(struct(gain, "home", "community"))["community"].alias("community"))
    )


def _contract_graph(arcs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community to a single node. Its internal edges become a self-loop."""
    community_arcs = _map_to_communities(
        _map_to_communities(arcs, "node", assignments), "neighbour", assignments
    )
    return community_arcs.groupBy("node", "neighbour").agg(
        F.sum("weight").alias("weight")
    )


def _map_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace the node IDs in ``column`` with their community IDs."""
    mapping = assignments.select(
        col("node").alias(column), col("community").alias("_new")
    )
    return join_lookup(df, mapping, column).withColumn(column, col("_new")).drop("_new")
