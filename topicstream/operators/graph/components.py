"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length, and the number of edges never
increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import (
    MaterializationScope,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the ``first``-``second`` edges.

    A component is identified by its smallest node ID. Self-loops are ignored.
    """
    oriented_edges = edges.filter(col("first") != col("second")).select(
        greatest("first", "second").alias("high"), least("first", "second").alias("low")
    )
    scope = MaterializationScope()
    with scope.superseding():
        oriented_edges = materialize(oriented_edges)
    while True:
        with scope.superseding():
            oriented_edges, metrics = materialize_with_metrics(
                _small_star(_large_star(oriented_edges)), moved=bool_or("moved")
            )
        if not metrics["moved"]:
            break
    members = oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_not_min = col("low") != col("lowest")
    high = when(is_not_min, col("low")).otherwise(col("high"))
    return (
        join_lookup(edges, min_neighbours, "high")
        .groupBy(high.alias("high"), col("lowest").alias("low"))
        .agg(bool_or(col("moved") | is_not_min).alias("moved"))
    )
