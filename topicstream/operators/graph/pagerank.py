"""Weighted PageRank on many graphs at once.

In each iteration, teleportation and dangling nodes add the same mass to every node of a graph. A
node's final rank is therefore the sum, over all iterations, of that teleport mass times the value
the remaining steps propagate to the node from an all-ones vector. Propagation needs no graph-wide
aggregation, so each step is one join and one shuffle. The teleport masses are computed afterwards
from one row per graph.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from topicstream.operators.joins import join_lookup
from topicstream.session import changed_settings
from topicstream.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 5
_NODE_KEY = ["graph", "node"]


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_task: int = 250_000,
) -> DataFrame:
    """Return ``graph``, ``node`` and ``rank`` after exactly ``iterations`` PageRank steps.

    ``edges`` has ``graph``, integer ``source`` and ``target``, and a positive ``weight``. Ranks
    start uniform and sum to 1 per graph. Dangling nodes distribute their rank across their graph.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    endpoints = edges.select(*_NODE_KEY, "weight").union(
        edges.select("graph", "target", lit(None))
    )
    out_edge_aggs = [F.sum("weight").alias("outgoing"), count("weight").alias("edges")]
    is_hub = col("edges") > edges_per_task
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy(_NODE_KEY).agg(*out_edge_aggs),
        edges=F.sum("edges"),
        hubs=count_if(is_hub),
    )
    num_partitions = max(math.ceil((metrics["edges"] or 0) / edges_per_task), 2)
    # There are fewer hubs than partitions, so they are safe to broadcast.
    hubs = broadcast(nodes.filter(is_hub)) if metrics["hubs"] else None
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with changed_settings(edges.sparkSession, shuffle_conf):
        walks = _walk(nodes, edges, hubs, iterations, damping)

    mass_by_step = walks.groupBy("graph", "step").agg(F.sum("value").alias("mass"))
    step_masses = sort_array(collect_list(struct("step", "mass")))["mass"].alias(
        "masses"
    )
    teleport_masses = posexplode(_teleport_masses(col("masses"), iterations)).alias(
        "step", "amount"
    )
    teleport_by_step = (
        mass_by_step.groupBy("graph").agg(step_masses).select("graph", teleport_masses)
    )
    by_node = join_lookup(walks, teleport_by_step, ["graph", "step"]).groupBy(_NODE_KEY)
    return by_node.agg(F.sum(col("value") * col("amount")).alias("rank"))


def _walk(
    nodes: DataFrame,
    edges: DataFrame,
    hubs: DataFrame | None,
    num_steps: int,
    damping: float,
) -> DataFrame:
    """Propagate an all-ones vector and return the ``value`` reaching each node at each ``step``.

    Edges are partitioned once, to match the per-step aggregation, and never reshuffled. Edges from
    ``hubs`` would overload a task, so they stay distributed and the hub values are broadcast.
    """
    non_hub_edges = edges if hubs is None else edges.join(hubs, _NODE_KEY, "anti")
    transitions = (
        materialize(non_hub_edges.join(nodes, _NODE_KEY))
        .repartition(*_NODE_KEY)
        .persist()
    )
    target = col("target").alias("node")
    incoming_value = F.sum(
        damping * col("value") * col("weight") / col("outgoing")
    ).alias("value")
    values = nodes.select(*_NODE_KEY, lit(1.0).alias("value"))
    checkpoints = [values.withColumn("step", lit(0))]
    pending = []
    try:
        for step in range(1, num_steps + 1):
            contributions = transitions.join(values.hint("shuffle_hash"), _NODE_KEY)
            if hubs is not None:
                hub_values = broadcast(values.join(hubs, _NODE_KEY))
                contributions = contributions.unionByName(
                    edges.join(hub_values, _NODE_KEY)
                )
            values = contributions.groupBy("graph", target).agg(incoming_value)
            pending.append(values.withColumn("step", lit(step)))
            # With hubs, each step reads the previous one twice, so checkpoint every step to keep
            # the query plan from doubling in size.
            if (
                hubs is not None
                or len(pending) == _STEPS_PER_CHECKPOINT
                or step == num_steps
            ):
                checkpoints.append(materialize(reduce(DataFrame.union, pending)))
                values, pending = (
                    checkpoints[-1].filter(col("step") == step).drop("step"),
                    [],
                )
    finally:
        transitions.unpersist()
    return reduce(DataFrame.union, checkpoints)


def _teleport_masses(step_masses: Column, iterations: int) -> Column:
    """Return the per-node teleport mass that makes ranks sum to 1 in each iteration, latest first.

    ``step_masses`` lists the total propagated mass after 0, 1, 2, ... steps, until the walks end.
    """

    def prepend_next_mass(teleport_masses: Column, _: Column) -> Column:
        propagated = transform(
            teleport_masses, lambda mass, i: mass * get(step_masses, i + 1)
        )
        residual = aggregate(propagated, lit(1.0), lambda acc, x: acc - zeroifnull(x))
        return array_prepend(teleport_masses, residual / step_masses[0])

    steps = sequence(lit(0), lit(iterations))
    return aggregate(steps, array().cast("array<double>"), prepend_next_mass)
