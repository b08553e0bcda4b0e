"""Resolve parent links to their roots by pointer doubling: depth d takes about log2(d) joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import materialize, materialize_with_metrics


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, ``depth`` and ``root_seen``.

    ``parents`` has one row per ``node`` with its ``parent``. A chain ends at a node with no parent,
    or at a parent missing from the input (``root_seen`` is then false). All three values are null
    for a chain that leads into a cycle.
    """
    is_root = col("parent").isNull()
    is_unresolved = col("root_seen").isNull()
    current = materialize(
        parents.select(
            "node",
            coalesce("parent", "node").alias("root"),
            (~is_root).cast("bigint").alias("depth"),
            when(is_root, True).alias("root_seen"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, current)
        resolved.append(current.filter(~is_unresolved))
        current, metrics = materialize_with_metrics(
            _jump_pointers(current.filter(is_unresolved), all_nodes),
            moved=count("*"),
            ended=count("root_seen"),
        )
        # Each step resolves the shortest remaining chain, so if none resolves the rest are cyclic.
        if metrics["ended"] in (0, metrics["moved"]):
            break
    return reduce(DataFrame.unionByName, resolved, current).withColumns(
        {name: when(~is_unresolved, col(name)) for name in ("root", "depth")}
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to the node its current ancestor points to."""
    ancestors = all_nodes.select(
        col("node").alias("root"), struct("root", "depth", "root_seen").alias("above")
    )
    ancestor_exists = col("above").isNotNull()
    return join_lookup(unresolved, ancestors, "root", "left").select(
        "node",
        coalesce("above.root", "root").alias("root"),
        (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
        when(ancestor_exists, col("above.root_seen"))
        .otherwise(False)
        .alias("root_seen"),
    )
