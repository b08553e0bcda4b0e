"""Exact co-occurrence sums, computed as a tiled matrix product.

A self-join would produce a row for every pair of members in every group. Instead, members are
hashed into tiles and each group becomes one list per tile. A task multiplies the lists of two tiles
and emits only sums. If it processes the whole tile, it also prunes sums that cannot be in the
result. A tile that may be too large for one task is split by group across several.

With very many members, each member of a small group would be alone in its tile. The pairs of such
groups are instead enumerated directly and pre-aggregated before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
)

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.joins import join_lookup, with_group_aggregates
from topicstream.operators.kernels.products import multiply_tile
from topicstream.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class TileLimits:
    """Tuning parameters for partitioning the matrix product. They do not affect the result."""

    min_members_per_tile: int = 256
    products_per_task: int = 4_000_000
    short_group: int = 0


def cooccurrence(
    df: DataFrame,
    group: str,
    member: str,
    value: str | None = None,
    copies: str | None = None,
    min_total: float = 0.0,
    best: int | None = None,
    limits: TileLimits = TileLimits(),
) -> DataFrame:
    """Sum the products of values for every pair of members that share a group.

    ``df`` has one row per ``group`` and ``member`` (a string or integer). Optional columns hold a
    positive ``value`` and the number of ``copies`` of the group; both default to 1. The
    result has ``first``, ``second`` and ``total``, with ``first < second`` and
    ``total >= min_total``. If ``best`` is set, a pair may be pruned unless it is in the top
    ``best`` of at least one of its members.
    """
    cells, metrics = materialize_with_metrics(
        df.select(group, member, value or lit(1), copies or lit(1)).toDF(
            "group", "member", "value", "copies"
        ),
        members=approx_count_distinct("member"),
        cells=count("*"),
    )
    cell_list = collect_list(
        struct("member", col("value").cast("double").alias("value"))
    )
    small_group_pairs = []
    split_small_groups = limits.short_group > 0
    if split_small_groups:
        is_large = col("size") > limits.short_group
        cells_with_size = materialize(
            with_group_aggregates(cells, "group", having=is_large, size=count("*"))
        )
        is_small = col("size").isNull() & col("group").isNotNull()
        repartitioned_df = _repartition_by_group(
            cells_with_size.filter(is_small), metrics["cells"], limits
        )
        small_groups = repartitioned_df.groupBy("group", "copies").agg(
            cell_list.alias("cells")
        )
        cells = cells_with_size.filter(is_large)
        small_group_pairs = [_pair_products_within_groups(small_groups)]
    tile = hash_bucket(
        _estimate_tile_count(cells, metrics["members"], limits), "member"
    )
    tile_lists = materialize(
        cells.groupBy("group", "copies", tile.alias("tile")).agg(
            cell_list.alias("cells")
        )
    )

    def multiply_tile_pair(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        left_tile, right_tile, num_tasks, _ = (part.as_py() for part in key)
        # Pruning is only safe when one task sees all groups of its tile, so its sums are final.
        pruning_args = (
            (min_total, best)
            if num_tasks == 1 and not split_small_groups
            else (0.0, None)
        )
        yield from multiply_tile(
            batches, left_tile == right_tile, *pruning_args
        ).to_batches()

    pair_cols = ["first", "second"]
    member_type = cells.schema["member"].dataType
    partial_sums = (
        _build_tile_tasks(tile_lists, limits)
        .groupBy("left_tile", "right_tile", "tasks", "task")
        .applyInArrow(multiply_tile_pair, "first string, second string, total double")
        .withColumns({name: col(name).cast(member_type) for name in pair_cols})
    )
    ordered_pair = [
        least(*pair_cols).alias("first"),
        greatest(*pair_cols).alias("second"),
    ]
    partial_sums = reduce(DataFrame.unionByName, small_group_pairs, partial_sums)
    totals = partial_sums.groupBy(*ordered_pair).agg(F.sum("total").alias("total"))
    return totals.filter(col("total") >= min_total)


def _repartition_by_group(
    cells: DataFrame, max_cells: int, limits: TileLimits
) -> DataFrame:
    """Repartition up to ``max_cells`` cells of small groups, sizing partitions by pair count.

    A task holds the sums of all pairs it generates. Spark would size partitions by input bytes,
    so narrower member values would result in more pairs per task.
    """
    max_pairs = max_cells * (limits.short_group - 1) / 2
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(
        max(parallelism, math.ceil(max_pairs / limits.products_per_task)), "group"
    )


def _pair_products_within_groups(groups: DataFrame) -> DataFrame:
    """Compute the pairwise products of ``cells`` within each small group."""
    return (
        groups.select("copies", "cells", posexplode("cells").alias("place", "left"))
        .select("copies", "left", explode(F.slice("cells", 1, "place")).alias("right"))
        .select(
            col("left.member").alias("first"),
            col("right.member").alias("second"),
            (col("copies") * col("left.value") * col("right.value")).alias("total"),
        )
    )


def _estimate_tile_count(cells: DataFrame, num_members: int, limits: TileLimits) -> int:
    """Choose a tile count so that the average tile pair fills half a task and all cores are used."""
    max_tiles = math.ceil(num_members / limits.min_members_per_tile)
    if max_tiles <= 1:
        return 1
    num_products = (
        cells.groupBy("group").count().agg(F.sum(F.pow("count", 2))).first()[0] or 0
    )
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return min(
        max_tiles,
        math.ceil(
            math.sqrt(2 * max(num_products / limits.products_per_task, parallelism))
        ),
    )


def _build_tile_tasks(tile_lists: DataFrame, limits: TileLimits) -> DataFrame:
    """Join each group's ``left`` and ``right`` lists per tile pair and assign them a ``task``."""
    lists_with_load = with_group_aggregates(
        tile_lists, "tile", load=F.sum(F.pow(size("cells"), 2))
    )
    left, right = (
        lists_with_load.withColumnsRenamed(
            {"cells": side, "tile": f"{side}_tile", "load": f"{side}_load"}
        )
        for side in ("left", "right")
    )
    tile_pairs = join_lookup(left, right.drop("copies"), "group").filter(
        "left_tile <= right_tile"
    )
    # Upper bound on the number of products in a tile pair, by the Cauchy-Schwarz inequality.
    max_products = sqrt(col("left_load") * col("right_load"))
    num_tasks = ceil(max_products / limits.products_per_task).alias("tasks")
    task_id = hash_bucket(num_tasks, "group").alias("task")
    return tile_pairs.select(
        "left_tile", "right_tile", num_tasks, task_id, "copies", "left", "right"
    )
