"""Approximate k-nearest neighbours for dense vectors by cosine similarity, with measured recall."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    lit,
    sequence,
)

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.kernels import cells
from topicstream.operators.kernels.bags import matrix_to_list_array
from topicstream.operators.ranking import top_per_group
from topicstream.operators.sampling import sample_by_hash
from topicstream.sources.scratch import materialize

_SAMPLE_ROWS = 1 << 15
_MAX_CELLS = 1 << 12


def nearest_by_cosine(
    vectors: DataFrame, count: int, recall: float = 0.95, tile_rows: int = 1 << 17
) -> DataFrame:
    """Return up to ``count`` neighbours per ``id`` as ``neighbour``, ``similarity`` and ``place``.

    Each ``vector`` is assigned to its nearest cells and compared with the other vectors in them. A
    fixed-size sample is used to fit the centroids and to estimate how many cells per vector are
    needed to reach the target ``recall``. A task loads a whole cell and slices it in memory, so a
    vector is shuffled once per assigned cell. Only cells with more than ``tile_rows`` rows are split
    into tiles, all of which are compared. Zero vectors have no direction and are excluded.
    """
    vectors = vectors.filter(exists("vector", lambda coordinate: coordinate != 0))
    num_vectors = vectors.count()
    sample = sample_by_hash(vectors, num_vectors, _SAMPLE_ROWS, "id").toArrow()
    sample_vectors = cells.normalise_vectors(sample) if len(sample) else np.ones((1, 1))
    centroids = cells.fit_centroids(
        sample_vectors, min(math.isqrt(num_vectors) // 2 + 1, _MAX_CELLS)
    )
    cells_per_vector = cells.cells_for_recall(sample_vectors, centroids, count, recall)

    @arrow_udf("array<bigint>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        unit_vectors = cells.normalise_vectors(pa.table({"vector": batch}))
        return matrix_to_list_array(
            cells.top_k_by_cosine(unit_vectors, centroids, cells_per_vector)[0].T
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return cells.nearest_in_tile(
            tile.filter(tile["asks"]), tile.filter(tile["listed"]), count
        )

    assignments = materialize(
        vectors.withColumn("cell", explode_outer(assign_cells("vector")))
    )
    part_counts = assignments.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("parts")
    )
    with_part_counts = assignments.join(broadcast(part_counts), "cell")
    own_part = hash_bucket(col("parts"), "id")
    other_part = col("other")
    tile_keys = array_distinct(
        array(array(own_part, other_part), array(other_part, own_part))
    )
    id_type = vectors.schema["id"].dataType.simpleString()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_vectors * cells_per_vector / tile_rows), parallelism
    )
    candidates = (
        with_part_counts.withColumn(
            "other", explode(sequence(lit(0), col("parts") - 1))
        )
        .withColumn("tile", explode(tile_keys))
        .withColumns(
            {"asks": col("tile")[0] == own_part, "listed": col("tile")[1] == own_part}
        )
        .select("cell", "tile", "id", "vector", "asks", "listed")
        .repartition(num_partitions, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(
            search_tile, f"id {id_type}, neighbour {id_type}, similarity double"
        )
        .repartition(num_partitions, "id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(candidates, "id", [desc("similarity"), "neighbour"], count)
