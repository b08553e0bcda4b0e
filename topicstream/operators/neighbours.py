"""Approximate nearest neighbours by cosine similarity, in time linear in the number of vectors."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, size

from topicstream.functions.numbers import hash_bucket
from topicstream.operators.joins import join_lookup
from topicstream.operators.kernels.cosines import nearest_in_block
from topicstream.operators.ranking import top_per_group
from topicstream.sources.scratch import materialize_with_metrics

BLOCK_SIZE = 400


def nearest_neighbours(
    vectors: DataFrame, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return up to ``count`` rows per ``id`` with ``neighbour``, exact ``similarity`` and ``place``.

    ``vectors`` has ``id``, a non-zero vector as parallel arrays ``features`` and ``values``, and
    ``buckets``: blocking keys that similar vectors are likely to share. Vectors are compared within
    blocks of about ``block_size``. Small buckets share a block and large ones are salted across
    many, so skew (even a third of all vectors being equal) produces more blocks, not larger ones.
    """
    vectors, metrics = materialize_with_metrics(vectors, visits=F.sum(size("buckets")))
    block_count = max(1, math.ceil((metrics["visits"] or 0) / block_size))
    bucketed = vectors.select(
        "id", "features", "values", explode("buckets").alias("bucket")
    )
    split_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / block_size).alias("splits")
    )
    block_id = hash_bucket(
        block_count, "bucket", hash_bucket(col("splits"), "id", "bucket")
    )

    def search_block(block: pa.Table) -> pa.Table:
        return nearest_in_block(block, count)

    id_type = vectors.schema["id"].dataType.simpleString()
    candidates = (
        join_lookup(bucketed, split_counts, "bucket")
        .select("id", "features", "values", block_id.alias("block"))
        .groupBy("block")
        .applyInArrow(
            search_block, f"id {id_type}, neighbour {id_type}, similarity double"
        )
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(candidates, "id", [desc("similarity"), "neighbour"], count)
