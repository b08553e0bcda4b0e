"""Repartition inputs that have too few splits to use every core."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from topicstream.sources.location import Location

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
_UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".zstd", ".deflate", ".lz4", ".snappy")


def repartition_if_needed(
    df: DataFrame, *unique_key: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition ``df`` across all cores if its input files yield too few splits.

    This happens with a few small or unsplittable files, and parsing and scoring a row cost far
    more than shuffling it. Other inputs are returned unchanged. Hash partitioning on a
    ``unique_key`` avoids the sort that round-robin partitioning needs to be deterministic.
    """
    spark = df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism * tasks_per_core
    files = [Location(spark, unquote(uri)) for uri in df.inputFiles()]
    if len(files) >= num_partitions or sum(map(_pieces, files)) >= num_partitions:
        return df
    return df.repartition(num_partitions, *unique_key)


def _pieces(file: Location) -> int:
    """Estimate the number of input splits for ``file``."""
    if file.name.endswith(_UNSPLITTABLE_SUFFIXES):
        return 1
    num_splits = math.ceil(file.size() / _MIN_SPLIT_BYTES)
    if num_splits > 1 and file.name.endswith(".parquet"):
        return min(num_splits, file.row_groups())
    return num_splits
