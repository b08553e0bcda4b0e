"""Range-partition a table into shards of nearly equal byte size using built-in Spark functions.

Records are ordered by a hash of their group and then of their id. A size-weighted sample of these
keys provides the boundaries of many small ranges. Range sizes are computed exactly, and oversized
ranges are resampled and split again. Each shard consists of consecutive ranges, so no task ever has
to hold or number the rows of a whole shard.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from topicstream.llm.bisection import binary_search_floor
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize, materialize_with_metrics

_KEY_TYPE = "struct<group: bigint, id: bigint, tie: bigint>"
_MIN_BIGINT = -(1 << 63)
_ROW_OVERHEAD_BYTES = 8
_TASK_BYTES = 256 << 20
_SAMPLES_PER_RANGE = 8
_MAX_ROUNDS = 4


class _SortKey(NamedTuple):
    """Range partitioning key. ``tie`` is a random salt that lets duplicate rows span ranges."""

    group: int
    id: int = _MIN_BIGINT
    tie: int = _MIN_BIGINT


def document_bytes(text: Column) -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return zeroifnull(octet_length(text)).cast("bigint") + _ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class RangeSharder:
    """Builds shards whose sizes are within one range (or one record, if larger) of the mean.

    A range holds up to ``2 / ranges_per_shard`` of a shard. Large tables get more ranges, up to
    ``max_ranges``. This bounds the data collected to the driver: a sample of eight keys per range.
    """

    shards: int
    seed: int = 0
    ranges_per_shard: int = 64
    max_ranges: int = 1 << 16

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= self.max_ranges:
            raise ValueError("there must be at least one shard, and a range for each")

    def shard_documents(self, docs: DataFrame) -> DataFrame:
        """Shard documents with :meth:`assign`, grouping those with identical text."""
        return self.assign(
            docs, F.col("text"), F.col("doc_id"), document_bytes(F.col("text"))
        )

    def assign(
        self, df: DataFrame, group_col: Column, id_col: Column, size_col: Column
    ) -> DataFrame:
        """Add each row's 0-based ``shard`` and ``slot``, its contiguous 0-based index in the shard.

        The result is partitioned and sorted in that order, for :func:`write_shards`.
        A group stays together unless it exceeds a range. Null is a valid group or id, and a null
        size counts as 0. Duplicate rows get separate slots. A record larger than a shard leaves
        other shards empty. All columns are kept, but any named shard or slot are overwritten.
        """
        key_cols = (group_col, id_col, monotonically_increasing_id())
        key = struct(*(xxhash64(lit(self.seed), col) for col in key_cols)).cast(
            _KEY_TYPE
        )
        keyed = df.select(
            key.alias("key"),
            zeroifnull(size_col).alias("size"),
            struct("*").alias("row"),
        )
        records, metrics = materialize_with_metrics(keyed, total=F.sum("size"))
        total_bytes = max(metrics["total"] or 0, 1)
        boundaries, range_stats = self._split(records, total_bytes)
        num_tasks = max(
            math.ceil(total_bytes / _TASK_BYTES), _get_shuffle_partitions(df)
        )
        assignments = _array_literal(
            list(self._place(range_stats, len(boundaries), total_bytes, num_tasks)),
            "array<struct<task: int, shard: int, first_slot: bigint>>",
        )
        range_window = Window.partitionBy("task", "range").orderBy("key")
        passthrough_cols = (
            name for name in df.columns if name.lower() not in ("shard", "slot")
        )
        return (
            records.withColumn("range", _range_index(F.col("key"), boundaries))
            .withColumn("place", get(assignments, "range"))
            .select("key", "row", "range", "place.*")
            .repartitionById(num_tasks, "task")
            .select(
                *(F.col("row")[name].alias(name) for name in passthrough_cols),
                "shard",
                (F.col("first_slot") + row_number().over(range_window) - 1).alias(
                    "slot"
                ),
            )
        )

    def _split(
        self, records: DataFrame, total_bytes: int
    ) -> tuple[list[_SortKey], list[Row]]:
        """Return each range's lower bound, and the byte and row counts of non-empty ranges."""
        desired_ranges = max(
            self.shards * self.ranges_per_shard, total_bytes / _TASK_BYTES
        )
        target_bytes = total_bytes / min(desired_ranges, self.max_ranges)
        key_stats = materialize(
            records.groupBy("key.group", "key.id").agg(
                F.sum("size").alias("bytes"), count("*").alias("rows")
            )
        )
        boundaries = [_SortKey(_MIN_BIGINT)]
        oversized = [0]
        for attempt in range(_MAX_ROUNDS):
            sample = _sample_keys(
                key_stats,
                boundaries,
                oversized,
                target_bytes / _SAMPLES_PER_RANGE,
                attempt,
            )
            boundaries = sorted({*boundaries, *_quantile_keys(sample, target_bytes)})
            range_stats = (
                records.groupBy(_range_index(F.col("key"), boundaries).alias("range"))
                .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
                .collect()
            )
            oversized = [
                r.range
                for r in range_stats
                if r.bytes > 2 * target_bytes and r.rows > 1
            ]
            if not oversized:
                break
        return boundaries, range_stats

    def _place(
        self, range_stats: list[Row], num_ranges: int, total_bytes: int, num_tasks: int
    ) -> Iterator[dict]:
        """Assign each range to the task and shard that contain its midpoint byte offset."""
        stats_by_range = {r.range: (r.bytes, r.rows) for r in range_stats}
        byte_offset, shard_row_counts = 0, [0] * self.shards
        for range_id in range(num_ranges):
            range_bytes, row_count = stats_by_range.get(range_id, (0, 0))
            task, shard = (
                min(
                    (2 * byte_offset + range_bytes) * num_parts // (2 * total_bytes),
                    num_parts - 1,
                )
                for num_parts in (num_tasks, self.shards)
            )
            yield {"task": task, "shard": shard, "first_slot": shard_row_counts[shard]}
            byte_offset += range_bytes
            shard_row_counts[shard] += row_count


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write rows with a ``shard`` and a ``slot`` to a new ``folder``, as Parquet under ``shard=N``.

    A shard can span several files, each sorted by slot; an empty shard has none. Returns the
    manifest: each ``file`` with its ``shard``, ``file_bytes``, ``rows``, ``first_slot`` and
    ``last_slot``. It is built from the written files and saved last, as JSON Lines in ``_manifest``.
    """
    spark = sharded_df.sparkSession
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    written_df = spark.read.schema("slot bigint, shard int").parquet(folder)
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    manifest = written_df.groupBy(
        "shard", file_name.alias("file"), file_size.alias("file_bytes")
    ).agg(
        count("*").alias("rows"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )
    manifest_path = (Location(spark, folder) / "_manifest").path
    manifest.write.json(manifest_path)
    return spark.read.schema(manifest.schema).json(manifest_path)


def _sample_keys(
    key_stats: DataFrame,
    boundaries: list[_SortKey],
    range_ids: list[int],
    bytes_per_sample: float,
    attempt: int,
) -> list[Row]:
    """Return a sorted sample of the given ranges, with about one key per ``bytes_per_sample``."""
    uniform_hash = xxhash64("group", "id", lit(attempt)) / 2.0**64 + 0.5
    key = struct("group", "id", lit(_MIN_BIGINT).alias("tie"))
    sampled_df = (
        key_stats.filter(uniform_hash * bytes_per_sample < F.col("bytes"))
        .withColumn("range", _range_index(key, boundaries))
        .filter(array_contains(_array_literal(range_ids, "array<int>"), F.col("range")))
        .select(
            "range",
            "group",
            "id",
            "rows",
            greatest("bytes", lit(bytes_per_sample)).alias("weight"),
        )
    )
    return sorted(sampled_df.collect())


def _quantile_keys(sample: list[Row], target_bytes: float) -> Iterator[_SortKey]:
    """Yield the boundary keys needed to keep each range within ``target_bytes``."""
    for _, range_sample in groupby(sample, lambda row: row.range):
        range_bytes = 0.0
        for key, weight in _iter_atomic_units(range_sample, target_bytes):
            if range_bytes + weight > target_bytes:
                yield key
                range_bytes = 0.0
            range_bytes += weight


def _iter_atomic_units(
    sample: Iterator[Row], target_bytes: float
) -> Iterator[tuple[_SortKey, float]]:
    """Yield each unsplittable unit's first key and size: a group, record or slice of duplicates."""
    for group, members in groupby(sample, lambda row: row.group):
        members = list(members)
        if (weight := sum(member.weight for member in members)) <= target_bytes:
            yield _SortKey(group), weight
            continue
        for member in members:
            num_splits = (
                math.ceil(member.weight / target_bytes) if member.rows > 1 else 1
            )
            for split_index in range(num_splits):
                salt = _MIN_BIGINT + (split_index << 64) // num_splits
                yield _SortKey(group, member.id, salt), member.weight / num_splits
            # Records after a large one may be too small to be sampled, so start a new range here.
            yield _SortKey(group, member.id, ~_MIN_BIGINT), 0.0


def _range_index(key: Column, boundaries: list[_SortKey]) -> Column:
    """Return the index of the last boundary that is less than or equal to ``key``."""
    boundary_array = _array_literal(
        [bound._asdict() for bound in boundaries], f"array<{_KEY_TYPE}>"
    )
    return binary_search_floor(boundary_array, key, len(boundaries))


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array as a single constant; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
