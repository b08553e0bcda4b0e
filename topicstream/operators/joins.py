"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from topicstream.sources.scratch import materialize, materialize_with_size

MAX_LOOKUP_BYTES = 64 << 20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, to ``lookup``.

    No broadcast is forced: Spark broadcasts a side whose measured size is under its threshold, and
    otherwise adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does
    this when the join has its own shuffle on both sides, not when it shares partitioning with an
    upstream or downstream aggregation. Adding a hash of the keys as an extra join key forces
    dedicated shuffles regardless of the surrounding plan.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal values need the same type to hash equally. A value that fails the cast can't match anyway.
    column_types = {field.name: field.dataType for field in df.schema.toNullable()}
    key_hash = xxhash64(*(col(key).try_cast(column_types[key]) for key in join_keys))
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def prepare_lookup(df: DataFrame, max_bytes: int = MAX_LOOKUP_BYTES) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits in ``max_bytes``, else sort-merge.

    Use this for joins to exploded arrays. Spark estimates their size as if they had not been
    exploded, and might broadcast them without a hint.
    """
    materialized, size_bytes = materialize_with_size(df)
    return materialized.hint("broadcast" if size_bytes <= max_bytes else "merge")


def with_group_aggregates(
    df: DataFrame, group_column: str, having: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would send a group to one task.

    Rows with a null ``group_column`` get nulls. ``df`` is read twice, so it should be cheap to read.

    ``having`` is an optional condition on the aggregates, and groups that fail it also get nulls.
    The remaining groups are materialized first, so Spark knows their size and can join without
    shuffling ``df`` when there are few of them.
    """
    aggregated = df.groupBy(group_column).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if having is not None:
        aggregated = materialize(aggregated.filter(having))
    return join_lookup(df, aggregated, group_column, "left").select(
        *df.columns, *aggregates
    )
