"""Single-pass frequent item detection with bounded memory and shuffle size per task."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from topicstream.operators.kernels.summaries import summarise
from topicstream.sources.scratch import materialize_with_metrics


def frequent_items(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return the frequent strings in ``column`` as ``item``, ``estimate`` and ``total``.

    ``total`` is the number of non-null values. Every item with at least ``min_share * total``
    occurrences is returned, and none with fewer than ``(min_share - max_error) * total``. Estimates
    undercount by at most ``max_error * total``. These bounds hold for any input.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    num_counters = math.ceil(1 / max_error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from summarise(
            (batch.column(0) for batch in batches), num_counters
        ).to_batches()

    summaries = (
        df.select(column)
        .dropna()
        .mapInArrow(summarise_partition, "item string, count bigint")
    )
    merged, metrics = materialize_with_metrics(
        summaries.groupBy("item").agg(F.sum("count").alias("estimate")),
        total=F.sum("estimate"),
    )
    total = metrics["total"] or 0
    is_frequent = col("item").isNotNull() & (
        col("estimate") >= (min_share - max_error) * total
    )
    return merged.filter(is_frequent).withColumn("total", lit(total).cast("bigint"))
