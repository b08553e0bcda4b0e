"""Shared helpers for corpus operators: document columns, join keys and scratch table cleanup."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from topicstream.operators.joins import prepare_lookup
from topicstream.session import apply_default_settings
from topicstream.sources.scratch import MaterializationScope, materialize

_LOW_RESOURCE_CONF = {
    # Shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each are held, off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def document_columns() -> list[Column]:
    """Return ``doc_id`` and ``text``, cast to the types that the kernels expect."""
    return [col("doc_id").cast("bigint"), col("text").cast("string")]


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key by hashing ``doc_id``, ``text`` and any ``extra_cols``.

    This allows results to be joined back to their source rows even when ``doc_id`` is null or
    duplicated.
    """
    doc_id, text = document_columns()
    return struct(
        xxhash64(doc_id).alias("id"), xxhash64(text, *extra_cols).alias("content")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`document_key` is not a ``key`` in ``excluded``."""
    keys = prepare_lookup(excluded.select("key.*"))
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        keyed.select("key.*", "row")
        .join(keys, keys.columns, "left_anti")
        .select("row.*")
    )


class Workspace:
    """Tracks an operator's intermediate tables and drops them once its result is materialized."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._scope = MaterializationScope()

    @contextmanager
    def working(self) -> Iterator[None]:
        """Track tables materialized inside the ``with`` block for later cleanup."""
        with self._scope.collecting(), apply_default_settings(
            self._spark, _LOW_RESOURCE_CONF
        ):
            yield

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize ``result`` and drop the intermediate tables."""
        with apply_default_settings(self._spark, _LOW_RESOURCE_CONF):
            materialized = materialize(result)
        self._scope.release()
        return materialized
