"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that feed the next iteration of a loop are written as Parquet under
``spark.checkpoint.dir``. This truncates lineage, tolerates executor loss and gives the planner
accurate size statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from topicstream.sources.location import Location

_APPLICATION_FOLDER = f"topicstream-{uuid.uuid4().hex}"
# Each field stores either a numeric value or a string's offset and length.
_BYTES_PER_FIELD = 8
_scope_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_file_count: ContextVar[int | None] = ContextVar("file_count", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path on shared storage that is deleted when the application exits."""
    root = Location(spark, _checkpoint_root(spark)) / _APPLICATION_FOLDER
    if not root.exists():
        root.make_folder()
        root.remove_at_exit()
    return root.fresh(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return _save(_repartition_for_write(df))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in metrics.items())
    return (
        _save(_repartition_for_write(df).observe(observation, *metric_cols)),
        observation.get,
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and also return the sum of :func:`estimate_row_bytes` over its rows."""
    materialized_df, metrics = materialize_with_metrics(
        df, size=F.sum(estimate_row_bytes(df))
    )
    return materialized_df, metrics["size"] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of string and numeric columns."""
    string_sizes = (
        octet_length(name) for name, data_type in df.dtypes if data_type == "string"
    )
    return sum(map(zeroifnull, string_sizes), lit(_BYTES_PER_FIELD * len(df.columns)))


class MaterializationScope:
    """Tracks materialized tables so they can be deleted before the application exits."""

    def __init__(self) -> None:
        self._made: list[Location] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track every table materialized in the block."""
        token = _scope_locations.set(self._made)
        try:
            yield
        finally:
            _scope_locations.reset(token)

    @contextmanager
    def superseding(self) -> Iterator[None]:
        """Track the tables of one loop iteration, then delete the previously tracked ones."""
        previous_folders, self._made = self._made, []
        with self.collecting():
            yield
        for folder in previous_folders:
            folder.remove()

    def release(self) -> None:
        """Delete the tracked tables, invalidating any DataFrames that read them."""
        while self._made:
            self._made.pop().remove()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in the block on exit."""
    scope = MaterializationScope()
    try:
        with scope.collecting():
            yield
    finally:
        scope.release()


@contextmanager
def gathered_into(files: int) -> Iterator[None]:
    """Repartition each table materialized in the block into ``files`` output files.

    Use this for small results of expensive computations; upstream stages keep their parallelism.
    Each output file needs its own write buffers and, on a locally mounted file system without
    Hadoop's native library, makes the executor spawn several subprocesses.
    """
    token = _file_count.set(files)
    try:
        yield
    finally:
        _file_count.reset(token)


def _repartition_for_write(df: DataFrame) -> DataFrame:
    num_files = _file_count.get()
    return df.repartition(num_files) if num_files else df


def _save(df: DataFrame) -> DataFrame:
    folder = scratch_folder(df.sparkSession, "table")
    if (tracked_folders := _scope_locations.get()) is not None:
        tracked_folders.append(folder)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicstream-"))
    return sc.getCheckpointDir()
