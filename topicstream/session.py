"""SparkSession creation and helpers for default and temporary Spark settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from topicstream.sources.location import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def create_spark_session(job_name: str) -> SparkSession:
    """Get or create a CLI job's session. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(f"topicstream {job_name}").getOrCreate()


def stream_settings(checkpoint_dir: Location) -> dict[str, str]:
    """Return the Spark settings for a streaming query that checkpoints to ``checkpoint_dir``."""
    # State never expires, so keep it on disk in RocksDB rather than on the heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if checkpoint_dir.is_mounted:
        # Renames are atomic on mounted filesystems. The default manager forks shell commands.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    sc = checkpoint_dir.spark.sparkContext
    if sc.master.startswith("local"):
        # Stateful partitions are never coalesced, and the default 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return settings


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Return a context manager that temporarily applies ``defaults`` to unset session settings."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, unset)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
