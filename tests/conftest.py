"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_dataset
from topicstream.sources.location import Location

# Cut compilation and tracing overhead across thousands of tiny jobs. Query plans are unaffected.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
LOW_OVERHEAD_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    """A local session with non-UTC, non-UTF-8 defaults to expose time zone and encoding bugs."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dfile.encoding=US-ASCII {FAST_JVM_OPTIONS}",
        )
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a sample dataset of a few thousand posts and messages."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample datasets")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small dataset with nulls, ties, duplicates, malformed lines and hot keys."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """An empty temporary directory for each test."""
    return Location(spark, str(tmp_path))
