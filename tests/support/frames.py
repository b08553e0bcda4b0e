"""Test helpers for building DataFrames, corrupting Parquet files and capturing physical plans."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicstream.sources.location import Location

START = datetime(2024, 3, 4, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def unreadable_rows(folder: Location) -> Iterator[None]:
    """Temporarily zero out the Parquet files under ``folder``, keeping only their footers."""
    originals = {
        file: file.read_bytes() for file in Path(folder.path).rglob("*.parquet")
    }
    assert originals
    for file, content in originals.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    try:
        yield
    finally:
        for file, content in originals.items():
            file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, which is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(build_df: Callable[[], DataFrame]) -> str:
    """Call ``build_df`` and return the physical plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        plans.append(get_physical_plan(build_df()))
    return "\n".join(plans)
