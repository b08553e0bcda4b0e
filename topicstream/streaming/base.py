"""Base classes for streaming jobs: checkpointing, triggers and idempotent micro-batch writes."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicstream.session import apply_default_settings, stream_settings
from topicstream.sources.channels import ROWS_PER_FILE
from topicstream.sources.location import Location
from topicstream.sources.scratch import temporary_tables
from topicstream.sources.tables import WriteMarker

RECORDS_PER_SECOND = 8_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger interval and rate limit for a streaming query.

    A micro-batch reads at most ``intake_limit`` records, by default 8,000 per second of the
    interval, and leaves the rest for later batches. An interval of 0 starts each batch as soon as
    the previous one ends, and counts as one second for the default limit. With ``until_drained``
    the query stops after processing the currently available data. Files published to folder
    channels hold at most ``rows_per_file`` rows.
    """

    interval_seconds: float = 1.0
    intake_limit: int | None = None
    until_drained: bool = False
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        if self.interval_seconds < 0:
            raise ValueError("interval_seconds must not be negative")
        if self.rows_per_file < 1 or (
            self.intake_limit is not None and self.intake_limit < 1
        ):
            raise ValueError("intake_limit and rows_per_file must be at least 1")

    @property
    def batch_rows(self) -> int:
        """The maximum number of records per micro-batch."""
        return self.intake_limit or max(
            int(RECORDS_PER_SECOND * (self.interval_seconds or 1)), 1
        )

    @property
    def file_rows(self) -> int:
        """The maximum number of records per published file, capped to fit in one micro-batch."""
        return min(self.rows_per_file, self.batch_rows)

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Return ``writer`` configured with this trigger."""
        if self.until_drained:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    Reusing the directory of an earlier run resumes from its checkpoint.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def start(
        self,
        source_df: DataFrame,
        trigger: TriggerSettings = TriggerSettings(interval_seconds=0),
    ) -> StreamingQuery:
        """Start a streaming query on ``source_df``."""
        with apply_default_settings(
            source_df.sparkSession, stream_settings(self.folder)
        ):
            writer = trigger.applied_to(self.transform(source_df).writeStream)
            return self.sink(writer).start(
                checkpointLocation=(self.folder / "checkpoint").path
            )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return source_df

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


class TableJob(StreamJob):
    """A job that writes each micro-batch to tables. Aggregations emit only updated rows."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Pass each micro-batch to :meth:`write_batch` via ``foreachBatch``."""
        return writer.outputMode("update").foreachBatch(self._on_batch)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, marker: WriteMarker) -> None:
        """Write one micro-batch. A failed batch is replayed with the same rows and ``marker``."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint, so batch IDs are unique per query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        with temporary_tables():
            self.write_batch(batch_df, WriteMarker(query_id, batch_id))
        elapsed_seconds = time.monotonic() - start_time
        _log.info(
            "batch %d of %s took %.1f s", batch_id, self.folder.name, elapsed_seconds
        )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the block exits."""
    try:
        yield query
    finally:
        query.stop()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all ``queries`` terminate, raising the error of the first one that fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]
