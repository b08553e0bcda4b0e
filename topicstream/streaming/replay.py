"""Replays an archived table through streaming jobs, for backfills or testing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from topicstream.sources.channels import FolderChannel
from topicstream.sources.scratch import scratch_folder
from topicstream.streaming.base import StreamJob, running

DEFAULT_BATCHES = 3


class Replay:
    """Splits a table into batches and publishes them to a channel one at a time.

    Batch ``i`` contains the rows whose ``position`` is at or above exactly ``i`` ``boundaries``.
    """

    def __init__(
        self, df: DataFrame, position: Column, boundaries: Sequence[object]
    ) -> None:
        folder = scratch_folder(df.sparkSession, "replay")
        self._channel = FolderChannel(folder / "channel", df.schema)
        self._no_rows = df.limit(0)
        boundary_flags = (
            when(position >= lit(bound), 1).otherwise(0) for bound in boundaries
        )
        batched = df.withColumn("delivery", sum(boundary_flags, lit(0)))
        batched.write.partitionBy("delivery").parquet((folder / "waiting").path)
        self._waiting = [
            folder / "waiting" / f"delivery={n}" for n in range(len(boundaries) + 1)
        ]

    @classmethod
    def by_arrival(cls, df: DataFrame, num_batches: int = DEFAULT_BATCHES) -> Replay:
        """Split ``df`` into batches of roughly equal size, ordered by ``received_at``."""
        position = unix_micros("received_at")
        quantiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            df.agg(percentile_approx(position, quantiles)).first()[0]
            if quantiles
            else None
        )
        return cls(df, position, boundaries or [])

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the replayed batches."""
        return self._channel.subscribe()

    def play(self, *queries: StreamingQuery, deliveries: int | None = None) -> None:
        """Publish the next ``deliveries`` batches, or all remaining batches by default.

        After each batch, wait for ``queries`` to process it, in the order given.
        """
        for batch_dir in self._waiting[:deliveries]:
            self._waiting.remove(batch_dir)
            if batch_dir.exists():
                self._channel.deliver(batch_dir)
            else:
                self._channel.publish(self._no_rows)
            for query in queries:
                query.processAllAvailable()

    def run(self, job: StreamJob, source: DataFrame | None = None) -> DataFrame:
        """Run ``job`` on the remaining batches, via ``source`` if given, and return its result."""
        with running(job.start(self.stream() if source is None else source)) as query:
            self.play(query)
        return job.result()
