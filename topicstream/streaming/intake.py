"""Streaming jobs that monitor ingestion: volume per receiver and late-arriving records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    octet_length,
    struct,
)

from topicstream.functions.clock import (
    MICROS_PER_SECOND,
    hour_start,
    micros_between,
    whole_seconds_between,
)
from topicstream.model.classifier import is_english_text
from topicstream.operators.joins import join_lookup
from topicstream.operators.ranking import with_preceding_aggregate
from topicstream.sources.archives import typed_records
from topicstream.sources.channels import FolderChannel
from topicstream.sources.dataset import SCHEMAS
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize
from topicstream.sources.tables import WriteMarker, Table
from topicstream.streaming.aggregates import AggregateJob
from topicstream.streaming.base import TableJob


def union_receivers(
    receivers: Sequence[FolderChannel], intake_limit: int | None
) -> DataFrame:
    """Union all receiver streams, rate-limiting each separately without dropping records."""
    return reduce(
        DataFrame.unionByName,
        (channel.subscribe(intake_limit) for channel in receivers),
    )


class RecordFeed(TableJob):
    """Parses a stream of raw lines and publishes typed records for the monitoring jobs."""

    def __init__(self, folder: Location, records: FolderChannel) -> None:
        super().__init__(folder)
        self._records = records

    def transform(self, source: DataFrame) -> DataFrame:
        """Parse the lines, dropping malformed lines, notices and messages without an id."""
        return typed_records(source)

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Publish the batch under a deterministic name, so retries are idempotent."""
        self._records.publish(batch, name=f"{marker.writer}-{marker.position}")

    def result(self) -> DataFrame:
        """Return all records published so far."""
        return self._records.read()


class ReceiverCounts(AggregateJob):
    """Counts records, English texts and text bytes per receiver and arrival hour."""

    def __init__(self, folder: Location) -> None:
        super().__init__(
            folder,
            "receiver int, hour_start timestamp, "
            "record_count bigint, english_count bigint, text_bytes bigint",
            keys=["receiver", "hour_start"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Aggregate all records, including duplicate deliveries."""
        return source.groupBy(
            "receiver", hour_start("received_at").alias("hour_start")
        ).agg(
            count("*").alias("record_count"),
            count_if(is_english_text()).alias("english_count"),
            F.sum(coalesce(octet_length("text"), lit(0))).alias("text_bytes"),
        )


class LateRecords(TableJob):
    """Splits messages, which arrive in ``received_at`` order, into ``on_time`` and ``late``.

    A record's ``stream_time`` is the maximum event time among records that arrived strictly
    before it. Spark's watermark only advances between batches; stream time advances per record, so
    lateness does not depend on batch boundaries.
    """

    def __init__(self, folder: Location, tolerance_seconds: int = 600) -> None:
        super().__init__(folder)
        self._tolerance_seconds = tolerance_seconds
        self.on_time = Table(folder / "on_time", SCHEMAS["messages"])
        self.late = Table(
            folder / "late",
            f"{SCHEMAS['messages']}, stream_time timestamp, behind_seconds bigint",
        )
        self._clock = Table(
            folder / "clock", "received_at timestamp, created_at timestamp"
        )

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Route records by lateness. Stream time is saved last, so a retry reads the old value."""
        max_event_times = (
            batch.select("received_at", "created_at")
            .unionByName(self._clock.read())
            .groupBy("received_at")
            .agg(F.max("created_at").alias("created_at"))
        )
        stream_times = materialize(
            with_preceding_aggregate(
                max_event_times,
                ["received_at"],
                col("created_at"),
                F.max,
                "stream_time",
            )
        )
        records = join_lookup(batch, stream_times.drop("created_at"), "received_at")
        lag_micros = coalesce(micros_between("created_at", "stream_time"), lit(0))
        is_late = lag_micros > self._tolerance_seconds * MICROS_PER_SECOND
        lag_seconds = whole_seconds_between("created_at", "stream_time")
        self.late.append(
            records.filter(is_late).withColumn("behind_seconds", lag_seconds), marker
        )
        self.on_time.append(records.filter(~is_late), marker)
        self._clock.replace(_stream_time_sentinels(stream_times), marker)

    def result(self) -> DataFrame:
        """Return the late records with their ``stream_time`` and ``behind_seconds``."""
        return self.late.read()


def _stream_time_sentinels(stream_times: DataFrame) -> DataFrame:
    """Return two sentinel rows that carry stream time into the next batch.

    One covers the latest ``received_at``, which the next batch may share. The other summarizes all
    earlier arrivals.
    """
    latest = stream_times.orderBy(desc("received_at")).limit(1)
    earlier = struct(
        lit(None).cast("timestamp").alias("received_at"),
        col("stream_time").alias("created_at"),
    )
    return latest.select(inline(array(struct("received_at", "created_at"), earlier)))
