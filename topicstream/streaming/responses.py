"""Joins original messages to their early responses, to detect trending messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, floor, unix_micros, when

from topicstream.functions.clock import MICROS_PER_SECOND
from topicstream.operators.joins import join_lookup
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize_with_metrics
from topicstream.sources.tables import WriteMarker, Table
from topicstream.streaming.base import TableJob
from topicstream.streaming.periods import is_near_slots


class EarlyResponses(TableJob):
    """A stream self-join in which either side may arrive first, with unbounded lateness.

    Every record is stored once. Each batch is joined to itself and to stored records in nearby time
    slots. These are batch joins, so adaptive query execution can handle skew from a viral message.
    """

    def __init__(self, folder: Location, within_seconds: int = 3600) -> None:
        super().__init__(folder)
        self._within = within_seconds * MICROS_PER_SECOND
        self.records = Table(
            folder / "records",
            "record_id bigint, original_id bigint, parent_id bigint, time bigint",
            sorted_by="time",
        )
        self._pairs = Table(
            folder / "pairs",
            "original_record bigint, response_record bigint, message_id bigint, "
            "delay_seconds bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Filter to originals and responses with a non-null event time."""
        records = source.dropna(subset="created_at").select(
            "record_id",
            when(col("kind") == "original", col("message_id")).alias("original_id"),
            "parent_id",
            unix_micros("created_at").alias("time"),
        )
        return records.dropna(how="all", subset=["original_id", "parent_id"])

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Append the new pairs. Records are stored last, so a retry does not read its own rows."""
        slot = floor(col("time") / self._within)
        incoming, metrics = materialize_with_metrics(batch, slots=collect_set(slot))
        stored = self.records.read().filter(
            is_near_slots("time", "time", metrics["slots"], self._within)
        )
        pairs = self._pair(incoming.unionByName(stored), incoming).unionByName(
            self._pair(incoming, stored)
        )
        self._pairs.append(pairs, marker)
        self.records.append(incoming, marker)

    def result(self) -> DataFrame:
        """Return all original-response pairs found so far."""
        return self._pairs.read()

    def _pair(self, originals: DataFrame, responses: DataFrame) -> DataFrame:
        original_times = originals.select("original_id", "record_id", "time").dropna(
            subset="original_id"
        )
        response_times = responses.select("parent_id", "record_id", "time").dropna(
            subset="parent_id"
        )
        pairs = join_lookup(
            response_times.toDF("message_id", "response_record", "answered"),
            original_times.toDF("message_id", "original_record", "written"),
            "message_id",
        )
        delay = col("answered") - col("written")
        early_pairs = pairs.filter(delay.between(0, self._within))
        return early_pairs.withColumn("delay_seconds", floor(delay / MICROS_PER_SECOND))
