"""Sessionizes author activity. Arbitrarily late messages can extend or merge sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from topicstream.functions.clock import MICROS_PER_SECOND
from topicstream.operators.joins import join_lookup
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize_with_metrics
from topicstream.sources.tables import WriteMarker, SumTable, Table
from topicstream.streaming.base import TableJob
from topicstream.streaming.periods import is_near_slots

_SPAN_COLUMNS = ["user_id", "start", "end"]


class AuthorSessions(TableJob):
    """Builds per-author sessions that end after more than ``gap_seconds`` of inactivity.

    A time slot as long as the gap cannot contain a session break, so each batch is pre-aggregated
    to one span per author and slot. The spans are merged with stored sessions near the affected
    slots, so earlier messages are never reread, regardless of session length. Spark's built-in
    session windows would require a watermark and send all of a hot author's records to one task.
    """

    def __init__(self, folder: Location, gap_seconds: int = 1800) -> None:
        super().__init__(folder)
        self._gap = gap_seconds * MICROS_PER_SECOND
        self._messages = Table(
            folder / "written", "user_id bigint, slot bigint, message_id bigint"
        )
        self._sessions = SumTable(
            folder / "spans",
            "user_id bigint, start bigint, end bigint, stands bigint",
            keys=_SPAN_COLUMNS,
            sorted_by="end",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Keep records with an author and event time (in epoch microseconds), and assign slots."""
        events = source.select(
            "user_id", "message_id", unix_micros("created_at").alias("time")
        )
        return events.dropna(subset=["user_id", "time"]).withColumn(
            "slot", self._slot("time")
        )

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Append the batch's messages, retract nearby sessions and write the merged sessions."""
        self._messages.append(batch, marker)
        spans, metrics = materialize_with_metrics(
            batch.groupBy("user_id", "slot").agg(
                F.min("time").alias("start"), F.max("time").alias("end")
            ),
            slots=collect_set("slot"),
        )
        is_near = is_near_slots("start", "end", metrics["slots"], self._gap)
        stale = self._sessions.read_some(
            lambda df: join_lookup(
                df.filter(is_near), spans.select("user_id"), "user_id", "semi"
            )
        ).filter(col("stands") > 0)
        merged = merge_spans(
            stale.select(_SPAN_COLUMNS).union(spans.select(_SPAN_COLUMNS)), self._gap
        )
        retractions = stale.withColumn("stands", lit(-1))
        self._sessions.append(
            merged.withColumn("stands", lit(1)).unionByName(retractions), marker
        )

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones, with their distinct message counts."""
        slots = explode(sequence(self._slot("start"), self._slot("end"))).alias("slot")
        sessions = (
            self._sessions.read()
            .filter(col("stands") > 0)
            .select(*_SPAN_COLUMNS, slots)
        )
        return (
            join_lookup(self._messages.read(), sessions, ["user_id", "slot"])
            .groupBy(
                "user_id",
                timestamp_micros("start").alias("session_start"),
                timestamp_micros("end").alias("session_end"),
            )
            .agg(count_distinct("message_id").alias("message_count"))
        )

    def _slot(self, time_col: str) -> Column:
        return floor(col(time_col) / self._gap)


def merge_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge each ``user_id``'s [``start``, ``end``] spans that are at most ``max_gap`` apart."""
    window = Window.partitionBy("user_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = when(col("start") - prev_max_end <= max_gap, None).otherwise(
        col("start")
    )
    return (
        spans.withColumn("opening", session_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy("user_id", "start")
        .agg(F.max("end").alias("end"))
    )
