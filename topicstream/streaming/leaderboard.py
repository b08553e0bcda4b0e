"""Running message counts per topic, the leaderboard built from them, and its history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from topicstream.functions.clock import SECONDS_PER_HOUR, period_number
from topicstream.functions.text import word_set
from topicstream.model.classifier import is_english_text, filter_matched
from topicstream.model.leaderboard import (
    Leaderboard,
    leaderboard_order,
    count_by_topic,
    fill_missing_topics,
)
from topicstream.operators.ranking import top_per_group
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize_with_metrics
from topicstream.sources.tables import LatestRecordTable, WriteMarker, SumTable, Table
from topicstream.streaming.base import TableJob
from topicstream.streaming.labelling import Labeller


class TopicCountStream(TableJob):
    """Keeps cumulative counts of matched messages per topic. The source must have ``words``."""

    def __init__(self, folder: Location, classifier: Labeller) -> None:
        super().__init__(folder)
        self._classifier = classifier
        self._counts = SumTable(
            folder / "counts",
            "subreddit string, message_count bigint",
            keys=["subreddit"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Select the ``words`` column."""
        return source.select("words")

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Add the batch's counts idempotently."""
        self._counts.append(
            count_by_topic(filter_matched(self._classifier.label(batch))), marker
        )

    def result(self) -> DataFrame:
        """Return ``message_count`` for every known topic."""
        return fill_missing_topics(self._counts.read(), self._classifier.totals.rows)


class LeaderboardStream(TopicCountStream):
    """Counts topics, then upserts one snapshot row and overwrites ``page`` after every batch."""

    def __init__(
        self,
        folder: Location,
        classifier: Labeller,
        snapshots: Table,
        leaderboard: Leaderboard,
        page: Location | None = None,
    ) -> None:
        super().__init__(folder, classifier)
        self._snapshots = snapshots
        self._board = leaderboard
        self._page = page

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Update the topic counts, then publish the leaderboard."""
        super().write_batch(batch, marker)
        self._snapshots.replace(
            self._board.upserted(self._snapshots.read(), self.result()), marker
        )
        if self._page:
            self._page.replace_text(self._board.page_json(self._snapshots.read()))


class LeaderboardHistory(TableJob):
    """Maintains an end-of-hour leaderboard snapshot for every hour with traffic.

    The source contains typed records in all languages, since any record marks its hour as active.
    Running totals are stored per topic, so a batch never reads hours before its earliest one.
    """

    def __init__(
        self,
        folder: Location,
        classifier: Labeller,
        stop_words: Collection[str],
        size: int = 10,
    ) -> None:
        super().__init__(folder)
        self._classifier = classifier
        self._stop_words = stop_words
        self._size = size
        self._hourly = SumTable(
            folder / "hourly",
            "hour bigint, subreddit string, gained bigint",
            keys=["hour", "subreddit"],
            sorted_by="hour",
        )
        self._totals = SumTable(
            folder / "totals", "subreddit string, gained bigint", ["subreddit"]
        )
        self._history = LatestRecordTable(
            folder / "history",
            "as_of timestamp, place int, subreddit string, message_count bigint",
            keys=["as_of", "place"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Compute the arrival hour index and tokenize English texts for labelling."""
        return source.select(
            period_number("received_at", SECONDS_PER_HOUR).alias("hour"),
            when(is_english_text(), word_set("text", self._stop_words)).alias("words"),
        )

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Add the batch's counts and recompute the snapshots from its earliest hour onwards."""
        # Unmatched records add nothing to the counts, but their rows mark the hour as active.
        topic = when(col("matched"), col("label")).alias("subreddit")
        labelled = self._classifier.label(batch)
        deltas, metrics = materialize_with_metrics(
            labelled.groupBy("hour", topic).agg(count_if("matched").alias("gained")),
            first_hour=F.min("hour"),
        )
        self._hourly.append(deltas, marker)
        self._totals.append(
            deltas.groupBy("subreddit").agg(F.sum("gained").alias("gained")), marker
        )
        if metrics["first_hour"] is not None:
            self._history.append(self._boards_from(metrics["first_hour"]), marker)

    def result(self) -> DataFrame:
        """Return ``as_of``, ``place``, ``subreddit`` and ``message_count`` for every snapshot."""
        return self._history.read()

    def _boards_from(self, first_hour: int) -> DataFrame:
        hourly = self._hourly.read_some(lambda df: df.filter(col("hour") >= first_hour))
        last_hour = hourly.agg(F.max("hour")).first()[0]
        # Ties break by name, so a topic with no messages can only rank if it is among the first N.
        filler_topics = self._classifier.totals.rows.orderBy("subreddit").limit(
            self._size
        )
        # A topic's baseline count is its running total minus all deltas from first_hour onwards.
        deltas = (
            hourly.union(hourly.select(lit(first_hour), "subreddit", -col("gained")))
            .union(self._totals.read().select(lit(first_hour), "subreddit", "gained"))
            .union(filler_topics.select(lit(first_hour), "subreddit", lit(0)))
            .dropna(subset="subreddit")
            .groupBy("subreddit", "hour")
            .agg(F.sum("gained").alias("gained"))
        )
        window = Window.partitionBy("subreddit").orderBy("hour")
        running_totals = deltas.select(
            "subreddit",
            F.sum("gained").over(window).alias("message_count"),
            sequence("hour", lead("hour", 1, last_hour + 1).over(window) - 1).alias(
                "hours"
            ),
        )
        forward_filled = running_totals.withColumn("hour", explode("hours"))
        active_hour_totals = forward_filled.join(
            hourly.select("hour").distinct(), "hour", "semi"
        )
        leaderboards = top_per_group(
            active_hour_totals, "hour", leaderboard_order(), self._size
        )
        hour_end = timestamp_seconds((col("hour") + 1) * SECONDS_PER_HOUR)
        return leaderboards.withColumn("as_of", hour_end)
