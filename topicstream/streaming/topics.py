"""Streaming per-topic statistics over the output of a ``MatchedFeed``.

These jobs do not set a watermark themselves, so by default late records are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from topicstream.functions.numbers import hash_bucket
from topicstream.model.leaderboard import fill_missing_topics
from topicstream.sources.location import Location
from topicstream.streaming.aggregates import AggregateJob, RankingJob

# Salt buckets for the first deduplication pass, which spreads a message's duplicates across tasks.
_DEDUPLICATION_SHARDS = 256


class SlidingTopicCounts(AggregateJob):
    """Counts messages per topic in sliding event-time windows. Late data updates past windows.

    If the source has a watermark on ``created_at``, state for windows older than it is evicted.
    """

    def __init__(
        self, folder: Location, length: str = "60 minutes", slide: str = "15 minutes"
    ) -> None:
        super().__init__(
            folder,
            "window_start timestamp, subreddit string, window_end timestamp, message_count bigint",
            keys=["window_start", "subreddit"],
        )
        self._length = length
        self._slide = slide

    def transform(self, source: DataFrame) -> DataFrame:
        """Count by window and topic. Records with a null event time are excluded."""
        window = F.window("created_at", self._length, self._slide)
        counts = source.groupBy(window, "subreddit").agg(
            count("*").alias("message_count")
        )
        return counts.withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )


class DistinctTopicCounts(AggregateJob):
    """Counts distinct messages and duplicate records per topic."""

    def __init__(self, folder: Location, topics: DataFrame) -> None:
        super().__init__(
            folder,
            "subreddit string, message_count bigint, repeat_count bigint",
            ["subreddit"],
        )
        self._topics = topics

    def transform(self, source: DataFrame) -> DataFrame:
        """Count every record as a duplicate, then reclassify one per message as distinct."""
        dedup_keys = ["subreddit", "message_id"]
        shard = hash_bucket(_DEDUPLICATION_SHARDS, "record_id").alias("shard")
        deduplicated = (
            source.select(*dedup_keys, shard)
            .dropDuplicates()
            .dropDuplicates(dedup_keys)
        )
        records = source.select(
            "subreddit", lit(0).alias("new"), lit(1).alias("repeated")
        )
        deltas = records.union(deduplicated.select("subreddit", lit(1), lit(-1)))
        return deltas.groupBy("subreddit").agg(
            F.sum("new").alias("message_count"), F.sum("repeated").alias("repeat_count")
        )

    def result(self) -> DataFrame:
        """Return ``message_count`` and ``repeat_count`` for every known topic."""
        return fill_missing_topics(super().result(), self._topics)


class LiveInfluencers(RankingJob):
    """Ranks each topic's authors by impressions: follower counts summed over their messages."""

    def __init__(self, folder: Location, size: int = 5) -> None:
        super().__init__(
            folder,
            "subreddit string, user_id bigint, message_count bigint, impressions bigint",
            group="subreddit",
            member="user_id",
            measure="impressions",
            size=size,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Aggregate all authors, so that an author entering the top N has complete totals."""
        return self._sums(source.dropna(subset="user_id"))

    def _sums(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy("subreddit", "user_id").agg(
            count("*").alias("message_count"),
            F.sum(coalesce("followers", lit(0))).alias("impressions"),
        )
