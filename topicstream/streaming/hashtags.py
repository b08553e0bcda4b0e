"""Streaming ranking of the top hashtags per hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, window

from topicstream.functions.text import hashtag_set
from topicstream.sources.location import Location
from topicstream.streaming.aggregates import RankingJob


class HourlyHashtags(RankingJob):
    """Ranks hashtags per event-time hour, so a late message updates an earlier hour's ranking.

    If the source has a watermark on ``created_at``, state for hours older than it is evicted.
    """

    def __init__(self, folder: Location, size: int = 10) -> None:
        super().__init__(
            folder,
            "hour_start timestamp, hashtag string, record_count bigint",
            group="hour_start",
            member="hashtag",
            measure="record_count",
            size=size,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Count records per hour and hashtag."""
        tags = source.select(
            "created_at", explode(hashtag_set("hashtags")).alias("hashtag")
        )
        counts = tags.groupBy(window("created_at", "1 hour"), "hashtag").count()
        return counts.select(
            col("window.start").alias("hour_start"),
            "hashtag",
            col("count").alias("record_count"),
        )
