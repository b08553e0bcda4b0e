"""Bar chart data for the leaderboard page, with each topic's top author by impressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from topicstream.model.leaderboard import Leaderboard, fill_missing_topics
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize
from topicstream.sources.tables import LatestRecordTable, WriteMarker, Table
from topicstream.streaming.topics import LiveInfluencers

_BAR_SCHEMA = "place int, subreddit string, message_count bigint, user_id bigint, impressions bigint"


class AuthorPage(LiveInfluencers):
    """Consumes a ``MatchedFeed`` and overwrites the snapshot and ``page`` after every batch."""

    def __init__(
        self,
        folder: Location,
        topics: DataFrame,
        snapshots: Table,
        leaderboard: Leaderboard,
        page: Location,
    ) -> None:
        super().__init__(folder, size=1)
        self._topics = topics
        self._snapshots = snapshots
        self._board = leaderboard
        self._page = page
        self._counts = LatestRecordTable(
            folder / "counts", "subreddit string, message_count bigint", ["subreddit"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Aggregate per topic and known author, with topic totals under a null ``user_id``."""
        grouping_keys = array_distinct(array("user_id", lit(None)))
        return self._sums(source.withColumn("user_id", explode(grouping_keys)))

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Write the updated aggregates, then publish the snapshot and the page."""
        updates = materialize(batch)
        is_topic_total = col("user_id").isNull()
        self._counts.append(updates.filter(is_topic_total), marker)
        super().write_batch(updates.filter(~is_topic_total), marker)
        counts = fill_missing_topics(self._counts.read(), self._topics)
        self._snapshots.replace(
            self._board.upserted(self._snapshots.read(), counts), marker
        )
        top_authors = super().result().select("subreddit", "user_id", "impressions")
        bars = self._board.bars(self._snapshots.read()).join(
            top_authors, "subreddit", "left"
        )
        bar = struct("place", "subreddit", "message_count", "user_id", "impressions")
        page_json = to_json(
            sort_array(collect_list(bar)), {"ignoreNullFields": "false"}
        )
        self._page.replace_text(bars.agg(page_json).first()[0])

    def result(self) -> DataFrame:
        """Return the bar chart rows parsed from the published page file."""
        page_json = self._page.read_text() if self._page.exists() else "[]"
        bars = from_json(lit(page_json), f"array<struct<{_BAR_SCHEMA}>>")
        return self.folder.spark.range(1).select(inline(bars))
