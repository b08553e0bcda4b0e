"""Persisted word counts, updated incrementally so that posts are never reprocessed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicstream.model.terms import (
    TermCounts,
    TopicTotals,
    aggregate_topic_totals,
    count_words,
)
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize, temporary_tables
from topicstream.sources.tables import WriteMarker, SumTable


class SavedCounts:
    """Stores occurrence counts by word and topic, and totals by topic.

    Frequencies are derived at read time. A new post changes the frequency of every word in its
    topic, but only its own counts have to be written.
    """

    def __init__(self, folder: Location) -> None:
        self._counts = SumTable(
            folder / "counts",
            "word string, subreddit string, occurrences bigint",
            keys=["word", "subreddit"],
        )
        self._totals = SumTable(
            folder / "totals",
            "subreddit string, post_count bigint, word_count bigint",
            keys=["subreddit"],
        )

    def add(
        self, posts: DataFrame, stop_words: Collection[str], marker: WriteMarker
    ) -> bool:
        """Append counts for ``posts`` and return True, or False if ``marker`` is already committed."""
        if self._totals.has(marker):
            return False
        with temporary_tables():
            word_counts = materialize(count_words(posts, stop_words))
            self._counts.append(word_counts.filter(col("word").isNotNull()), marker)
            self._totals.append(aggregate_topic_totals(word_counts), marker)
        return True

    def read(self) -> TermCounts:
        """Return the accumulated counts, equivalent to a full rebuild over all added posts."""
        return TermCounts(self._counts.read(), TopicTotals.pinned(self._totals.read()))
