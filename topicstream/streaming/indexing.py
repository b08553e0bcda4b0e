"""Incrementally updates word counts from a stream of forum posts."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from topicstream.model.counts import SavedCounts
from topicstream.sources.location import Location
from topicstream.sources.tables import WriteMarker
from topicstream.streaming.base import TableJob


class IndexStream(TableJob):
    """Adds each batch of posts to the stored counts. Unaffected by late or out-of-order data."""

    def __init__(self, folder: Location, stop_words: Collection[str]) -> None:
        super().__init__(folder)
        self._stop_words = stop_words
        self._counts = SavedCounts(folder)

    def transform(self, source: DataFrame) -> DataFrame:
        """Select the topic and text columns."""
        return source.select("subreddit", "body")

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Add the batch's counts idempotently."""
        self._counts.add(batch, self._stop_words, marker)

    def result(self) -> DataFrame:
        """Return ``occurrences`` and ``frequency`` by word and topic, over all posts so far."""
        return self._counts.read().frequencies()
