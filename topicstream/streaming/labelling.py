"""Streaming jobs that label messages with topics. Sources must have a ``words`` array column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from topicstream.model.classifier import Classifier, LabelRule, filter_matched
from topicstream.model.index import unpack_index
from topicstream.model.terms import TopicTotals
from topicstream.operators.scoring import ScoringLimits
from topicstream.sources.channels import FolderChannel
from topicstream.sources.location import Location
from topicstream.sources.store import Store
from topicstream.sources.tables import WriteMarker, Table
from topicstream.streaming.base import TableJob

MATCHED_SCHEMA = (
    "subreddit string, record_id bigint, message_id bigint, created_at timestamp, "
    "user_id bigint, followers bigint"
)


class LiveClassifier:
    """Classifier that reloads the store's index whenever the batch job writes a new version.

    Totals and the number of topics are read once, so the set of topics that can be counted stays
    fixed while a stream is running.
    """

    def __init__(
        self,
        store: Store,
        rule: LabelRule = LabelRule(),
        limits: ScoringLimits = ScoringLimits(),
    ) -> None:
        self.totals = TopicTotals.pinned(store.totals.read())
        self._store = store
        self._rule = rule
        self._limits = limits
        self._loaded: Classifier | None = None
        self._loaded_version = -1

    def label(self, texts: DataFrame) -> DataFrame:
        """Label ``texts`` using the latest index, and add its ``index_version``."""
        version = self._store.index.version()
        if version != self._loaded_version:
            if self._loaded is not None:
                self._loaded.release()
            entries = unpack_index(self._store.index_texts(version))
            self._loaded = Classifier(entries, self.totals, self._rule, self._limits)
            self._loaded_version = version
        return self._loaded.label(texts).withColumn("index_version", lit(version))


Labeller = Classifier | LiveClassifier


class LabelStream(TableJob):
    """Writes each message's label exactly once, along with the columns in ``passthrough_ddl``."""

    def __init__(
        self, folder: Location, classifier: LiveClassifier, passthrough_ddl: str
    ) -> None:
        super().__init__(folder)
        self._classifier = classifier
        self._labels = Table(
            folder / "labels",
            f"{passthrough_ddl}, index_version int, label string, matched boolean, score double",
        )

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Append the batch's labels."""
        self._labels.append(self._classifier.label(batch), marker)

    def result(self) -> DataFrame:
        """Return all labels written so far. Existing labels are never updated."""
        return self._labels.read()


class MatchedFeed(TableJob):
    """Publishes messages that match a topic, so downstream jobs share a single labelling pass."""

    def __init__(
        self, folder: Location, classifier: Labeller, rows_per_file: int = 1 << 20
    ) -> None:
        super().__init__(folder)
        self._classifier = classifier
        self.channel = FolderChannel(
            folder / "matched", MATCHED_SCHEMA, "parquet", rows_per_file
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Select the columns that subscribers need from typed messages."""
        followers = col("user_info.followers_count").alias("followers")
        return source.select(
            "record_id", "message_id", "created_at", "user_id", followers, "words"
        )

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Publish the matched messages under a deterministic name, so retries are idempotent."""
        matched = filter_matched(self._classifier.label(batch))
        output = matched.to(StructType.fromDDL(MATCHED_SCHEMA))
        self.channel.publish(output, name=f"{marker.writer}-{marker.position}")

    def result(self) -> DataFrame:
        """Return all messages published so far."""
        return self.channel.read()
