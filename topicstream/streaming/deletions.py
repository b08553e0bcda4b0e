"""Message labels and topic counts that apply delete notices, regardless of arrival order."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from topicstream.functions.text import word_set
from topicstream.model.classifier import is_english_text
from topicstream.model.leaderboard import fill_missing_topics
from topicstream.operators.joins import join_lookup
from topicstream.sources.archives import parse_message_events
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize, materialize_with_metrics
from topicstream.sources.tables import WriteMarker, SumTable, Table
from topicstream.streaming.base import TableJob
from topicstream.streaming.labelling import Labeller

STANDING = "standing"
DELETED = "deleted"
WITHDRAWN = "withdrawn"
_COUNTERS = {
    "message_count": STANDING,
    "deleted_count": DELETED,
    "withdrawn_count": WITHDRAWN,
}
_LINE_COLUMNS = ["line_id", "message_id", "reshared_id", "label", "matched"]


class DeletionStream(TableJob):
    """Applies delete notices to labelled lines and their topic counts.

    A line is deleted if a notice matches its ``message_id``, otherwise withdrawn if one matches its
    ``reshared_id``. A state change is written as two delta rows: one retracts the old state and one
    adds the new. A batch scans stored lines only within the id range of its notices.
    """

    def __init__(
        self, folder: Location, classifier: Labeller, stop_words: Collection[str]
    ) -> None:
        super().__init__(folder)
        self._classifier = classifier
        self._stop_words = stop_words
        self._notices = Table(
            folder / "notices", "deleted_id bigint", sorted_by="deleted_id"
        )
        self._lines = SumTable(
            folder / "lines",
            "line_id bigint, message_id bigint, reshared_id bigint, label string, "
            "matched boolean, state string, copies bigint",
            keys=[*_LINE_COLUMNS, "state"],
            sorted_by="message_id",
        )
        counter_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS)
        self._counts = SumTable(
            folder / "counts", f"subreddit string, {counter_ddl}", ["subreddit"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Filter to delete notices and English messages, and tokenize the message text."""
        words = when(is_english_text(), word_set("text", self._stop_words))
        events = parse_message_events(source)
        filtered = events.filter(is_english_text() | col("deleted_id").isNotNull())
        return filtered.withColumn("words", words).drop("lang", "text")

    def write_batch(self, batch: DataFrame, marker: WriteMarker) -> None:
        """Write notices, counts and lines. Lines are last, so a retry reads their prior state."""
        events = materialize(batch)
        notices, id_range = materialize_with_metrics(
            events.select("deleted_id").dropna().distinct(),
            lowest=F.min("deleted_id"),
            highest=F.max("deleted_id"),
        )
        self._notices.append(notices, marker)
        labelled = self._classifier.label(events.dropna(subset="words"))
        new_lines = labelled.select(*_LINE_COLUMNS, lit(1).alias("copies"))
        affected = self._lines_hit(notices, **id_range)
        deltas = materialize(
            self._moves(affected.unionByName(new_lines, allowMissingColumns=True))
        )
        by_topic = deltas.filter("matched").groupBy(col("label").alias("subreddit"))
        counters = (
            F.sum(when(col("state") == state, col("copies")).otherwise(0)).alias(name)
            for name, state in _COUNTERS.items()
        )
        self._counts.append(by_topic.agg(*counters), marker)
        self._lines.append(deltas, marker)

    def standing(self) -> DataFrame:
        """Return the labelled lines that are not deleted or withdrawn, with their ``copies``."""
        lines = self._lines.read_some(lambda df: df.filter(col("state") == STANDING))
        return lines.filter(col("copies") > 0).drop("state")

    def result(self) -> DataFrame:
        """Return the active, deleted and withdrawn line counts for every known topic."""
        return fill_missing_topics(self._counts.read(), self._classifier.totals.rows)

    def _lines_hit(
        self, notices: DataFrame, lowest: int | None, highest: int | None
    ) -> DataFrame:
        """Return the stored lines that match ``notices``, with their current state."""

        def match_on_key(df: DataFrame, key: str) -> DataFrame:
            in_range = df.filter(col(key).between(lit(lowest), lit(highest)))
            return join_lookup(in_range, notices.toDF(key), key, "semi")

        def match_on_either_key(df: DataFrame) -> DataFrame:
            reshares = match_on_key(df, "reshared_id")
            reshares_only = join_lookup(
                reshares, notices.toDF("message_id"), "message_id", "anti"
            )
            return match_on_key(df, "message_id").unionByName(reshares_only)

        return self._lines.read_some(match_on_either_key).filter(col("copies") > 0)

    def _moves(self, lines: DataFrame) -> DataFrame:
        """Return deltas that retract each changed line's old ``state``, if any, and add the new."""
        lines = materialize(lines)
        ids = lines.select(
            explode(array("message_id", "reshared_id")).alias("deleted_id")
        )
        deleted_ids = join_lookup(
            self._notices.read(), ids, "deleted_id", "semi"
        ).distinct()
        for key, state in (("message_id", DELETED), ("reshared_id", WITHDRAWN)):
            lines = join_lookup(
                lines, deleted_ids.toDF(key).withColumn(state, lit(state)), key, "left"
            )
        new_state = coalesce(DELETED, WITHDRAWN, lit(STANDING))
        retraction = struct("state", (-col("copies")).alias("copies"))
        deltas = inline(array(retraction, struct(new_state.alias("state"), "copies")))
        changed = lines.filter(~new_state.eqNullSafe(col("state")))
        return changed.select(*_LINE_COLUMNS, deltas).dropna(subset="state")
