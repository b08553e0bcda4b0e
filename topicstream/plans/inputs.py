"""Load and prepare common query inputs from a dataset's tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicstream.config import Config, Paths, Text
from topicstream.model.classifier import Classifier, english_word_sets, filter_matched
from topicstream.model.index import unpack_index
from topicstream.model.terms import TermCounts, TopicTotals, count_terms
from topicstream.sources.dataset import Dataset
from topicstream.sources.lines import write_named_lines
from topicstream.sources.scratch import scratch_folder

# Models are trained on data before these cutoffs and evaluated on the rest.
POSTS_HELD_OUT_FROM = datetime(2024, 1, 15, tzinfo=UTC)
MESSAGES_HELD_OUT_FROM = datetime(2024, 3, 14, tzinfo=UTC)


def load_post_terms(dataset: Dataset) -> TermCounts:
    """Return the term counts of the forum posts."""
    return count_terms(dataset.texts("posts"), dataset.stop_words)


def load_stored_entries(dataset: Dataset) -> DataFrame:
    """Load the stored index as one row per word and topic."""
    return unpack_index(dataset.texts("stored_index"))


def stored_totals(dataset: Dataset) -> TopicTotals:
    """Load the stored word totals per topic."""
    return TopicTotals.of(dataset.table("stored_totals"))


def load_stored_classifier(dataset: Dataset) -> Classifier:
    """Build the current classifier from the stored tables and the default rule."""
    return Classifier(load_stored_entries(dataset), stored_totals(dataset))


def load_word_sets(dataset: Dataset, *columns: str) -> DataFrame:
    """Load the ``words`` of English messages plus ``columns``, which may include ``user_name``."""
    messages = dataset.texts("messages").withColumn("user_name", col("user_info.name"))
    return english_word_sets(messages, dataset.stop_words).select(*columns, "words")


def load_matched_messages(dataset: Dataset, *columns: str) -> DataFrame:
    """Load ``columns`` of the messages that match a topic, with ``subreddit`` and ``score``.

    Labelling against a large index shuffles its input, so only these columns are read.
    """
    return filter_matched(
        load_stored_classifier(dataset).label(load_word_sets(dataset, *columns))
    )


def create_scratch_config(dataset: Dataset) -> Config:
    """Create a config whose store, channel and stream paths are in a new, empty scratch folder."""
    folder = scratch_folder(dataset.spark, "jobs")
    paths = {
        name: (folder / name).path
        for name in ("store", "channel", "records", "streams")
    }
    return Config(Paths(**paths), Text(dataset.stop_words))


def export_dump_files(dataset: Dataset) -> dict[str, str]:
    """Export the raw forum lines as gzip files and return their paths, keyed by dump name."""
    folder = scratch_folder(dataset.spark, "dumps")
    return write_named_lines(dataset.texts("post_lines"), "dump_name", folder, "gzip")


def export_archive_files(dataset: Dataset) -> list[str]:
    """Export the raw message lines as bzip2 files and return the output folder's path in a list."""
    folder = scratch_folder(dataset.spark, "archives")
    dataset.texts("message_lines").select("raw_line").write.text(
        folder.path, compression="bzip2"
    )
    return [folder.path]
