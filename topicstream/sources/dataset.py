"""A directory of typed Parquet tables: forum posts, messages and a copy of the store."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from topicstream.sources.location import Location
from topicstream.sources.parallelism import repartition_if_needed

SCHEMAS = {
    "posts": (
        "post_id bigint, subreddit string, body string, author_id bigint, "
        "created_at timestamp, votes bigint"
    ),
    "post_lines": "line_id bigint, dump_name string, raw_line string",
    "messages": (
        "record_id bigint, receiver int, received_at timestamp, message_id bigint, "
        "created_at timestamp, user_id bigint, "
        "user_info struct<name: string, followers_count: bigint>, lang string, text string, "
        "hashtags array<string>, kind string, parent_id bigint, parent_user_id bigint"
    ),
    "message_lines": "line_id bigint, archive_name string, raw_line string",
    "message_judgements": "judgement_id bigint, message_id bigint, subreddit string",
    "stored_index": "word string, counts string",
    "stored_totals": "subreddit string, word_count bigint",
    "stored_snapshots": "category string, content string",
    "stop_words": "word string",
}
_UNIQUE_KEYS = {
    "post_lines": ["line_id"],
    "messages": ["record_id"],
    "message_lines": ["line_id"],
    "stored_index": ["word"],
}

# Stop words are inlined as a literal in every query plan; a typical language has a few hundred.
MAX_STOP_WORDS = 100_000


class Dataset:
    """Reads ``<folder>/<table>.parquet`` with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Location(spark, str(folder))

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        file = self._folder / f"{name}.parquet"
        return self.spark.read.schema(SCHEMAS[name]).parquet(file.path)

    def texts(self, name: str, tasks_per_core: int = 1) -> DataFrame:
        """Read a table for CPU-heavy processing, repartitioning small inputs across all cores."""
        return repartition_if_needed(
            self.table(name), *_UNIQUE_KEYS.get(name, []), tasks_per_core=tasks_per_core
        )

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The words excluded from indexing and lookups."""
        rows = self.table("stop_words").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"the stop_words table has more than {MAX_STOP_WORDS} rows"
            )
        return tuple(row.word for row in rows if row.word is not None)
