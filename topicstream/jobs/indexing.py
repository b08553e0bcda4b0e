"""Batch jobs that build the store's per-topic word counts and inverted index from forum dumps."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from topicstream.config import Config
from topicstream.model.counts import SavedCounts
from topicstream.model.index import pack_index
from topicstream.model.terms import TermCounts, count_terms, post_words
from topicstream.sources.dumps import post_texts
from topicstream.sources.lines import read_lines
from topicstream.sources.scratch import temporary_tables
from topicstream.sources.store import Store
from topicstream.sources.tables import WriteMarker

FULL_RUN = "all dumps"


@dataclass(frozen=True)
class IndexRun:
    """The term counts of one indexing run. Setting ``mark`` makes both of its writes idempotent.

    Stored values are replaced, not incremented. Topics and words absent from the run are unchanged.
    """

    terms: TermCounts
    name: str = FULL_RUN
    mark: WriteMarker | None = None

    @classmethod
    def of_dump(
        cls, spark: SparkSession, name: str, path: str, stop_words: Collection[str]
    ) -> IndexRun:
        """Create a run for the single dump at ``path``, tracked in the store by ``name``."""
        return cls(
            count_terms(read_posts(spark, path), stop_words), name, _dump_mark(name)
        )

    def write_totals(self, store: Store) -> None:
        """Upsert the totals for this run's topics."""
        totals = self.terms.totals.rows.withColumn("run", lit(self.name))
        store.totals.upsert(totals, self.mark)

    def write(self, store: Store) -> None:
        """Upsert the topic totals, then the complete index entries for this run's words."""
        self.write_totals(store)
        entries = pack_index(self.terms.frequencies()).withColumn("run", lit(self.name))
        store.index.upsert(entries, self.mark)


def run_index_job(spark: SparkSession, config: Config) -> Store:
    """Index all configured dumps into the configured store in a single run."""
    config.paths.require("dumps", "store")
    store = config.store(spark)
    posts = read_posts(spark, *config.paths.dumps)
    with temporary_tables():
        IndexRun(count_terms(posts, config.text.stop_words)).write(store)
    return store


def run_totals_job(spark: SparkSession, config: Config) -> Store:
    """Write only the topic totals of :func:`run_index_job`, avoiding the shuffle by word."""
    config.paths.require("dumps", "store")
    store = config.store(spark)
    posts = read_posts(spark, *config.paths.dumps)
    by_topic = post_words(posts, config.text.stop_words).groupBy("subreddit")
    totals = by_topic.agg(count("word").alias("word_count"), lit(FULL_RUN).alias("run"))
    store.totals.upsert(totals)
    return store


def run_merge_job(spark: SparkSession, config: Config) -> Store:
    """Merge the configured dumps into the store's saved counts and index the cumulative result.

    Equivalent to a full rebuild over all merged dumps, but reads only the new ones.
    """
    config.paths.require("dumps", "store")
    store = config.store(spark)
    counts = SavedCounts(store.folder / "merged")
    for path in config.paths.dumps:
        merge_dump(spark, path, path, counts, config.text.stop_words)
    with temporary_tables():
        IndexRun(counts.read()).write(store)
    return store


def index_each_dump(
    spark: SparkSession,
    dumps: Mapping[str, str],
    store: Store,
    stop_words: Collection[str],
) -> None:
    """Index each dump in a separate run, in name order, skipping dumps already indexed.

    Safe to rerun after an interruption at any point: only the missing writes are performed.
    """
    for name in sorted(dumps):
        if not store.index.has(_dump_mark(name)):
            with temporary_tables():
                IndexRun.of_dump(spark, name, dumps[name], stop_words).write(store)


def merge_dump(
    spark: SparkSession,
    name: str,
    path: str,
    counts: SavedCounts,
    stop_words: Collection[str],
) -> bool:
    """Merge a dump's word counts into ``counts``. Return False if ``name`` was already merged."""
    return counts.add(read_posts(spark, path), stop_words, _dump_mark(name))


def with_outcome(
    after: DataFrame, before: DataFrame, join_key: str, run_name: str = FULL_RUN
) -> DataFrame:
    """Add an ``outcome`` column showing whether the run replaced, inserted or kept each row."""
    existing_keys = before.select(join_key, lit(True).alias("was_stored"))
    upsert_outcome = when(col("was_stored"), "replaced").otherwise("inserted")
    outcome = when(col("run") == run_name, upsert_outcome).otherwise("kept")
    return (
        after.join(existing_keys, join_key, "left")
        .withColumn("outcome", outcome)
        .drop("was_stored")
    )


def read_posts(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the topic and body of every valid post in the dumps at ``paths``."""
    return post_texts(read_lines(spark, paths))


def _dump_mark(name: str) -> WriteMarker:
    return WriteMarker(f"dump {name}")
