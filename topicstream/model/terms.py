"""Word counts per topic, and the frequencies and weights derived from them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline_outer,
    lit,
    log,
    size,
    when,
)

from topicstream.functions.text import is_stop_word, tokens, words
from topicstream.operators.joins import join_lookup
from topicstream.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class TopicTotals:
    """The ``word_count`` of each known ``subreddit``, with the overall topic and word counts."""

    rows: DataFrame
    topics: int
    words: int

    @classmethod
    def of(cls, df: DataFrame) -> TopicTotals:
        """Compute the overall counts from a stored totals table."""
        return cls(df, *df.agg(*_total_aggregates().values()).first())

    @classmethod
    def pinned(cls, df: DataFrame) -> TopicTotals:
        """Compute the overall counts and materialize ``df`` to isolate it from later changes."""
        snapshot_df, metrics = materialize_with_metrics(df, **_total_aggregates())
        return cls(snapshot_df, **metrics)


@dataclass(frozen=True)
class TermCounts:
    """``occurrences`` by ``word`` and ``subreddit``, with the corresponding topic totals."""

    counts: DataFrame
    totals: TopicTotals

    def frequencies(self) -> DataFrame:
        """Return the counts with ``frequency``: occurrences divided by the topic's word count."""
        joined_df = join_lookup(
            self.counts, self.totals.rows.select("subreddit", "word_count"), "subreddit"
        )
        frequency = col("occurrences") / col("word_count")
        return joined_df.select(
            "word", "subreddit", "occurrences", frequency.alias("frequency")
        )

    def word_weights(self) -> DataFrame:
        """Return each word's total ``occurrences``, ``topic_count`` and IDF ``weight``."""
        word_stats = self.counts.groupBy("word").agg(
            F.sum("occurrences").alias("occurrences"), count("*").alias("topic_count")
        )
        return word_stats.withColumn(
            "weight", inverse_topic_frequency(self.totals.topics)
        )

    def entries(self) -> DataFrame:
        """Return the frequencies with ``topic_count``, the number of topics containing the word."""
        return join_lookup(
            self.frequencies(),
            self.word_weights().select("word", "topic_count"),
            "word",
        )


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null topic and body. An empty body is valid."""
    return posts.filter(col("subreddit").isNotNull() & col("body").isNotNull())


def post_word_sets(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the valid posts, each with the distinct ``words`` of its body."""
    return filter_valid_posts(posts).withColumn(
        "words", array_distinct(words("body", stop_words))
    )


def post_words(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one ``subreddit`` and ``word`` row per occurrence, plus a null-word row per post.

    The sentinel row is used to count posts and preserves topics that have no words.
    """
    word = col("word")
    tokens_with_sentinel = concat(tokens("body"), array(lit(None).cast("string")))
    occurrences = filter_valid_posts(posts).select(
        "subreddit", explode(tokens_with_sentinel).alias("word")
    )
    return occurrences.filter(word.isNull() | ~is_stop_word(word, stop_words))


def post_phrases(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Like :func:`post_words`, but emit a ``phrase`` for each bigram without a stop word."""
    first, second = col("first"), col("second")
    bigrams = (
        filter_valid_posts(posts)
        .withColumn("first", tokens("body"))
        .withColumn("second", F.slice(first, 2, size(first)))
        .select("subreddit", inline_outer(arrays_zip(first, second)))
    )
    is_phrase = ~is_stop_word(first, stop_words) & ~is_stop_word(second, stop_words)
    phrase = concat(first, lit(" "), second).alias("phrase")
    return bigrams.filter(second.isNull() | is_phrase).select("subreddit", phrase)


def count_words(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Aggregate :func:`post_words` into ``occurrences``. Counts are additive across batches."""
    occurrences = post_words(posts, stop_words)
    return occurrences.groupBy("word", "subreddit").agg(count("*").alias("occurrences"))


def aggregate_topic_totals(tally: DataFrame) -> DataFrame:
    """Aggregate word counts into ``post_count``, ``word_count`` and ``distinct_words`` per topic."""
    is_post_sentinel = col("word").isNull()
    return tally.groupBy("subreddit").agg(
        F.sum(when(is_post_sentinel, col("occurrences")).otherwise(0)).alias(
            "post_count"
        ),
        F.sum(when(is_post_sentinel, 0).otherwise(col("occurrences"))).alias(
            "word_count"
        ),
        count("word").alias("distinct_words"),
    )


def count_terms(posts: DataFrame, stop_words: Collection[str]) -> TermCounts:
    """Count the words of ``posts`` by topic, reading and tokenizing each post once."""
    word_counts = materialize(count_words(posts, stop_words))
    return TermCounts(
        word_counts.filter(col("word").isNotNull()),
        TopicTotals.pinned(aggregate_topic_totals(word_counts)),
    )


def inverse_topic_frequency(num_topics: int) -> Column:
    """Return a term's IDF over topics: ln(``num_topics`` / ``topic_count``), 0 if in every topic."""
    return log(lit(num_topics) / col("topic_count"))


def with_weights(entries: DataFrame, num_topics: int) -> DataFrame:
    """Add ``weight``: the word's TF-IDF contribution to the topic's score."""
    return entries.withColumn(
        "weight", col("frequency") * inverse_topic_frequency(num_topics)
    )


def _total_aggregates() -> dict[str, Column]:
    return {"topics": count("*"), "words": coalesce(F.sum("word_count"), lit(0))}
