"""Approximate aggregations using sketches and sampling, for when exact ones are too expensive."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
)

from topicstream.functions.clock import utc_date
from topicstream.functions.numbers import hash_bucket
from topicstream.model.classifier import Classifier, filter_matched
from topicstream.model.leaderboard import count_by_topic, fill_missing_topics
from topicstream.model.terms import post_words
from topicstream.operators.frequent import frequent_items
from topicstream.sources.location import Location
from topicstream.sources.tables import Table

# HyperLogLog with 2^13 buckets: at most 8 KiB, and a standard error near 1%.
_SKETCH_BITS = 13
_SAMPLE_SEED = 7


def estimate_vocabulary_sizes(
    posts: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return each topic's exact word count and approximate distinct word count."""
    estimate = hll_sketch_estimate(hll_sketch_agg("word", _SKETCH_BITS))
    by_topic = post_words(posts, stop_words).groupBy("subreddit")
    return by_topic.agg(
        count("word").alias("word_count"), estimate.alias("distinct_estimate")
    )


def daily_audience_table(folder: Location) -> Table:
    """Return the table that stores the output of :func:`build_daily_audience_sketches`."""
    return Table(
        folder, "subreddit string, event_day date, message_count bigint, authors binary"
    )


def build_daily_audience_sketches(matched: DataFrame) -> DataFrame:
    """Compute the message count and a mergeable HLL sketch of authors per topic and UTC day."""
    return (
        matched.dropna(subset=["user_id", "created_at"])
        .groupBy("subreddit", utc_date("created_at").alias("event_day"))
        .agg(
            count("*").alias("message_count"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("authors"),
        )
    )


def estimate_rolling_audiences(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct authors over a trailing window of ``days`` days.

    Requires only the output of :func:`build_daily_audience_sketches`.
    """
    topic_window = Window.partitionBy("subreddit").orderBy(unix_date("event_day"))
    merged_sketch = hll_union_agg("authors").over(
        topic_window.rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(merged_sketch)
    return daily_sketches.select(
        "subreddit", "event_day", "message_count", estimate.alias("author_estimate")
    )


def find_heavy_hitter_words(
    posts: DataFrame, stop_words: Collection[str], min_share: float = 0.001
) -> DataFrame:
    """Find all words that account for at least ``min_share`` of occurrences.

    May include false positives, but none below 75% of that threshold.
    """
    heavy_hitters = frequent_items(
        post_words(posts, stop_words), "word", min_share, min_share / 4
    )
    return heavy_hitters.toDF("word", "occurrence_estimate", "total_words")


def estimate_score_quantiles(matched: DataFrame) -> DataFrame:
    """Estimate each topic's 10th, 50th and 90th score percentiles, within 0.1% rank error."""
    percents = (10, 50, 90)
    quantiles = percentile_approx(
        "score", [percent / 100 for percent in percents], 1_000
    )
    return matched.groupBy("subreddit").agg(
        count("*").alias("message_count"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
    )


def estimate_counts_from_sample(
    word_sets: DataFrame, classifier: Classifier, sampling_factor: int = 10
) -> DataFrame:
    """Estimate message counts per topic from a ``1 / sampling_factor`` sample of records.

    Sampling hashes ``record_id``, so it is deterministic and runs before any text is
    tokenized or scored.
    """
    sampled = word_sets.filter(
        hash_bucket(sampling_factor, "record_id", lit(_SAMPLE_SEED)) == 0
    )
    counts = count_by_topic(filter_matched(classifier.label(sampled.select("words"))))
    return fill_missing_topics(counts, classifier.totals.rows).select(
        "subreddit",
        col("message_count").alias("sampled_count"),
        (col("message_count") * sampling_factor).alias("count_estimate"),
    )
