"""Index quality checks: consistency, drift, impact of pruning, and accuracy."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from topicstream.model.classifier import RELATIVE_SIZE_RULE, Classifier
from topicstream.model.terms import count_terms, post_word_sets
from topicstream.sources.scratch import materialize


def audit_model(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute index statistics per topic and flag topics missing from either table."""
    index_stats = entries.groupBy("subreddit").agg(
        count("*").alias("indexed_words"),
        count_if(col("topic_count") == 1).alias("exclusive_words"),
        F.sum("frequency").alias("frequency_sum"),
    )
    status = (
        when(col("word_count").isNull(), "missing_total")
        .when(col("indexed_words").isNull(), "unindexed")
        .otherwise("present")
    )
    joined = totals.select("subreddit", "word_count").join(
        index_stats, "subreddit", "full"
    )
    return joined.withColumn("status", status).fillna(0, index_stats.columns[1:])


def measure_drift(old_entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Compute shared, added and removed word counts and total variation distance per topic."""
    join_keys = ["word", "subreddit"]
    old_freq, new_freq = col("old"), col("new")
    joined = old_entries.select(*join_keys, col("frequency").alias("old")).join(
        new_entries.select(*join_keys, col("frequency").alias("new")), join_keys, "full"
    )
    return joined.groupBy("subreddit").agg(
        count_if(old_freq.isNotNull() & new_freq.isNotNull()).alias("shared_words"),
        count_if(old_freq.isNull()).alias("new_words"),
        count_if(new_freq.isNull()).alias("lost_words"),
        (F.sum(F.abs(zeroifnull(old_freq) - zeroifnull(new_freq))) / 2).alias(
            "distance"
        ),
    )


def count_label_transitions(
    word_sets: DataFrame, old_classifier: Classifier, new_classifier: Classifier
) -> DataFrame:
    """Count records by the pair of labels assigned by the two classifiers.

    The old labels are materialized because scoring against a large index rescans its input.
    """
    old_labels = old_classifier.label(word_sets.select("words")).select(
        "words", col("label").alias("old_label")
    )
    label_pairs = new_classifier.label(materialize(old_labels)).withColumnRenamed(
        "label", "new_label"
    )
    return label_pairs.groupBy("old_label", "new_label").agg(
        count("*").alias("record_count")
    )


def compute_label_agreement(transitions: DataFrame) -> DataFrame:
    """Compute the agreement rate per old label from :func:`count_label_transitions` output."""
    unchanged_count = when(
        col("old_label") == col("new_label"), col("record_count")
    ).otherwise(0)
    counts = transitions.groupBy(col("old_label").alias("label")).agg(
        F.sum("record_count").alias("record_count"),
        F.sum(unchanged_count).alias("unchanged_count"),
    )
    return counts.withColumn("agreement", col("unchanged_count") / col("record_count"))


def rebuild_classifier(posts: DataFrame, stop_words: Collection[str]) -> Classifier:
    """Build a classifier from an index of only the given posts."""
    terms = count_terms(posts, stop_words)
    return Classifier(terms.entries(), terms.totals, RELATIVE_SIZE_RULE)


def split_posts(
    posts: DataFrame, stop_words: Collection[str], cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split posts into a training set before ``cutoff`` and a test set with distinct ``words``."""
    is_before_cutoff = col("created_at") < lit(cutoff)
    return posts.filter(is_before_cutoff), post_word_sets(
        posts.filter(~is_before_cutoff), stop_words
    )


def compute_holdout_confusion(
    posts: DataFrame, stop_words: Collection[str], cutoff: datetime
) -> DataFrame:
    """Train on posts before ``cutoff`` and compute a confusion matrix on the later posts.

    ``subreddit`` is the true topic; ``predicted`` is null for unmatched posts.
    """
    train_df, test_df = split_posts(posts, stop_words, cutoff)
    labelled = rebuild_classifier(train_df, stop_words).label(
        test_df.select("subreddit", "words")
    )
    predicted = when(col("matched"), col("label")).alias("predicted")
    return labelled.groupBy("subreddit", predicted).agg(count("*").alias("post_count"))


def compute_precision_recall(confusion: DataFrame) -> DataFrame:
    """Compute precision and recall per topic from :func:`compute_holdout_confusion` output."""
    post_count = col("post_count")
    evaluated = confusion.withColumn("is_right", col("subreddit") == col("predicted"))
    unpivoted = evaluated.unpivot(
        ["post_count", "is_right"], ["subreddit", "predicted"], "role", "topic"
    )
    is_actual = col("role") == "subreddit"
    counts = (
        unpivoted.dropna(subset="topic")
        .groupBy(col("topic").alias("subreddit"))
        .agg(
            F.sum(when(is_actual, post_count).otherwise(0)).alias("actual_count"),
            F.sum(when(is_actual, 0).otherwise(post_count)).alias("predicted_count"),
            F.sum(when(is_actual & col("is_right"), post_count).otherwise(0)).alias(
                "correct_count"
            ),
        )
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide("correct_count", "predicted_count"),
            "recall_rate": try_divide("correct_count", "actual_count"),
        }
    )
