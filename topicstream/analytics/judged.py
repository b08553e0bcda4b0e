"""Classifier evaluation against human annotations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count_if,
    explode,
    max_by,
    try_divide,
    when,
)

from topicstream.model.classifier import Classifier
from topicstream.model.records import deduplicate_messages
from topicstream.operators.joins import join_lookup


def get_judged_messages(messages: DataFrame, judgements: DataFrame) -> DataFrame:
    """Return ``lang``, ``text`` and ``verdict`` for messages where a majority of annotators agree.

    A null verdict means that no topic applies.
    """
    votes = col("count")
    verdicts = (
        judgements.groupBy("message_id", "subreddit")
        .count()
        .groupBy("message_id")
        .agg(
            max_by("subreddit", votes).alias("verdict"),
            (2 * F.max(votes) > F.sum(votes)).alias("has_majority"),
        )
        .filter("has_majority")
    )
    return deduplicate_messages(
        join_lookup(messages, verdicts, "message_id"), "lang", "text", "verdict"
    )


def evaluate_labels(ground_truth: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute precision, recall and error counts per topic from ``words`` and ``verdict``."""
    verdict = col("verdict")
    predicted = col("predicted")
    topic = col("subreddit")
    is_actual = topic == verdict
    is_predicted = topic == predicted
    count_conditions = {
        "actual_count": is_actual,
        "predicted_count": is_predicted,
        "correct_count": is_actual & is_predicted,
        "top_three_count": is_actual & array_contains("candidates.subreddit", topic),
        "unmatched_count": is_actual & predicted.isNull(),
        "off_topic_count": is_predicted & verdict.isNull(),
    }
    relevant_topics = array_compact(array_distinct(array(verdict, predicted)))
    return (
        classifier.with_candidates(ground_truth)
        .withColumn("predicted", classifier.winner(col("candidates"))["subreddit"])
        .withColumn("subreddit", explode(relevant_topics))
        .groupBy("subreddit")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("precision_rate", try_divide("correct_count", "predicted_count"))
        .withColumn("recall_rate", try_divide("correct_count", "actual_count"))
    )


def is_correct() -> Column:
    """Check whether the predicted topic equals ``verdict``, treating unmatched rows as null."""
    return when(col("matched"), col("label")).eqNullSafe(col("verdict"))
