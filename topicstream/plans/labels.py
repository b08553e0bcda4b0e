"""The individual steps of classifying archived messages against the stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from topicstream.analytics import coverage, judged, labels
from topicstream.functions.text import printable_ascii
from topicstream.model.classifier import english_word_sets, filter_matched
from topicstream.model.leaderboard import (
    Leaderboard,
    count_by_topic,
    fill_missing_topics,
)
from topicstream.model.terms import with_weights
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset


def message_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English message's printable ASCII text and distinct words for index lookup."""
    word_sets = inputs.load_word_sets(
        Dataset(spark, data_dir), "record_id", "user_name", "text"
    )
    clean_text = printable_ascii("text").alias("clean_text")
    return word_sets.select("record_id", "user_name", clean_text, "words")


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each message's words found in the index and the topics they map to."""
    dataset = Dataset(spark, data_dir)
    word_sets = inputs.load_word_sets(dataset, "record_id")
    return coverage.lookup_coverage(word_sets, inputs.load_stored_entries(dataset))


def score_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message against the ten largest topics, regardless of its assigned label."""
    dataset = Dataset(spark, data_dir)
    weights = with_weights(
        inputs.load_stored_entries(dataset), inputs.stored_totals(dataset).topics
    )
    top_topics = (
        dataset.table("stored_totals")
        .orderBy(desc("word_count"), "subreddit")
        .limit(10)
    )
    return labels.score_campaign_topics(
        inputs.load_word_sets(dataset, "record_id"), weights, top_topics
    )


def top_k_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's top three topics and whether they meet the minimum size for a label."""
    dataset = Dataset(spark, data_dir)
    word_sets = inputs.load_word_sets(dataset, "record_id")
    return labels.get_top_candidates(word_sets, inputs.load_stored_classifier(dataset))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each English message with its topic, or with the reason no topic matched."""
    dataset = Dataset(spark, data_dir)
    word_sets = inputs.load_word_sets(dataset, "record_id", "user_name")
    return inputs.load_stored_classifier(dataset).label(word_sets).drop("words")


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all known topics by message count. The top ten form the leaderboard."""
    dataset = Dataset(spark, data_dir)
    return labels.rank_topics(
        inputs.load_matched_messages(dataset), dataset.table("stored_totals")
    )


def leaderboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot row that streaming the full archive would publish, to restore the page."""
    dataset = Dataset(spark, data_dir)
    counts = count_by_topic(inputs.load_matched_messages(dataset))
    return Leaderboard().snapshot(
        fill_missing_topics(counts, dataset.table("stored_totals"))
    )


def label_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three words that contributed most to each message's label."""
    dataset = Dataset(spark, data_dir)
    classifier = inputs.load_stored_classifier(dataset)
    matched = filter_matched(
        classifier.label(inputs.load_word_sets(dataset, "record_id"))
    )
    return labels.explain_labels(matched, classifier.weights)


def classifier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the candidate count and minimum topic size affect matching."""
    dataset = Dataset(spark, data_dir)
    return labels.sweep_rule_parameters(
        inputs.load_word_sets(dataset), inputs.load_stored_classifier(dataset)
    )


def message_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored classifier against human labels for each topic."""
    dataset = Dataset(spark, data_dir)
    ground_truth = judged.get_judged_messages(
        dataset.table("messages"), dataset.table("message_judgements")
    )
    word_sets = english_word_sets(ground_truth, dataset.stop_words).select(
        "verdict", "words"
    )
    return judged.evaluate_labels(word_sets, inputs.load_stored_classifier(dataset))


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary message words, which show when the stored index needs rebuilding."""
    dataset = Dataset(spark, data_dir)
    word_sets = inputs.load_word_sets(dataset, "user_id", "received_at")
    return coverage.missing_words(word_sets, inputs.load_stored_entries(dataset))


def words_lost_to_stripping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words the classifier misses because non-ASCII characters are stripped from messages."""
    dataset = Dataset(spark, data_dir)
    index = dataset.table("stored_index")
    return coverage.stripped_words(
        inputs.load_word_sets(dataset, "text"), index, dataset.stop_words
    )
