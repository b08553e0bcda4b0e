"""Queries for each stage of building the inverted index, and checks on the stored index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from topicstream.analytics import index_health
from topicstream.functions.text import words
from topicstream.model.classifier import Classifier
from topicstream.model.index import entry_table, pack_index, prune_entries
from topicstream.model.terms import (
    TopicTotals,
    aggregate_topic_totals,
    count_words,
    filter_valid_posts,
    with_weights,
)
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset
from topicstream.sources.scratch import scratch_folder

TOPICS_KEPT_PER_WORD = 20


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post the same way the index does, preserving word order."""
    dataset = Dataset(spark, data_dir)
    tokenized = filter_valid_posts(dataset.texts("posts")).withColumn(
        "words", words("body", dataset.stop_words)
    )
    return tokenized.select(
        "post_id", "subreddit", "words", size("words").alias("word_count")
    )


def topic_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, word occurrences and distinct words per topic, and add the number of topics."""
    dataset = Dataset(spark, data_dir)
    totals = TopicTotals.pinned(
        aggregate_topic_totals(count_words(dataset.texts("posts"), dataset.stop_words))
    )
    return totals.rows.withColumn("known_topics", lit(totals.topics).cast("bigint"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count and relative frequency in each topic."""
    return inputs.load_post_terms(Dataset(spark, data_dir)).frequencies()


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's inverse topic frequency, which is higher for words in fewer topics."""
    return inputs.load_post_terms(Dataset(spark, data_dir)).word_weights()


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one index row per word in the posts, with its topics in frequency order and as JSON."""
    return pack_index(inputs.load_post_terms(Dataset(spark, data_dir)).frequencies())


def stored_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored index as one row per word and topic, with its scoring weight."""
    dataset = Dataset(spark, data_dir)
    entries = with_weights(
        inputs.load_stored_entries(dataset), inputs.stored_totals(dataset).topics
    )
    return entries.drop("place")


def stored_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topics found in only one stored table, and how far each frequency sum is from 1."""
    dataset = Dataset(spark, data_dir)
    return index_health.audit_model(
        inputs.load_stored_entries(dataset), dataset.table("stored_totals")
    )


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each topic's stored frequencies and those of the current posts."""
    dataset = Dataset(spark, data_dir)
    current_frequencies = inputs.load_post_terms(dataset).frequencies()
    return index_health.measure_drift(
        inputs.load_stored_entries(dataset), current_frequencies
    )


def relabel_after_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how message labels would change if the store were rebuilt from the current posts."""
    dataset = Dataset(spark, data_dir)
    rebuilt = index_health.rebuild_classifier(
        dataset.texts("posts"), dataset.stop_words
    )
    return index_health.count_label_transitions(
        inputs.load_word_sets(dataset), inputs.load_stored_classifier(dataset), rebuilt
    )


def pruned_index_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index pruned to each word's top topics, and count the labels that stay the same."""
    dataset = Dataset(spark, data_dir)
    entries = inputs.load_stored_entries(dataset)
    totals = inputs.stored_totals(dataset)
    pruned_table = entry_table(scratch_folder(spark, "pruned-index"))
    pruned_table.replace(prune_entries(entries, TOPICS_KEPT_PER_WORD))
    full_classifier = Classifier(entries, totals)
    pruned_classifier = Classifier(pruned_table.read(), totals)
    transitions = index_health.count_label_transitions(
        inputs.load_word_sets(dataset), full_classifier, pruned_classifier
    )
    return index_health.compute_label_agreement(transitions)


def topic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's confusion matrix on a time-based holdout of posts."""
    dataset = Dataset(spark, data_dir)
    return index_health.compute_holdout_confusion(
        dataset.texts("posts"), dataset.stop_words, inputs.POSTS_HELD_OUT_FROM
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's precision and recall per topic on a time-based holdout of posts."""
    return index_health.compute_precision_recall(topic_confusion(spark, data_dir))
