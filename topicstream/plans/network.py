"""Influence, cascades and communities in the response graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topicstream.analytics import network
from topicstream.functions.text import word_set
from topicstream.model.classifier import is_english_text
from topicstream.model.records import deduplicate_messages
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank. Responses from influential accounts carry more weight."""
    return network.compute_influence(
        Dataset(spark, data_dir).table("messages"), iterations=20
    )


def topic_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank per topic, using only the responses on that topic."""
    dataset = Dataset(spark, data_dir)
    matched = inputs.load_matched_messages(
        dataset, "message_id", "user_id", "parent_user_id"
    )
    return network.compute_influence(matched, iterations=10, within="subreddit")


def message_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root message and size of each message's cascade."""
    return network.compute_cascades(Dataset(spark, data_dir).table("messages"))


def thread_context_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with its own topic, falling back to its thread's topic if unmatched."""
    dataset = Dataset(spark, data_dir)
    deduplicated = deduplicate_messages(
        dataset.table("messages"), "parent_id", "lang", "text"
    )
    words = when(is_english_text(), word_set("text", dataset.stop_words)).alias("words")
    labelled = inputs.load_stored_classifier(dataset).label(
        deduplicated.select("message_id", "parent_id", words)
    )
    matched_topic = when(col("matched"), col("label"))
    return network.propagate_thread_topics(
        labelled.withColumn("subreddit", matched_topic)
    )


def topic_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic transitions from messages to responses, so bids can target follow-up topics."""
    matched = inputs.load_matched_messages(
        Dataset(spark, data_dir), "message_id", "parent_id"
    )
    return network.count_topic_transitions(matched)


def influence_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the ten accounts that receive the most responses."""
    return network.compute_hub_distances(Dataset(spark, data_dir).table("messages"))


def influencer_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten accounts for a campaign that together engage many distinct users."""
    return network.choose_influencers(Dataset(spark, data_dir).table("messages"))


def mutual_response_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that respond to each other, ignoring one-way edges."""
    return network.find_reciprocal_components(
        Dataset(spark, data_dir).table("messages")
    )


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly respond to each other, for audience targeting."""
    return network.detect_communities(Dataset(spark, data_dir).table("messages"))
