"""Author and audience queries for each topic."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.analytics import audience
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset


def top_authors_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three display names with the most messages in each topic."""
    matched = inputs.load_matched_messages(Dataset(spark, data_dir), "user_name")
    return audience.rank_names_by_activity(matched)


def topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's reach from its authors and their latest follower counts."""
    dataset = Dataset(spark, data_dir)
    return audience.compute_reach(
        inputs.load_matched_messages(dataset, "user_id"), dataset.table("messages")
    )


def topic_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top ten authors by how many other users reshare or reply on that topic."""
    dataset = Dataset(spark, data_dir)
    matched = inputs.load_matched_messages(dataset, "user_id", "message_id")
    return audience.rank_authors_by_responders(matched, dataset.table("messages"))


def forum_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five forum authors with the most votes in each topic."""
    return audience.rank_authors_by_votes(Dataset(spark, data_dir).table("posts"))


def scheduled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that post at regular intervals: likely bots to exclude from influencer lists."""
    return audience.detect_periodic_authors(Dataset(spark, data_dir).table("messages"))


def author_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's main topic and how concentrated their messages are across topics."""
    return audience.build_author_profiles(_load_author_interests(spark, data_dir))


def topic_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the author overlap of each topic pair, to avoid paying twice for one audience."""
    return audience.compute_audience_overlap(_load_author_interests(spark, data_dir))


def approx_lookalike_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five authors with similar interests for each author, for audience expansion."""
    return audience.find_similar_authors(_load_author_interests(spark, data_dir))


def _load_author_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.count_author_interests(
        inputs.load_matched_messages(Dataset(spark, data_dir), "user_id")
    )
