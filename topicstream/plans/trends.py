"""Topic, word and hashtag trends over time."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.analytics import trends
from topicstream.functions.clock import DAYS_PER_WEEK
from topicstream.model.classifier import english_word_sets, filter_matched
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset


def daily_topic_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most discussed topics with their previous-day ranks."""
    return trends.rank_daily_topics(
        inputs.load_matched_messages(Dataset(spark, data_dir), "created_at")
    )


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three topics by growth over their trailing 24-hour baseline."""
    return trends.find_trending_topics(
        inputs.load_matched_messages(Dataset(spark, data_dir), "created_at")
    )


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the start and end of each topic burst, to estimate how long to keep a bid raised."""
    return trends.detect_bursts(
        inputs.load_matched_messages(Dataset(spark, data_dir), "created_at")
    )


def bid_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty topics by expected impressions next week, based on reach and growth."""
    dataset = Dataset(spark, data_dir)
    recent_messages = trends.filter_recent_messages(
        dataset.texts("messages"), days=2 * DAYS_PER_WEEK
    )
    word_sets = english_word_sets(recent_messages, dataset.stop_words)
    classifier_input = word_sets.select("message_id", "age", "user_info", "words")
    matched = filter_matched(
        inputs.load_stored_classifier(dataset).label(classifier_input)
    )
    return trends.rank_topics_by_expected_impressions(matched, days=DAYS_PER_WEEK)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's twenty fastest-rising message words, including words not in the index."""
    return trends.find_trending_words(
        inputs.load_word_sets(Dataset(spark, data_dir), "created_at")
    )


def topic_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten most used hashtags and how specific they are to that topic."""
    return trends.rank_hashtags(
        inputs.load_matched_messages(Dataset(spark, data_dir), "hashtags")
    )


def topic_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours when each topic is overrepresented relative to all topics, to schedule bids."""
    return trends.compute_hourly_distribution(
        inputs.load_matched_messages(Dataset(spark, data_dir), "created_at")
    )


def forum_versus_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's share of posts and messages to find those popular in only one source."""
    dataset = Dataset(spark, data_dir)
    return trends.compare_shares(
        dataset.table("posts"), inputs.load_matched_messages(dataset)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's late-arrival rate at several thresholds, to choose a watermark."""
    return trends.compute_late_arrival_rates(Dataset(spark, data_dir).table("messages"))
