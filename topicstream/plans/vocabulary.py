"""Keyword and phrase extraction, topic similarity and word associations."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.analytics import vocabulary
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each topic's twenty most distinctive words as keywords to bid on."""
    return vocabulary.extract_keywords(inputs.load_post_terms(Dataset(spark, data_dir)))


def topic_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each topic's ten most distinctive bigrams."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.extract_key_phrases(dataset.texts("posts"), dataset.stop_words)


def similar_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's five most similar topics by vocabulary, to broaden a campaign."""
    return vocabulary.find_similar_topics(
        inputs.load_post_terms(Dataset(spark, data_dir))
    )


def topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics that are transitively connected by vocabulary similarity."""
    return vocabulary.group_topics(inputs.load_post_terms(Dataset(spark, data_dir)))


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five words most associated with each message word, for keyword expansion."""
    return vocabulary.find_associated_words(
        inputs.load_word_sets(Dataset(spark, data_dir), "record_id")
    )
