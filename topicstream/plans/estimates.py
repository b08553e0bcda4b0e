"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.analytics import estimates
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset
from topicstream.sources.scratch import scratch_folder


def approx_topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct word count, to size an index before building it."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_vocabulary_sizes(
        dataset.texts("posts"), dataset.stop_words
    )


def approx_topic_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's rolling seven-day distinct authors from persisted daily sketches."""
    matched = inputs.load_matched_messages(
        Dataset(spark, data_dir), "user_id", "created_at"
    )
    sketch_table = estimates.daily_audience_table(scratch_folder(spark, "audiences"))
    sketch_table.replace(estimates.build_daily_audience_sketches(matched))
    return estimates.estimate_rolling_audiences(sketch_table.read())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: words that make up at least 0.1% of forum word occurrences."""
    dataset = Dataset(spark, data_dir)
    return estimates.find_heavy_hitter_words(dataset.texts("posts"), dataset.stop_words)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the top-match score in each topic, to choose a confidence threshold."""
    return estimates.estimate_score_quantiles(
        inputs.load_matched_messages(Dataset(spark, data_dir))
    )


def sampled_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message counts per topic by labelling a 10% random sample."""
    dataset = Dataset(spark, data_dir)
    word_sets = inputs.load_word_sets(dataset, "record_id")
    return estimates.estimate_counts_from_sample(
        word_sets, inputs.load_stored_classifier(dataset)
    )
