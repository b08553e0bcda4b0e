"""Trained classifiers, forecasting, clustering, latent themes and word embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicstream.analytics.audience import count_author_interests
from topicstream.analytics.index_health import split_posts
from topicstream.learning import (
    embeddings,
    forecast,
    responses,
    segments,
    suggestions,
    themes,
)
from topicstream.learning.bayes import TopicModel
from topicstream.model.terms import count_terms, post_word_sets
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset
from topicstream.sources.scratch import scratch_folder


def naive_bayes_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on the posts and predict each English message's topic and probability."""
    dataset = Dataset(spark, data_dir)
    model = TopicModel(scratch_folder(spark, "model"))
    model.train_additive(inputs.load_post_terms(dataset))
    predictions = model.predict(inputs.load_word_sets(dataset, "record_id"))
    return predictions.select(
        "record_id", col("predicted").alias("subreddit"), "probability"
    )


def learned_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier posts and return the actual and predicted topics of later posts."""
    dataset = Dataset(spark, data_dir)
    train_posts, test_posts = split_posts(
        dataset.texts("posts"), dataset.stop_words, inputs.POSTS_HELD_OUT_FROM
    )
    model = TopicModel(scratch_folder(spark, "model"))
    model.train_interpolated(count_terms(train_posts, dataset.stop_words))
    return model.predict(test_posts.select("post_id", "subreddit", "words")).drop(
        "probability"
    )


def response_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new message's predicted reshare or reply probability and the actual outcome."""
    originals = responses.get_original_messages(
        Dataset(spark, data_dir).texts("messages")
    )
    return responses.predict_responses(originals, inputs.MESSAGES_HELD_OUT_FROM)


def topic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's daily post count two weeks ahead, alongside the actual counts."""
    posts = Dataset(spark, data_dir).table("posts")
    return forecast.forecast_posts(posts, inputs.POSTS_HELD_OUT_FROM.date())


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into at most twelve segments by topic distribution."""
    matched = inputs.load_matched_messages(Dataset(spark, data_dir), "user_id")
    centroids = segments.centroid_table(scratch_folder(spark, "centres"))
    return segments.segment_authors(count_author_interests(matched), centroids)


def author_next_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new topics per author and flag those the author later posted about."""
    matched = inputs.load_matched_messages(
        Dataset(spark, data_dir), "user_id", "created_at"
    )
    return suggestions.evaluate_suggestions(matched, inputs.MESSAGES_HELD_OUT_FROM)


def unmatched_message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes and their typical words from unmatched messages as candidate new topics."""
    dataset = Dataset(spark, data_dir)
    return themes.compute_unmatched_themes(
        inputs.load_stored_classifier(dataset).label(inputs.load_word_sets(dataset))
    )


def latent_forum_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find latent themes across subreddits, with their words and per-subreddit distribution."""
    dataset = Dataset(spark, data_dir)
    return themes.compute_forum_themes(
        post_word_sets(dataset.texts("posts"), dataset.stop_words)
    )


def word_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's five nearest neighbours by embedding and the topics inferred from them."""
    dataset = Dataset(spark, data_dir)
    posts = post_word_sets(dataset.texts("posts"), dataset.stop_words)
    return embeddings.infer_topics_from_neighbours(
        posts, inputs.load_word_sets(dataset)
    )
