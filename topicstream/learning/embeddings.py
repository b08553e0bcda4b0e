"""Word embeddings from latent semantic analysis, with nearest-neighbour search.

Subspace iteration finds the principal directions of the hashed document-term matrix, with one
corpus pass per iteration. Only this basis, whose size is fixed by the settings, is collected. A
final pass embeds every word, however rare, as the sum of the vectors of documents containing it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from topicstream.learning.corpus import Corpus
from topicstream.operators.dense_neighbours import nearest_by_cosine
from topicstream.operators.joins import join_lookup
from topicstream.operators.kernels.bags import text_vectors
from topicstream.session import apply_default_settings
from topicstream.sources.scratch import MaterializationScope, materialize

# Without this, each pass's shuffle files remain on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class EmbeddingSettings:
    """Training settings. The basis is ``dimensions`` by ``slots``, regardless of corpus size."""

    dimensions: int = 48
    slots: int = 1 << 16
    iterations: int = 3
    seed: int = 1


def train_word_vectors(
    corpus: Corpus, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return each ``word`` with its embedding ``vector`` and document frequency ``text_count``."""
    [doc_frequencies] = corpus.sum_by_slot(text_vectors, np.ones((1, corpus.slots)))
    idf = np.log1p(corpus.size / np.maximum(doc_frequencies, 1))
    shape = (settings.dimensions + 1, corpus.slots)
    basis = np.random.default_rng(settings.seed).normal(size=shape)
    for _ in range(settings.iterations):
        sums = corpus.sum_by_slot(text_vectors, np.vstack((idf, basis)))
        basis = _principal_directions(idf * sums[1:])
    # Down-weight the first direction: it is common to all documents and would make all words similar.
    basis[0] /= 100
    return corpus.sum_by_word(text_vectors, np.vstack((idf, basis))).select(
        "word",
        F.round(col("vector")[0]).cast("bigint").alias("text_count"),
        F.slice("vector", 2, len(basis)).cast("array<float>").alias("vector"),
    )


def infer_topics_from_neighbours(
    post_word_sets: DataFrame,
    message_word_sets: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> DataFrame:
    """Find each word's nearest neighbours in posts and messages, with both words' dominant topics.

    A word absent from all posts has a null ``word_topic``; ``neighbour_topic`` can serve as a
    fallback. The higher a word's ``text_count``, the more reliable its neighbours are.
    """
    posts = post_word_sets.select("subreddit", "words")
    messages = message_word_sets.select("words")
    scope = MaterializationScope()
    with apply_default_settings(posts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        with scope.collecting():
            documents = posts.unionByName(messages, allowMissingColumns=True)
            corpus = Corpus.of(documents, settings.slots)
        topics = materialize(_dominant_word_topics(corpus))
        vectors = materialize(train_word_vectors(corpus, settings))
        scope.release()
        with scope.collecting():
            search_results = nearest_by_cosine(
                vectors.select(col("word").alias("id"), "vector"), count=5
            )
        neighbours = materialize(search_results)
        scope.release()
    neighbour_topics = join_lookup(
        neighbours, topics.toDF("neighbour", "neighbour_topic"), "neighbour", "left"
    )
    enriched = vectors.join(topics, "word", "left").join(
        neighbour_topics, col("word") == col("id")
    )
    return enriched.select(
        "word",
        "place",
        "neighbour",
        "similarity",
        "word_topic",
        "neighbour_topic",
        "text_count",
    )


def _dominant_word_topics(corpus: Corpus) -> DataFrame:
    """Map each ``word`` in the posts to the ``word_topic`` with the most posts containing it."""
    occurrences = corpus.texts.dropna().select(
        "subreddit", explode("words").alias("word")
    )
    dominant_topic = F.min(struct(-col("count"), "subreddit"))["subreddit"].alias(
        "word_topic"
    )
    return (
        occurrences.groupBy("word", "subreddit")
        .count()
        .groupBy("word")
        .agg(dominant_topic)
    )


def _principal_directions(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal row-space basis by descending singular value, padded with zero rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf)
    )
    return ((eigenvectors / singular_values).T @ matrix)[::-1]
