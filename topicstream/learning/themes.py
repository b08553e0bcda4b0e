"""Topic modelling for unlabelled text: texts are mixtures of themes, themes are word distributions.

The model is fitted by expectation-maximisation, with a full scan of the corpus per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    get,
    lit,
    log,
    posexplode,
    size,
    when,
)

from topicstream.learning.corpus import Corpus
from topicstream.operators.kernels.bags import Bags, matrix_to_list_array, theme_shares
from topicstream.operators.ranking import top_per_group

# Smoothing pseudocount added to every slot of every theme.
_SLOT_PRIOR = 1e-4


@dataclass(frozen=True)
class ThemeSettings:
    """Hyperparameters. The model size is ``themes`` times ``slots``, regardless of corpus size."""

    themes: int = 12
    slots: int = 1 << 17
    words_per_theme: int = 10
    iterations: int = 16
    seed: int = 1


@dataclass(frozen=True)
class Themes:
    """Each theme's top words, and the texts with their theme distribution ``mix`` (sums to 1)."""

    typical_words: list[list[str]]
    texts: DataFrame

    @classmethod
    def learn(
        cls, texts: DataFrame, settings: ThemeSettings = ThemeSettings()
    ) -> Themes:
        """Fit themes to rows with distinct ``words``. ``mix`` is null only if a row has none."""
        corpus = Corpus.of(texts, settings.slots)
        counts = np.random.default_rng(settings.seed).gamma(
            100, size=(settings.themes, corpus.slots)
        )
        for _ in range(settings.iterations):
            counts = corpus.sum_by_slot(theme_shares, _likelihoods(counts))
        likelihoods_bc = texts.sparkSession.sparkContext.broadcast(_likelihoods(counts))

        @arrow_udf("array<double>")
        def infer_mixture(slots: pa.Array) -> pa.Array:
            bags = Bags.of(slots)
            theme_counts = bags.sum_by_text(theme_shares(bags, likelihoods_bc.value))
            return matrix_to_list_array(theme_counts / np.maximum(bags.lengths, 1))

        mixture = when(size("slots") > 0, infer_mixture.asNondeterministic()("slots"))
        top_words = _typical_words(corpus, counts, settings.words_per_theme)
        return cls(top_words, corpus.texts.withColumn("mix", mixture).drop("slots"))

    def words_of(self, theme: Column) -> Column:
        """Return the top words for the ``theme`` index as a space-separated string."""
        joined = lit([" ".join(theme_words) for theme_words in self.typical_words])
        return get(joined, theme)


def compute_forum_themes(
    word_sets: DataFrame, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Return each theme's mean ``share`` across each subreddit's posts, with its top words."""
    themes = Themes.learn(word_sets.select("subreddit", "words"), settings)
    shares = themes.texts.select("subreddit", posexplode("mix").alias("theme", "share"))
    mean_shares = shares.groupBy("subreddit", "theme").agg(avg("share").alias("share"))
    return mean_shares.withColumn("theme_words", themes.words_of(col("theme")))


def compute_unmatched_themes(
    labelled: DataFrame, settings: ThemeSettings = ThemeSettings()
) -> DataFrame:
    """Count unmatched messages by dominant theme, and add each theme's top words.

    Messages with no words are counted under a null theme.
    """
    themes = Themes.learn(labelled.filter(~col("matched")).select("words"), settings)
    dominant_theme = (
        (array_position("mix", array_max("mix")) - 1).cast("int").alias("theme")
    )
    counts = themes.texts.groupBy(dominant_theme).agg(count("*").alias("record_count"))
    return counts.withColumn("theme_words", themes.words_of(col("theme")))


def _likelihoods(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _SLOT_PRIOR
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _typical_words(corpus: Corpus, counts: np.ndarray, top_k: int) -> list[list[str]]:
    """Return the words that contribute most to each theme's KL divergence from the corpus."""
    totals = (counts.sum(axis=1) + _SLOT_PRIOR).tolist()
    corpus_prob = aggregate("vector", lit(0.0), lambda acc, x: acc + x) / sum(totals)
    by_theme = corpus.sum_by_word(theme_shares, _likelihoods(counts)).select(
        "word",
        corpus_prob.alias("overall"),
        posexplode("vector").alias("theme", "uses"),
    )
    theme_prob = col("uses") / get(lit(totals), "theme")
    divergence = theme_prob * log(theme_prob / col("overall"))
    top_words = top_per_group(by_theme, "theme", [divergence.desc(), "word"], top_k)
    rows = sorted(top_words.select("theme", "place", "word").collect())
    return [
        [row.word for row in rows if row.theme == theme] for theme in range(len(counts))
    ]
