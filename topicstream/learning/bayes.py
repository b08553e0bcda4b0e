"""Multinomial naive Bayes topic classifier with additive or Jelinek-Mercer smoothing.

Both variants use a sparse representation. A topic's log-probability for a text is its
``log_prior``, plus ``log_unseen`` for each in-vocabulary word, plus ``log_lift`` for each word
observed in that topic. The model therefore stores rows only for observed (word, topic) pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    concat,
    exp,
    get,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from topicstream.model.terms import TermCounts
from topicstream.operators.joins import join_lookup
from topicstream.operators.scoring import ScoringLimits, TopicScorer
from topicstream.sources.location import Location
from topicstream.sources.tables import Table

_SCORE_DECIMALS = 8
# Sentinel tokens for the per-topic score terms. Real tokens never contain "#".
_PRIOR_MARKER = "#prior"
_KNOWN_WORD_MARKER = "#known"


class TopicModel:
    """A persisted classifier. Any instance opened on the same folder can run predictions."""

    def __init__(self, folder: Location) -> None:
        self._topics = Table(
            folder / "topics", "subreddit string, log_prior double, log_unseen double"
        )
        self._words = Table(
            folder / "words", "word string, subreddit string, log_lift double"
        )

    def train_additive(self, terms: TermCounts, alpha: float = 0.1) -> None:
        """Train with additive smoothing: add ``alpha`` to each vocabulary word's count per topic."""
        vocab_size = max(terms.counts.select("word").distinct().count(), 1)
        log_unseen = log(alpha / (col("word_count") + alpha * vocab_size))
        log_lift = log1p(col("occurrences") / alpha)
        self._topics.replace(
            _compute_priors(terms).withColumn("log_unseen", log_unseen)
        )
        self._words.replace(terms.counts.withColumn("log_lift", log_lift))

    def train_interpolated(self, terms: TermCounts, forum_weight: float = 0.7) -> None:
        """Train by interpolating each topic's word frequencies with the forum-wide frequencies.

        This down-weights common words and avoids penalising small topics for their size. It is
        Jelinek-Mercer smoothing, with the default weight that Zhai and Lafferty (2001) recommend
        for long queries. The forum-wide score term is constant across topics, so it is omitted.
        """
        forum_freq = try_divide("occurrences", lit(terms.totals.words)).alias(
            "in_forum"
        )
        frequencies_df = join_lookup(
            terms.frequencies(), terms.word_weights().select("word", forum_freq), "word"
        )
        weight_ratio = (1 - forum_weight) / forum_weight
        log_lift = log1p(weight_ratio * col("frequency") / col("in_forum"))
        self._topics.replace(_compute_priors(terms).withColumn("log_unseen", lit(0.0)))
        self._words.replace(frequencies_df.withColumn("log_lift", log_lift))

    def predict(
        self, texts: DataFrame, limits: ScoringLimits = ScoringLimits()
    ) -> DataFrame:
        """Add the ``predicted`` topic and its ``probability`` to rows with distinct ``words``."""
        topics_df = self._topics.read()
        words_df = self._words.read()
        weights_df = words_df.withColumnRenamed("log_lift", "weight").union(
            topics_df.select(lit(_PRIOR_MARKER), "subreddit", "log_prior")
        )
        if not topics_df.filter(col("log_unseen") != 0).isEmpty():
            weights_df = weights_df.union(
                topics_df.select(lit(_KNOWN_WORD_MARKER), "subreddit", "log_unseen")
            )
            texts = _with_marker_per_known_word(texts, words_df, limits)
        ranked_df = TopicScorer(weights_df, limits).rank(
            texts.withColumn("words", array_append("words", _PRIOR_MARKER)),
            count=1,
            decimals=_SCORE_DECIMALS,
            with_total=True,
        )
        best_topic = get("ranking.best", 0)
        probability = exp(best_topic["score"] - col("ranking.log_total"))
        predictions_df = ranked_df.withColumns(
            {"predicted": best_topic["subreddit"], "probability": probability}
        )
        return predictions_df.drop("ranking", "words")


def _compute_priors(terms: TermCounts) -> DataFrame:
    topics_df = terms.totals.rows
    total_posts = topics_df.agg(F.sum("post_count")).scalar()
    return topics_df.withColumn("log_prior", log(col("post_count") / total_posts))


def _with_marker_per_known_word(
    texts: DataFrame, words: DataFrame, limits: ScoringLimits
) -> DataFrame:
    """Append one marker token per in-vocabulary word to each text.

    The count is computed by scoring a single dummy topic where every vocabulary word has weight 1.
    """
    unit_weights_df = words.select(
        "word", lit("").alias("subreddit"), lit(1.0).alias("weight")
    ).distinct()
    scored_df = TopicScorer(unit_weights_df, limits).rank(texts, count=1, decimals=0)
    known_word_count = zeroifnull(get("ranking.best", 0)["score"]).cast("int")
    markers = array_repeat(lit(_KNOWN_WORD_MARKER), known_word_count)
    return scored_df.withColumn("words", concat("words", markers)).drop("ranking")
