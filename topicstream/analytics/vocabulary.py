"""Keyword extraction for ad bidding, topic similarity and word associations."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    log,
    sqrt,
)

from topicstream.functions.numbers import desc_rounded
from topicstream.model.classifier import SCORE_DECIMALS
from topicstream.model.terms import (
    TermCounts,
    inverse_topic_frequency,
    post_phrases,
    with_weights,
)
from topicstream.operators.cooccurrence import TileLimits, cooccurrence
from topicstream.operators.graph.components import connected_components
from topicstream.operators.joins import join_lookup, with_group_aggregates
from topicstream.operators.pairs import join_pair_values, symmetrise_pairs
from topicstream.operators.ranking import number_rows, top_per_group
from topicstream.sources.scratch import materialize, materialize_with_metrics

# Phrase weights multiply the IDF by raw counts rather than frequencies, so they are larger.
_PHRASE_DECIMALS = 6
_SHORT_MESSAGE_WORDS = 32
_BROADCAST_WORDS = 10_000


def extract_keywords(terms: TermCounts, count: int = 20) -> DataFrame:
    """Return each topic's top words by TF-IDF weight."""
    weighted = with_weights(terms.entries(), terms.totals.topics)
    order = [desc_rounded("weight", SCORE_DECIMALS), "word"]
    top_words = top_per_group(weighted, "subreddit", order, count)
    return top_words.select("subreddit", "place", "word", "occurrences", "weight")


def extract_key_phrases(
    posts: DataFrame,
    stop_words: Collection[str],
    count: int = 10,
    min_occurrences: int = 2,
) -> DataFrame:
    """Return each topic's top recurring bigrams by TF-IDF weight."""
    phrases = post_phrases(posts, stop_words)
    counts, metrics = materialize_with_metrics(
        phrases.groupBy("subreddit", "phrase").agg(F.count("*").alias("occurrences")),
        topics=count_if(col("phrase").isNull()),
    )
    doc_freq = counts.groupBy("phrase").agg(F.count("*").alias("topic_count"))
    frequent = join_lookup(
        counts.filter(col("occurrences") >= min_occurrences), doc_freq, "phrase"
    )
    weight = col("occurrences") * inverse_topic_frequency(metrics["topics"])
    order = [desc_rounded("weight", _PHRASE_DECIMALS), "phrase"]
    top_phrases = top_per_group(
        frequent.withColumn("weight", weight), "subreddit", order, count
    )
    return top_phrases.select("subreddit", "place", "phrase", "occurrences", "weight")


def find_similar_topics(terms: TermCounts, count: int = 5) -> DataFrame:
    """Return each topic's nearest neighbours by cosine similarity of their word weights."""
    similarities = _topic_cosines(terms, best=count)
    symmetric_pairs = symmetrise_pairs(similarities).toDF(
        "subreddit", "neighbour", "similarity"
    )
    order = [desc_rounded("similarity", SCORE_DECIMALS), "neighbour"]
    nearest = top_per_group(symmetric_pairs, "subreddit", order, count)
    return nearest.select("subreddit", "place", "neighbour", "similarity")


def group_topics(terms: TermCounts, min_similarity: float = 0.15) -> DataFrame:
    """Group similar topics into connected components, each named after its first topic by name."""
    candidates = _topic_cosines(terms, min_total=min_similarity - 10**-SCORE_DECIMALS)
    edges = candidates.filter(F.round("total", SCORE_DECIMALS) >= min_similarity)
    components = connected_components(edges).withColumnRenamed("node", "subreddit")
    topic_groups = terms.totals.rows.join(components, "subreddit", "left").select(
        "subreddit", coalesce("component", "subreddit").alias("group_name")
    )
    return with_group_aggregates(topic_groups, "group_name", group_size=F.count("*"))


def find_associated_words(
    word_sets: DataFrame, count: int = 5, min_together: int = 5
) -> DataFrame:
    """Return each word's top co-occurring words by pointwise mutual information over records.

    Two lossless optimisations are applied first: identical word sets are processed once, and words
    in fewer than ``min_together`` records are pruned, as their pairs cannot reach that threshold.

    Pairs far outnumber words, so they are counted and ranked by integer ID, and only the top pairs
    are mapped back to words. IDs follow the words' sort order, so tie-breaking is unchanged.
    """
    by_word_set = word_sets.groupBy("words")
    distinct_sets, metrics = materialize_with_metrics(
        by_word_set.agg(F.min("record_id").alias("set"), F.count("*").alias("copies")),
        records=F.sum("copies"),
    )
    tokens = distinct_sets.select("set", "copies", explode("words").alias("word"))
    supports = tokens.groupBy("word").agg(
        F.sum("copies").cast("double").alias("records")
    )
    frequent_words = materialize(supports.filter(col("records") >= min_together))
    vocabulary = materialize(number_rows(frequent_words, ["word"], "number"))
    pairs = cooccurrence(
        _with_word_ids(tokens, vocabulary),
        group="set",
        member="number",
        copies="copies",
        min_total=min_together,
        limits=TileLimits(short_group=_SHORT_MESSAGE_WORDS),
    )
    support_product = col("first_records") * col("second_records")
    pmi_scores = join_pair_values(pairs, vocabulary, "number", "records").select(
        "first",
        "second",
        col("total").cast("bigint").alias("together"),
        log(col("total") * (metrics["records"] or 0) / support_product).alias(
            "strength"
        ),
    )
    order = [desc_rounded("strength", SCORE_DECIMALS), "second"]
    top_pairs = top_per_group(symmetrise_pairs(pmi_scores), "first", order, count)
    return join_pair_values(top_pairs, vocabulary, "number", "word").select(
        col("first_word").alias("word"),
        "place",
        col("second_word").alias("related_word"),
        "together",
        "strength",
    )


def _with_word_ids(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Inner-join ``tokens`` to ``words`` to add each word's ID as ``number``.

    A fixed number of the most frequent words is broadcast, regardless of vocabulary size. They
    account for most tokens, so only the remainder needs a shuffle.
    """
    top_words = words.orderBy(desc("records"), "word").limit(_BROADCAST_WORDS)
    lookup = broadcast(top_words.select("word", "number"))
    tail = join_lookup(
        tokens.join(lookup, "word", "anti"), words.select("word", "number"), "word"
    )
    return tokens.join(lookup, "word").unionByName(tail)


def _topic_cosines(
    terms: TermCounts, min_total: float = 0.0, best: int | None = None
) -> DataFrame:
    """Compute topic cosine similarities, L2-normalising first so pairs can be pruned early."""
    weighted = with_weights(terms.entries(), terms.totals.topics).filter(
        col("weight") > 0
    )
    vectors = materialize(weighted.select("word", "subreddit", "weight", "topic_count"))
    with_norm = with_group_aggregates(
        vectors, "subreddit", length=sqrt(F.sum(F.pow("weight", 2)))
    )
    shared_words = with_norm.filter(col("topic_count") > 1)
    normalised = shared_words.withColumn("weight", col("weight") / col("length"))
    return cooccurrence(
        normalised, "word", "subreddit", "weight", min_total=min_total, best=best
    )
