"""Recommends new topics to authors based on topic co-occurrence."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
)

from topicstream.analytics.audience import count_author_interests
from topicstream.functions.numbers import desc_rounded
from topicstream.operators.cooccurrence import cooccurrence
from topicstream.operators.joins import join_lookup, with_group_aggregates
from topicstream.operators.pairs import symmetrise_pairs
from topicstream.operators.ranking import number_rows, top_per_group
from topicstream.sources.scratch import materialize

_DECIMALS = 9
_USER_TOPIC_KEY = ["user_id", "subreddit"]


def suggest_topics(
    interests: DataFrame, top_k: int = 5, n_related: int = 30
) -> DataFrame:
    """Return the ``top_k`` new topics for each ``user_id`` in ``interests``, ranked by score.

    Each of an author's messages adds to the scores of the ``n_related`` topics that co-occur most
    with its topic. If there are too few candidates, falls back to the topics with the most authors.
    """
    interests = materialize(interests)
    scored = join_lookup(
        interests, _related_topics(interests, n_related), "subreddit"
    ).select(
        "user_id",
        col("other").alias("subreddit"),
        (col("message_count") * col("share")).alias("votes"),
    )
    author_counts = interests.groupBy("subreddit").count()
    popular_topics = number_rows(
        author_counts, [desc("count"), "subreddit"], "popularity"
    )
    fallback_rank = explode(sequence(lit(1), col("count") + top_k)).alias("popularity")
    user_ranks = interests.groupBy("user_id").count().select("user_id", fallback_rank)
    fallbacks = join_lookup(user_ranks, popular_topics.drop("count"), "popularity")
    candidates = (
        scored.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(_USER_TOPIC_KEY)
        .agg(F.sum("votes").alias("votes"), F.min("popularity").alias("popularity"))
        .join(interests, _USER_TOPIC_KEY, "anti")
    )
    order = [
        desc_rounded("votes", _DECIMALS),
        asc_nulls_last("popularity"),
        "subreddit",
    ]
    suggestions = top_per_group(candidates, "user_id", order, top_k)
    return suggestions.select("user_id", "place", "subreddit")


def evaluate_suggestions(matched: DataFrame, cutoff: datetime) -> DataFrame:
    """Suggest topics from messages before ``cutoff``, and flag those used later as ``taken_up``."""
    is_later = (col("created_at") >= lit(cutoff)).alias("is_later")
    activity = materialize(
        matched.dropna(subset="created_at").select(*_USER_TOPIC_KEY, is_later)
    )
    holdout = (
        activity.filter("is_later").distinct().withColumnRenamed("is_later", "taken_up")
    )
    suggestions = suggest_topics(
        count_author_interests(activity.filter(~col("is_later")))
    )
    labelled = suggestions.join(holdout, _USER_TOPIC_KEY, "left").fillna(
        {"taken_up": False}
    )
    return labelled.select(*suggestions.columns, "taken_up")


def _related_topics(interests: DataFrame, top_k: int) -> DataFrame:
    """Return each topic's top ``other`` topics by co-occurrence, with a normalised ``share``."""
    with_totals = with_group_aggregates(
        interests, "user_id", written=F.sum("message_count")
    )
    weighted = with_totals.withColumn("weight", col("message_count") / sqrt("written"))
    pairs = symmetrise_pairs(
        cooccurrence(weighted, "user_id", "subreddit", "weight", best=top_k)
    )
    order = [desc_rounded("total", _DECIMALS), "other"]
    top_pairs = top_per_group(
        pairs.toDF("subreddit", "other", "total"), "subreddit", order, top_k
    )
    topic_total = F.sum("total").over(Window.partitionBy("subreddit"))
    return top_pairs.select(
        "subreddit", "other", (col("total") / topic_total).alias("share")
    )
