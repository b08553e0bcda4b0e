"""Audience analytics: author activity, reach and interests by topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_distinct,
    desc,
    lag,
    log,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from topicstream.functions.clock import period_number, utc_date
from topicstream.model.leaderboard import count_by_topic
from topicstream.operators.cooccurrence import cooccurrence
from topicstream.operators.joins import join_lookup
from topicstream.operators.neighbours import nearest_neighbours
from topicstream.operators.pairs import join_pair_values
from topicstream.operators.ranking import top_per_group
from topicstream.sources.scratch import materialize


def count_author_interests(matched: DataFrame) -> DataFrame:
    """Return ``message_count`` by ``subreddit`` and non-null ``user_id``."""
    return count_by_topic(matched.dropna(subset="user_id"), "user_id")


def rank_names_by_activity(matched: DataFrame, count: int = 3) -> DataFrame:
    """Return each topic's top display names by message count."""
    counts = count_by_topic(matched.dropna(subset="user_name"), "user_name")
    top_names = top_per_group(
        counts, "subreddit", [desc("message_count"), "user_name"], count
    )
    return top_names.select("subreddit", "place", "user_name", "message_count")


def compute_reach(matched: DataFrame, messages: DataFrame) -> DataFrame:
    """Count authors and followers per topic, using the latest follower counts in ``messages``."""
    followers = col("user_info.followers_count")
    follower_history = messages.filter(
        col("user_id").isNotNull() & followers.isNotNull()
    )
    latest = F.max(struct("created_at", "record_id", followers.alias("followers")))
    latest_followers = follower_history.groupBy("user_id").agg(
        latest["followers"].alias("followers")
    )
    authors = join_lookup(
        count_author_interests(matched), latest_followers, "user_id", "left"
    ).fillna({"followers": 0})
    return authors.groupBy("subreddit").agg(
        F.count("*").alias("author_count"),
        F.sum("followers").alias("follower_sum"),
        F.max("followers").alias("max_followers"),
    )


def rank_authors_by_responders(
    matched: DataFrame, messages: DataFrame, count: int = 10
) -> DataFrame:
    """Return each topic's top authors by distinct responders, excluding self-responses."""
    authored = matched.dropna(subset="user_id").select(
        "subreddit", "user_id", "message_id"
    )
    responses = messages.select(
        col("parent_id").alias("message_id"),
        col("message_id").alias("response"),
        col("user_id").alias("responder"),
    )
    authored = materialize(authored.distinct())
    author_keys = ["subreddit", "user_id"]
    response_counts = (
        join_lookup(responses.dropna().distinct(), authored, "message_id")
        .filter(col("responder") != col("user_id"))
        .groupBy(*author_keys)
        .agg(
            count_distinct("response").alias("response_count"),
            count_distinct("responder").alias("responder_count"),
        )
    )
    authors = (
        count_by_topic(authored, "user_id")
        .join(response_counts, author_keys, "left")
        .fillna(0)
    )
    order = [desc("responder_count"), desc("response_count"), "user_id"]
    return top_per_group(authors, "subreddit", order, count).select(
        "subreddit",
        "place",
        "user_id",
        "message_count",
        "response_count",
        "responder_count",
    )


def rank_authors_by_votes(posts: DataFrame, count: int = 5) -> DataFrame:
    """Return each topic's top authors by votes, keeping the highest-voted copy of each post."""
    author_keys = ["subreddit", "author_id"]
    totals = (
        posts.dropna(subset=author_keys)
        .groupBy(*author_keys, "post_id")
        .agg(zeroifnull(F.max("votes")).alias("votes"))
        .groupBy(*author_keys)
        .agg(F.count("*").alias("post_count"), F.sum("votes").alias("vote_sum"))
    )
    top_authors = top_per_group(
        totals, "subreddit", [desc("vote_sum"), "author_id"], count
    )
    return top_authors.select(
        "subreddit", "place", "author_id", "post_count", "vote_sum"
    )


def detect_periodic_authors(
    messages: DataFrame,
    min_messages: int = 20,
    min_usual_share: float = 0.3,
    min_steady_share: float = 0.5,
) -> DataFrame:
    """Find active authors who post at fixed times or intervals, ignoring duplicate messages.

    ``usual_share`` is the fraction of messages in ``usual_minute``, the author's most common minute
    of the half hour; human activity spreads over all 30. ``steady_share`` is the fraction whose
    interval is within 5% of the previous one; about 1 in 40 is expected by chance. The window is
    partitioned by day so that no single task sorts all messages of a high-volume account.
    """
    deduplicated = (
        messages.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id", "message_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    epoch_seconds = unix_seconds("created_at")
    interval = col("pause")
    daily_window = Window.partitionBy("user_id", "day").orderBy(
        "created_at", "message_id"
    )
    is_steady = (interval > 0) & (
        20 * F.abs(interval - lag(interval).over(daily_window)) <= interval
    )
    minute = pmod(period_number("created_at", 60), 30).cast("int").alias("minute")
    count = col("count")
    return (
        deduplicated.withColumn("day", utc_date("created_at"))
        .withColumn("pause", epoch_seconds - lag(epoch_seconds).over(daily_window))
        .withColumn("steady_pause", when(is_steady, interval))
        .groupBy("user_id", minute)
        .agg(
            F.count("*").alias("count"),
            F.count("steady_pause").alias("steady"),
            F.sum("steady_pause").alias("seconds"),
        )
        .groupBy("user_id")
        .agg(
            F.sum(count).alias("message_count"),
            F.min(struct(-count, "minute"))["minute"].alias("usual_minute"),
            (F.max(count) / F.sum(count)).alias("usual_share"),
            try_divide(F.sum("seconds"), F.sum("steady")).alias("period_seconds"),
            (F.sum("steady") / F.sum(count)).alias("steady_share"),
        )
        .filter(col("message_count") >= min_messages)
        .filter(
            (col("usual_share") >= min_usual_share)
            | (col("steady_share") >= min_steady_share)
        )
    )


def build_author_profiles(author_interests: DataFrame) -> DataFrame:
    """Compute each author's main topic, its share of their messages, and their topic entropy."""
    message_count = col("message_count")
    total = F.sum(message_count)
    entropy = log(total) - F.sum(message_count * log(message_count)) / total
    return author_interests.groupBy("user_id").agg(
        total.alias("message_count"),
        F.count("*").alias("topic_count"),
        F.min(struct(-message_count, "subreddit"))["subreddit"].alias("main_topic"),
        (F.max(message_count) / total).alias("main_share"),
        when(F.count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
    )


def compute_audience_overlap(author_interests: DataFrame) -> DataFrame:
    """Compute audience sizes and Jaccard similarity for each topic pair that shares an author."""
    audiences = materialize(author_interests.select("subreddit", "user_id"))
    topic_pairs = cooccurrence(audiences, group="user_id", member="subreddit")
    pairs_with_sizes = join_pair_values(
        topic_pairs, audiences.groupBy("subreddit").count(), "subreddit", "count"
    )
    union_size = col("first_count") + col("second_count") - col("total")
    return pairs_with_sizes.select(
        col("first").alias("topic_a"),
        col("second").alias("topic_b"),
        col("first_count").alias("authors_a"),
        col("second_count").alias("authors_b"),
        col("total").cast("bigint").alias("shared_authors"),
        (col("total") / union_size).alias("overlap"),
    )


def find_similar_authors(author_interests: DataFrame, count: int = 5) -> DataFrame:
    """Find each author's approximate nearest neighbours by topic, with exact cosine similarity.

    Authors are bucketed by each of their top two topics and by their sets of top two, three and five.
    Coarse blocking keys cover rare interests; finer ones find close matches within popular topics.
    """
    interest = struct(-col("message_count"), "subreddit", "message_count")
    ranked = author_interests.groupBy(col("user_id").alias("id")).agg(
        sort_array(collect_list(interest)).alias("ranked")
    )
    topics = col("ranked.subreddit")
    slices = [(1, 1), (2, 1), (1, 2), (1, 3), (1, 5)]
    blocking_keys = array(
        *(sort_array(F.slice(topics, start, length)) for start, length in slices)
    )
    non_empty_keys = F.filter(array_distinct(blocking_keys), lambda key: size(key) > 0)
    vectors = ranked.select(
        "id",
        topics.alias("features"),
        col("ranked.message_count").alias("values"),
        transform(non_empty_keys, lambda key: xxhash64(key)).alias("buckets"),
    )
    return nearest_neighbours(vectors, count).select(
        col("id").alias("user_id"), col("neighbour").alias("lookalike_id"), "similarity"
    )
