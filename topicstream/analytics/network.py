"""Graph analytics on the reshare and reply network."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, greatest, least, lit, when

from topicstream.functions.numbers import desc_rounded
from topicstream.model.classifier import SCORE_DECIMALS
from topicstream.model.records import deduplicate_messages
from topicstream.operators.graph.communities import find_communities
from topicstream.operators.graph.components import connected_components
from topicstream.operators.graph.coverage import greedy_cover
from topicstream.operators.graph.distances import find_nearest_seed
from topicstream.operators.graph.pagerank import pagerank
from topicstream.operators.graph.roots import find_roots
from topicstream.operators.joins import join_lookup, with_group_aggregates
from topicstream.operators.pairs import symmetrise_pairs
from topicstream.operators.ranking import top_per_group
from topicstream.sources.scratch import materialize


def filter_interactions(messages: DataFrame) -> DataFrame:
    """Return the records in which one known user responds to a different user."""
    return messages.filter(col("user_id") != col("parent_user_id"))


def compute_influence(
    messages: DataFrame, iterations: int, within: str | None = None
) -> DataFrame:
    """Compute PageRank on the response graph, globally or per value of the ``within`` column."""
    edges = (
        filter_interactions(messages)
        .groupBy(
            (col(within) if within else lit("")).alias("graph"),
            col("user_id").alias("source"),
            col("parent_user_id").alias("target"),
        )
        .agg(count_distinct("message_id").alias("weight"))
    )
    ranks = pagerank(edges, iterations).toDF(within or "graph", "user_id", "influence")
    return ranks if within else ranks.drop("graph")


def rank_influencers(
    matched: DataFrame, records: DataFrame, count: int = 10, iterations: int = 10
) -> DataFrame:
    """Return each topic's most influential users, with follower, reshare and reply counts."""
    matched = materialize(
        matched.select("subreddit", "message_id", "user_id", "parent_user_id")
    )
    order = [desc_rounded("influence", SCORE_DECIMALS), "user_id"]
    ranks = compute_influence(matched, iterations, within="subreddit")
    top_users = materialize(top_per_group(ranks, "subreddit", order, count))
    keys = ["subreddit", "user_id"]
    authored = (
        join_lookup(matched, top_users, keys, "semi")
        .select(*keys, "message_id")
        .distinct()
    )
    responses = records.select("parent_id", "kind", "message_id").dropna(
        subset="parent_id"
    )
    by_author = join_lookup(
        responses, authored.toDF(*keys, "parent_id"), "parent_id"
    ).groupBy(keys)
    kinds = {"reshare_count": "reshare", "reply_count": "reply"}
    count_exprs = (
        count_distinct(when(col("kind") == kind, col("message_id"))).alias(name)
        for name, kind in kinds.items()
    )
    max_followers = F.max("user_info.followers_count").alias("max_followers")
    return (
        top_users.join(records.groupBy("user_id").agg(max_followers), "user_id", "left")
        .join(by_author.agg(*count_exprs), keys, "left")
        .fillna(0, list(kinds))
        .select("subreddit", "place", "user_id", "influence", "max_followers", *kinds)
    )


def propagate_thread_topics(messages: DataFrame) -> DataFrame:
    """Assign each unlabelled message the topic of its nearest labelled ancestor.

    ``messages`` has one row per ``message_id``, with ``parent_id`` and a nullable ``subreddit``.
    Adds ``source_id``, the message the topic comes from, and ``hops``, the distance to it.
    """
    messages = materialize(messages.select("message_id", "parent_id", "subreddit"))
    # Treat labelled messages as roots so that the ancestor search stops at them.
    parent = when(col("subreddit").isNull(), col("parent_id"))
    roots = find_roots(
        messages.select(col("message_id").alias("node"), parent.alias("parent"))
    )
    root_topics = messages.select(col("message_id").alias("root"), "subreddit").dropna()
    has_topic = col("subreddit").isNotNull()
    return join_lookup(roots, root_topics, "root", "left").select(
        col("node").alias("message_id"),
        "subreddit",
        when(has_topic, col("root")).alias("source_id"),
        when(has_topic, col("depth").cast("int")).alias("hops"),
    )


def compute_cascades(messages: DataFrame) -> DataFrame:
    """Return the root message, depth and cascade size for each message."""
    parents = deduplicate_messages(messages, "parent_id").toDF("node", "parent")
    return with_group_aggregates(
        find_roots(parents), "root", cascade_size=F.count("*")
    ).select(
        col("node").alias("message_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "root_seen",
        "cascade_size",
    )


def count_topic_transitions(matched: DataFrame) -> DataFrame:
    """Count distinct responses by parent and response topic, with shares per parent topic."""
    messages = materialize(
        matched.select("message_id", "parent_id", "subreddit").distinct()
    )
    parents = messages.select(
        col("message_id").alias("parent_id"), "subreddit"
    ).distinct()
    responses = messages.groupBy(
        "parent_id", col("subreddit").alias("response_topic")
    ).count()
    grouped = join_lookup(responses, parents, "parent_id").groupBy(
        "subreddit", "response_topic"
    )
    counts = materialize(grouped.agg(F.sum("count").alias("response_count")))
    return with_group_aggregates(
        counts, "subreddit", total=F.sum("response_count")
    ).select(
        *counts.columns, (col("response_count") / col("total")).alias("response_share")
    )


def compute_hub_distances(messages: DataFrame, hubs: int = 10) -> DataFrame:
    """Compute each user's hop count to the nearest of the ``hubs`` users with most responders."""
    edges = materialize(_responder_edges(messages).toDF("source", "target"))
    out_degrees = edges.groupBy(col("source").alias("node")).count()
    seeds = out_degrees.orderBy(desc("count"), "node").limit(hubs)
    return find_nearest_seed(edges, seeds).toDF("user_id", "hops", "seed_id")


def choose_influencers(messages: DataFrame, count: int = 10) -> DataFrame:
    """Select users by greedy maximum coverage of their responders."""
    selected = greedy_cover(_responder_edges(messages).toDF("owner", "element"), count)
    marginal_gains = [gain for _, gain in selected]
    columns = {
        "place": pa.array(range(1, len(selected) + 1), pa.int32()),
        "user_id": pa.array([user_id for user_id, _ in selected], pa.int64()),
        "new_people": pa.array(marginal_gains, pa.int64()),
        "covered_people": pa.array(accumulate(marginal_gains), pa.int64()),
    }
    return messages.sparkSession.createDataFrame(pa.table(columns))


def find_reciprocal_components(messages: DataFrame) -> DataFrame:
    """Find the connected components of users who respond to each other."""
    mutual_edges = materialize(
        _undirected_edges(messages).filter("is_mutual").drop("is_mutual")
    )
    nodes = with_group_aggregates(
        connected_components(mutual_edges), "component", size=F.count("*")
    )
    degrees = symmetrise_pairs(mutual_edges).groupBy(col("first").alias("node")).count()
    return degrees.join(nodes, "node").toDF(
        "user_id", "partner_count", "group_id", "group_size"
    )


def detect_communities(messages: DataFrame) -> DataFrame:
    """Detect communities in the response graph, each identified by its lowest user ID."""
    members = find_communities(_undirected_edges(messages).drop("is_mutual"))
    return with_group_aggregates(
        members, "community", community_id=F.min("node")
    ).select(
        col("node").alias("user_id"),
        "community_id",
        col("degree").alias("neighbour_count"),
    )


def _responder_edges(messages: DataFrame) -> DataFrame:
    return filter_interactions(messages).select("parent_user_id", "user_id").distinct()


def _undirected_edges(messages: DataFrame) -> DataFrame:
    """Return one edge per pair of interacting users, flagged if the interaction is mutual."""
    endpoints = ["user_id", "parent_user_id"]
    return (
        filter_interactions(messages)
        .groupBy(least(*endpoints).alias("first"), greatest(*endpoints).alias("second"))
        .agg((F.min("user_id") != F.max("user_id")).alias("is_mutual"))
    )
