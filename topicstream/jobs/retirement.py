"""Cleanup job that deletes the inactive and orphaned topics that upserts leave in the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    json_object_keys,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from topicstream.functions.strict_json import to_ordered_json
from topicstream.model.index import unpack_index
from topicstream.model.terms import inverse_topic_frequency, filter_valid_posts
from topicstream.operators.joins import prepare_lookup, join_lookup
from topicstream.sources.scratch import materialize_with_metrics
from topicstream.sources.store import Store


def retire_topics(store: Store, posts: DataFrame) -> DataFrame:
    """Retain only the topics that have a stored total and a valid post in ``posts``.

    Updates both tables atomically, touching only affected rows. Returns one row per word that
    lost a topic, with its ``removed_topics`` and updated ``topic_count`` and ``weight``.
    """
    active_topics = (
        filter_valid_posts(posts)
        .select("subreddit", lit(True).alias("stays"))
        .distinct()
    )
    is_retained = col("stays").isNotNull()
    topics, topic_metrics = materialize_with_metrics(
        store.totals.read()
        .select("subreddit")
        .join(active_topics, "subreddit", "left"),
        staying=count_if(is_retained),
        retired=count_if(~is_retained),
    )
    entries, index_metrics = materialize_with_metrics(
        _prune_index_entries(store.index_texts(), topics.filter(is_retained)),
        words=count("*"),
    )
    if topic_metrics["retired"] or index_metrics["words"]:
        draft = store.draft("retirement")
        run_metadata = {"run": lit(draft.writer)}
        tombstones = topics.filter(~is_retained).withColumns(
            {"word_count": lit(None), **run_metadata}
        )
        store.totals.upsert(tombstones, draft)
        store.index.upsert(entries.withColumns(run_metadata), draft)
        store.release(draft)
    stored = entries.drop("counts").join(store.index.read(), "word", "left")
    is_indexed = col("counts").isNotNull()
    return stored.withColumn(
        "topic_count", array_size(json_object_keys("counts"))
    ).select(
        "word",
        "removed_topics",
        zeroifnull("topic_count").alias("topic_count"),
        when(is_indexed, "rewritten").otherwise("deleted").alias("outcome"),
        inverse_topic_frequency(topic_metrics["staying"]).alias("weight"),
    )


def _prune_index_entries(index: DataFrame, retained_topics: DataFrame) -> DataFrame:
    """Return words with topics outside ``retained_topics``, with remaining ``counts`` or null."""
    entries = join_lookup(
        unpack_index(index), prepare_lookup(retained_topics), "subreddit", "left"
    )
    is_retained = col("stays").isNotNull()
    retained = sort_array(
        collect_list(when(is_retained, struct("place", "subreddit", "frequency")))
    )
    counts = when(
        size(retained) > 0,
        to_ordered_json(retained["subreddit"], retained["frequency"]),
    )
    removed = sort_array(collect_list(when(~is_retained, col("subreddit"))))
    pruned = entries.groupBy("word").agg(
        counts.alias("counts"), removed.alias("removed_topics")
    )
    return pruned.filter(size("removed_topics") > 0)
