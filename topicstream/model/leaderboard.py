"""Leaderboard of the most discussed topics, published as one JSON snapshot for the web page."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import LongType

from topicstream.functions.strict_json import to_ordered_json, with_json_entries


@dataclass(frozen=True)
class Leaderboard:
    """A leaderboard's snapshot key, its size and the number of top topics hidden on the page."""

    category: str = "tweet_count_web"
    size: int = 10
    hidden_leaders: int = 1

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("size must be at least 1")
        if self.hidden_leaders < 0:
            raise ValueError("hidden_leaders must not be negative")

    def snapshot(self, counts: DataFrame) -> DataFrame:
        """Build the snapshot row from the top ``subreddit`` values by ``message_count``."""
        top_topics = counts.orderBy(*leaderboard_order()).limit(self.size)
        ranking = sort_array(
            collect_list(_topic_sort_key(col("subreddit"), col("message_count")))
        )
        content = to_ordered_json(ranking["subreddit"], ranking["message_count"])
        return top_topics.agg(
            lit(self.category).alias("category"), content.alias("content")
        )

    def upserted(self, snapshots: DataFrame, counts: DataFrame) -> DataFrame:
        """Return ``snapshots`` with this leaderboard's row upserted and all others unchanged."""
        other_snapshots = snapshots.filter(~col("category").eqNullSafe(self.category))
        return other_snapshots.unionByName(self.snapshot(counts))

    def entries(self, snapshots: DataFrame) -> DataFrame:
        """Parse this category's snapshot, if valid, into ``place``, ``subreddit``, ``message_count``."""
        snapshot_df = snapshots.filter(col("category") == self.category)
        return snapshot_entries(snapshot_df).drop("category")

    def bars(self, snapshots: DataFrame) -> DataFrame:
        """Return the entries displayed on the page, skipping the top ``hidden_leaders``."""
        return self.entries(snapshots).filter(col("place") > self.hidden_leaders)

    def page_json(self, snapshots: DataFrame) -> str:
        """Return the visible entries as an ordered JSON object of topic to count; ``{}`` if empty."""
        visible_entries = sort_array(
            collect_list(struct("place", "subreddit", "message_count"))
        )
        content = to_ordered_json(
            visible_entries["subreddit"], visible_entries["message_count"]
        )
        return self.bars(snapshots).agg(content).first()[0]


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's topics, ranked by count and then name, regardless of JSON key order."""
    parsed_df = with_json_entries(snapshots, col("content"), LongType(), "listed")
    ranking = sort_array(
        transform("listed", lambda entry: _topic_sort_key(entry.key, entry.value))
    )
    return parsed_df.select("category", posexplode(ranking)).select(
        "category",
        (col("pos") + 1).alias("place"),
        "col.subreddit",
        "col.message_count",
    )


def count_by_topic(matched_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``message_count`` grouped by ``subreddit`` and any ``extra_keys``."""
    return matched_df.groupBy("subreddit", *extra_keys).agg(
        F.count("*").alias("message_count")
    )


def fill_missing_topics(counts: DataFrame, topics: DataFrame) -> DataFrame:
    """Return ``counts`` for every ``subreddit`` in ``topics``, filling missing values with 0."""
    return topics.select("subreddit").join(counts, "subreddit", "left").fillna(0)


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: message count descending, then name ascending."""
    return [desc("message_count"), asc("subreddit")]


def _topic_sort_key(topic: Column, count: Column) -> Column:
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return struct(
        bitwise_not(count), topic.alias("subreddit"), count.alias("message_count")
    )
