"""Storage format of the inverted index: one row per word, with its topics serialized as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode_outer,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType

from topicstream.functions.strict_json import to_ordered_json, with_json_entries
from topicstream.operators.ranking import top_per_group
from topicstream.sources.location import Location
from topicstream.sources.tables import Table


def pack_index(frequencies: DataFrame) -> DataFrame:
    """Return one row per word: ``topics`` and ``occurrences``, highest first, and JSON ``counts``.

    The input has one row per word and topic, so an entry's size is bounded by the number of topics,
    no matter how often the word occurs.
    """
    posting = struct(
        (-col("occurrences")).alias("order"), "subreddit", "occurrences", "frequency"
    )
    postings = col("uses")
    return (
        frequencies.groupBy("word")
        .agg(sort_array(collect_list(posting)).alias("uses"))
        .select(
            "word",
            postings["subreddit"].alias("topics"),
            postings["occurrences"].alias("occurrences"),
            to_ordered_json(postings["subreddit"], postings["frequency"]).alias(
                "counts"
            ),
        )
    )


def unpack_index(index: DataFrame) -> DataFrame:
    """Explode to one row per word and topic, with ``place``, ``frequency`` and ``topic_count``.

    A ``counts`` value that is not a JSON object of numbers produces no rows. Other columns of
    ``index`` are passed through.
    """
    passthrough_cols = [name for name in index.columns if name != "counts"]
    exploded_df = with_json_entries(
        index, col("counts"), DoubleType(), "listed"
    ).select(
        *passthrough_cols,
        size("listed").alias("topic_count"),
        posexplode_outer("listed"),
    )
    return exploded_df.filter(col("pos").isNotNull()).select(
        *passthrough_cols,
        col("col.key").alias("subreddit"),
        (col("pos") + 1).alias("place"),
        col("col.value").alias("frequency"),
        "topic_count",
    )


def prune_entries(entries: DataFrame, topics_per_word: int) -> DataFrame:
    """Keep each word's top topics by frequency. ``topic_count`` and the weights are unchanged."""
    return top_per_group(
        entries, "word", [desc("frequency"), "subreddit"], topics_per_word
    )


def entry_table(folder: Location) -> Table:
    """Return the table of unpacked index entries, which a classifier can load without parsing."""
    return Table(
        folder, "word string, subreddit string, frequency double, topic_count int"
    )
