"""Clusters authors by topic distribution with k-means.

Distributions and centroids are sparse tables keyed by topic, so the number of topics is not limited
by the memory of one process. Identical distributions are deduplicated and weighted by author count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from topicstream.operators.joins import join_lookup
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize, materialize_with_metrics
from topicstream.sources.tables import Table

# Reassign a distribution only if another centroid is closer by more than floating-point error.
_REASSIGNMENT_MARGIN = 1e-12


@dataclass(frozen=True)
class _Centroids:
    """``sums`` has a row per topic with per-segment share totals; lists are indexed by segment."""

    sums: DataFrame
    sizes: list[int]
    squared_sums: list[float]


def centroid_table(folder: Location) -> Table:
    """Return the table of centroids and author counts, with one row per segment and topic."""
    return Table(
        folder, "segment int, author_count bigint, subreddit string, share double"
    )


def segment_authors(
    author_interests: DataFrame,
    output_table: Table,
    n_segments: int = 12,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``message_count`` and ``segment`` per author, and write centroids to ``output_table``.

    Iterates until the fraction of authors that would be reassigned is at most ``tolerance``.
    """
    authors, metrics = materialize_with_metrics(
        _build_topic_distributions(author_interests), count=count("*")
    )
    profiles = _initialize_segments(
        materialize(authors.groupBy("profile", "mix").agg(count("*").alias("authors"))),
        n_segments,
    )
    while True:
        centroids = _compute_centroids(profiles, n_segments)
        if not any(centroids.sizes):
            break
        updated_profiles, reassignment_metrics = materialize_with_metrics(
            _assign_nearest_centroid(profiles, centroids),
            authors=F.sum(when(col("moved"), col("authors"))),
        )
        if (reassignment_metrics["authors"] or 0) <= tolerance * metrics["count"]:
            break
        profiles = updated_profiles
    output_table.replace(_centroids_to_rows(centroids))
    assigned = join_lookup(authors, profiles.select("profile", "segment"), "profile")
    return assigned.select("user_id", "message_count", "segment")


def _build_topic_distributions(author_interests: DataFrame) -> DataFrame:
    counts = author_interests.groupBy("user_id").agg(
        F.sum("message_count").alias("message_count"),
        sort_array(collect_list(struct("subreddit", "message_count"))).alias("counts"),
    )

    def to_share(topic: Column) -> Column:
        share = topic["message_count"] / col("message_count")
        return struct(topic["subreddit"].alias("subreddit"), share.alias("share"))

    shares = counts.select(
        "user_id", "message_count", transform("counts", to_share).alias("mix")
    )
    return shares.withColumn("profile", unhex(sha2(to_json("mix"), 256)))


def _initialize_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Seed a segment for each of the most common dominant topics, plus one for the rest."""
    main_topic = get(F.filter("mix", lambda topic: topic["share"] >= 0.5), 0)[
        "subreddit"
    ]
    profiles = profiles.withColumn("main_topic", main_topic)
    author_counts = (
        profiles.dropna(subset="main_topic").groupBy("main_topic").sum("authors")
    )
    top_topics = author_counts.orderBy(desc("sum(authors)"), "main_topic").take(
        n_segments - 1
    )
    topic_names = lit([row.main_topic for row in top_topics]).cast("array<string>")
    segment = zeroifnull(array_position(topic_names, col("main_topic")))
    return profiles.withColumn("segment", segment.cast("int"))


def _array_per_segment(template: str, n_segments: int) -> Column:
    """Build an array column that evaluates the SQL ``template`` for each segment index ``{n}``."""
    return array(*(expr(template.format(n=n)) for n in range(n_segments)))


def _compute_centroids(profiles: DataFrame, n_segments: int) -> _Centroids:
    shares = profiles.select("segment", "authors", inline("mix"))
    sums = _array_per_segment("sum(if(segment = {n}, share * authors, 0))", n_segments)
    topic_sums, metrics = materialize_with_metrics(
        shares.groupBy("subreddit").agg(sums.alias("sums")),
        # Every author's shares add up to 1, so a segment's shares add up to its size.
        sizes=_array_per_segment("bigint(round(sum(sums[{n}])))", n_segments),
        squared_sums=_array_per_segment("sum(sums[{n}] * sums[{n}])", n_segments),
    )
    return _Centroids(topic_sums, **metrics)


def _assign_nearest_centroid(profiles: DataFrame, centroids: _Centroids) -> DataFrame:
    def distance(dot_product: Column, segment: Column) -> Column:
        """Return the squared distance to a centroid, minus the distribution's squared norm."""
        size = nullifzero(lit(centroids.sizes)[segment].cast("double"))
        margin = when(segment == col("before"), _REASSIGNMENT_MARGIN).otherwise(0.0)
        return (
            lit(centroids.squared_sums)[segment] / size - 2 * dot_product
        ) / size - margin

    products = _array_per_segment("sum(share * sums[{n}])", len(centroids.sizes))
    nearest = array_position("distances", array_min("distances")) - 1
    shares = profiles.select(
        "profile", "authors", col("segment").alias("before"), inline("mix")
    )
    return (
        join_lookup(shares, centroids.sums, "subreddit")
        .groupBy("profile", "authors", "before")
        .agg(
            collect_list(struct("subreddit", "share")).alias("mix"),
            products.alias("dots"),
        )
        .withColumn("distances", transform("dots", distance))
        .select(
            "profile", "authors", "before", "mix", nearest.cast("int").alias("segment")
        )
        .withColumn("moved", col("segment") != col("before"))
    )


def _centroids_to_rows(centroids: _Centroids) -> DataFrame:
    sums = centroids.sums.select(
        "subreddit", posexplode("sums").alias("segment", "sum")
    )
    sizes = lit(centroids.sizes).cast("array<bigint>")
    with_counts = sums.filter(col("sum") > 0).withColumn(
        "author_count", sizes[col("segment")]
    )
    return with_counts.withColumn("share", col("sum") / col("author_count"))
