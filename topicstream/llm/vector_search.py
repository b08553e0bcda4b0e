"""Approximate nearest neighbour search with balanced posting lists (SPANN, Chen et al., 2021).

Only the centroids and their search graph are held in memory. Each vector is stored in the posting
list of its nearest centroid, and boundary vectors are replicated to adjacent lists. A query probes
the lists whose centroid distance is within a given ratio of the nearest centroid's. That ratio is
calibrated against exact search to reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from topicstream.llm.kernels import postings
from topicstream.llm.kernels.centroids import CentroidGraph, fit_balanced_centroids
from topicstream.llm.kernels.postings import ClosureAssignment, QueryPruning
from topicstream.operators.sampling import sample_by_hash
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize

_COLUMNS = ("vec_id", "embedding")
_TRIAL_QUERIES = 256
_SAVED_TABLES = ("entries", "centroids", "trials", "closure")


@dataclass(frozen=True)
class VectorIndex:
    """A Euclidean distance index over ``vec_id`` and ``embedding``.

    Input and query rows are dropped if their id is null, or their vector is null, all zeros, not of
    the most common length, or contains a null or non-finite value. Other columns are ignored.
    """

    entries: DataFrame
    graph: Broadcast
    closure: ClosureAssignment
    dimensions: int
    # A sample of the indexed rows, used as calibration queries.
    trials: pa.Table

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        closure: ClosureAssignment = ClosureAssignment(),
        max_lists: int = 1 << 13,
        max_sample_values: int = 1 << 22,
    ) -> "VectorIndex":
        """Build an index over the n valid rows, with about sqrt(n) posting lists.

        The centroids are fitted on a hash-based sample of at most ``max_sample_values`` vector
        components. Together with ``max_lists``, this bounds the data collected and broadcast.
        """
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = _filter_valid_vectors(vectors).filter(
            size("embedding") == dimensions
        )
        sample_size = max(max_sample_values // dimensions, 1)
        sample = sample_by_hash(valid_df, num_vectors, sample_size, *_COLUMNS).toArrow()
        points = (
            postings.to_embedding_matrix(sample)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        num_lists = min(math.isqrt(num_vectors), max_lists)
        centroids = fit_balanced_centroids(
            np.unique(points, axis=0), num_lists, np.random.default_rng(0)
        )
        graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(centroids))
        assign_lists = partial(postings.post_vectors, graph=graph, closure=closure)
        entries = valid_df.mapInArrow(
            assign_lists, f"{valid_df.schema.toDDL()}, list bigint, home boolean"
        )
        calibration_queries = sample.take(np.arange(min(len(sample), _TRIAL_QUERIES)))
        return cls(
            materialize(entries), graph, closure, dimensions, calibration_queries
        )

    @classmethod
    def load(cls, folder: Location) -> "VectorIndex":
        """Load an index written by :meth:`save`. Posting lists are read lazily from ``folder``."""
        entries, centroids, calibration_queries, closure = (
            folder.spark.read.parquet((folder / name).path) for name in _SAVED_TABLES
        )
        points = postings.to_embedding_matrix(centroids.toArrow().sort_by("list"))
        graph = folder.spark.sparkContext.broadcast(CentroidGraph(points))
        return cls(
            entries,
            graph,
            ClosureAssignment(*closure.first()),
            points.shape[1],
            calibration_queries.toArrow(),
        )

    def save(self, folder: Location) -> None:
        """Write the index to a new ``folder``. An unsaved index is lost when the application exits."""
        centroids = list(enumerate(self.graph.value.centroids.tolist()))
        tables = (
            self.entries,
            folder.spark.createDataFrame(
                centroids, "list bigint, embedding array<double>"
            ),
            folder.spark.createDataFrame(self.trials.to_pylist(), self._vectors.schema),
            folder.spark.createDataFrame([self.closure]),
        )
        for name, table in zip(_SAVED_TABLES, tables):
            table.write.parquet((folder / name).path)

    def search(
        self, queries: DataFrame, k: int, pruning: QueryPruning, tile_rows: int = 4096
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, or all if there are fewer.

        The result has ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact distance.
        A query never matches its own id, ties go to the smaller id, and duplicate rows count once.
        Large posting lists and query batches are split into tiles of about ``tile_rows`` rows, all
        of which are scanned.
        """
        list_stats = materialize(
            self.entries.groupBy("list").agg(
                count_if("home").alias("residents"),
                ceil(count("*") / tile_rows).alias("parts"),
            )
        )
        primary_counts = np.zeros(len(self.graph.value.centroids), dtype=np.int64)
        for row in list_stats.collect():
            primary_counts[row.list] = row.residents
        valid_queries = (
            _filter_valid_vectors(queries)
            .filter(size("embedding") == self.dimensions)
            .distinct()
        )
        route = partial(
            postings.route_queries,
            graph=self.graph,
            pruning=pruning,
            residents=primary_counts,
            wanted=k + 1,
        )
        probes = materialize(
            valid_queries.mapInArrow(
                route, f"{valid_queries.schema.toDDL()}, list bigint"
            )
        )
        query_tile_counts = probes.groupBy("list").agg(
            ceil(count("*") / tile_rows).alias("crowds")
        )
        grid = broadcast(list_stats.join(query_tile_counts, "list"))
        tiles = _group_by_tile(probes, grid, "crowds", "parts").cogroup(
            _group_by_tile(self.entries, grid, "parts", "crowds")
        )
        candidates = tiles.applyInArrow(
            lambda query_tile, vector_tile: postings.find_nearest_vectors(
                query_tile, vector_tile, k
            ),
            postings.NEIGHBOUR_SCHEMA,
        )
        return _merge_top_k(candidates, k)

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force :meth:`search` for a batch of queries that fits in memory."""

        def search_partition(batches):
            for batch in batches:
                yield from postings.find_nearest_vectors(queries, batch, k).to_batches()

        return _merge_top_k(
            self._vectors.mapInArrow(search_partition, postings.NEIGHBOUR_SCHEMA), k
        )

    def calibrate(self, k: int, recall: float = 0.98) -> QueryPruning:
        """Return pruning settings that reach the target ``recall`` on the calibration queries.

        The allowed recall loss is split evenly between the beam width and the distance ratio.
        """
        exact_neighbours = broadcast(
            self.exact_search(self.trials, k).select("query_id", "vec_id")
        )
        ground_truth = (
            self._vectors.join(exact_neighbours, "vec_id")
            .dropDuplicates(exact_neighbours.columns)
            .toArrow()
        )
        if not len(ground_truth):
            return QueryPruning(1, 1.0)
        graph = self.graph.value
        ranked_lists, distances = graph.nearest(
            postings.to_embedding_matrix(self.trials), len(graph.centroids)
        )
        query_ids = self.trials["vec_id"].to_numpy()
        query_indices = (
            ground_truth["query_id"].to_numpy()[:, None] == query_ids
        ).argmax(axis=1)
        candidate_lists, is_assigned = self.closure.lists_of(
            postings.to_embedding_matrix(ground_truth), graph
        )
        list_ranks = ranked_lists.argsort(axis=1)[
            query_indices[:, None], candidate_lists
        ]
        required_ranks = np.where(is_assigned, list_ranks, ranked_lists.shape[1]).min(
            axis=1
        )
        required_ratios = (distances / postings.min_nonzero_distances(distances))[
            query_indices, required_ranks
        ]
        beam_width, ratio = (
            np.quantile(values, (1 + recall) / 2, method="higher")
            for values in (required_ranks + 1, required_ratios)
        )
        return QueryPruning(int(beam_width), max(float(ratio), 1.0) + 1e-9)

    @property
    def _vectors(self) -> DataFrame:
        return self.entries.filter("home").select(*_COLUMNS)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("bigint"), "embedding")


def _group_by_tile(
    df: DataFrame, grid: DataFrame, hash_axis: str, replicate_axis: str
) -> GroupedData:
    """Group each list's rows by tile, hashing on ``hash_axis`` and replicating on ``replicate_axis``."""
    tile_cols = {
        hash_axis: pmod(xxhash64("vec_id"), col(hash_axis)),
        replicate_axis: explode(sequence(lit(0), col(replicate_axis) - 1)),
    }
    key_cols = ["list", "parts", "crowds"]
    return (
        df.join(grid, "list")
        .withColumns(tile_cols)
        .select(*key_cols, *_COLUMNS)
        .groupBy(key_cols)
    )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k results, deduplicating vectors found in several posting lists."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
