"""Tests that the vector index meets its recall target against brute force with exact distances."""

import math

import numpy as np
import pytest

from tests.llm.corpora import create_docs_df, collect_tuples
from topicstream.llm.kernels.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from topicstream.llm.kernels.postings import QueryPruning
from topicstream.llm.vector_search import VectorIndex

SCHEMA = "vec_id bigint, embedding array<float>"
NO_PRUNING = QueryPruning(beam=1000, ratio=1e30)


def make_points(shape):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16))
    if shape != "shapeless":
        points += 4 * rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    if shape == "hot vector":
        points[::3] = points[0]
    return points.astype(np.float32).astype(float)


def brute_force_neighbours(points, query_id):
    distances = np.linalg.norm(points - points[query_id], axis=1)
    return [i for i in np.argsort(distances, kind="stable").tolist() if i != query_id][
        :10
    ]


@pytest.mark.parametrize("shape", ["shapeless", "clusters", "hot vector"])
def test_recall_and_distances(spark, shape):
    points = make_points(shape)
    vectors_df = create_docs_df(spark, list(enumerate(points.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = VectorIndex.build(vectors_df)
    assert index.entries.filter("home").count() == 3000 < index.entries.count()
    expected = [
        (q, i) for q in range(0, 3000, 20) for i in brute_force_neighbours(points, q)
    ]

    pruning = index.calibrate(10)
    rows = index.search(queries_df, 10, pruning).collect()
    assert pruning.beam < len(index.graph.value.centroids) / 2 and len(rows) == len(
        expected
    )
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & set(expected)
    ) >= 0.95 * len(expected)
    exact_distances = [
        math.dist(points[row.query_id], points[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_distances, rel=1e-14)

    unpruned_df = index.search(queries_df, 10, NO_PRUNING, tile_rows=64).orderBy(
        "query_id", "rank"
    )
    assert [(row.query_id, row.vec_id) for row in unpruned_df.collect()] == expected


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = make_points("clusters")
    centroids = fit_balanced_centroids(points, 150, np.random.default_rng(0))
    exact_nearest = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(exact_nearest).max() <= 3 * 3000 / 150
    approx_nearest, _ = CentroidGraph(centroids).nearest(points, beam=16)
    assert np.mean(approx_nearest[:, 0] == exact_nearest) >= 0.98


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (4, [3e38, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    vectors_df = create_docs_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        SCHEMA,
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df, 10, QueryPruning(beam=1, ratio=1.0)
    )
    rows = collect_tuples(neighbours_df, "query_id", "rank", "vec_id")
    assert len(rows) == 12 and rows[:3] == [(1, 1, 2), (1, 2, 3), (1, 3, 4)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_docs_df(spark, rows, SCHEMA)
    index = VectorIndex.build(vectors_df)
    assert index.search(vectors_df, 10, index.calibrate(10)).count() == 0


@pytest.mark.parametrize("count", [0, 300])
def test_save_and_load_preserves_search_results(spark, folder, count):
    points = np.random.default_rng(4).normal(size=(count, 6)).tolist()
    vectors_df = create_docs_df(spark, list(enumerate(points)), SCHEMA)
    built = VectorIndex.build(vectors_df)
    built.save(folder)
    loaded = VectorIndex.load(folder)
    pruning = built.calibrate(5)
    queries_df = vectors_df.filter("vec_id < 20")
    assert (loaded.closure, loaded.calibrate(5)) == (built.closure, pruning)
    before, after = (
        sorted(index.search(queries_df, 5, pruning).collect())
        for index in (built, loaded)
    )
    assert len(before) == 5 * min(count, 20) and after == before
