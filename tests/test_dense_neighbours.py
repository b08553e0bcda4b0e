"""Tests for the shuffle volume and memory usage of nearest-neighbour search on large cells."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import GroupedData

from topicstream.operators.dense_neighbours import nearest_by_cosine
from topicstream.operators.kernels.cells import top_k_by_cosine


def test_vector_is_shuffled_once_per_assigned_cell(spark, monkeypatch):
    shuffled_dfs = []
    original_apply = GroupedData.applyInArrow

    def capture_and_apply(grouped_data, *args):
        shuffled_dfs.append(grouped_data._df.select("id", "cell"))
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", capture_and_apply)
    neighbours_df = nearest_by_cosine(
        spark.range(5_000).selectExpr("id", "array(1f, 0f) AS vector"), 2
    )
    assert neighbours_df.count() == 10_000
    [assignments_df] = shuffled_dfs
    assert assignments_df.count() == assignments_df.distinct().count()


def test_large_cell_search_is_exact_with_bounded_memory():
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(600, 8))
    candidates = rng.normal(size=(20_001, 8))
    tracemalloc.start()
    top_indices, cosines = top_k_by_cosine(queries, candidates, 6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 40 << 20
    for query, indices, scores in zip(queries, top_indices, cosines):
        assert set(indices) == set(np.argpartition(candidates @ query, -6)[-6:])
        assert scores == pytest.approx(candidates[indices] @ query)
