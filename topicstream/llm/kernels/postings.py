"""Posting list assignment, query routing and exact nearest-neighbour search within a list."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from topicstream.llm.kernels.centroids import CentroidGraph, squared_distances
from topicstream.llm.kernels.columns import Batches
from topicstream.llm.kernels.hashes import run_start_mask

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ASSIGNMENT_BEAM_WIDTH = 16
_ROWS_PER_SLICE = 64


class ClosureAssignment(NamedTuple):
    """Assigns a vector to up to ``replicas`` lists within ``ratio`` times the nearest distance."""

    replicas: int = 4
    ratio: float = 1.15

    def lists_of(
        self, vectors: np.ndarray, graph: CentroidGraph
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest posting lists and a mask of those it is assigned to.

        A list is skipped if it is much closer to an already assigned list than to the vector,
        because queries would probe both lists anyway.
        """
        list_ids, distances = graph.nearest(vectors, _ASSIGNMENT_BEAM_WIDTH)
        assigned = distances <= self.ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            assigned[:, rank] &= assigned[:, :rank].sum(axis=1) < self.replicas
            rows, prior_ranks = np.nonzero(
                assigned[:, :rank] & assigned[:, rank : rank + 1]
            )
            deltas = (
                graph.centroids[list_ids[rows, prior_ranks]]
                - graph.centroids[list_ids[rows, rank]]
            )
            assigned[
                rows[4 * np.linalg.norm(deltas, axis=1) < distances[rows, rank]], rank
            ] = False
        return list_ids, assigned


class QueryPruning(NamedTuple):
    """Limits a query to its ``beam`` nearest lists within ``ratio`` times the nearest distance."""

    beam: int
    ratio: float


def to_embedding_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``embedding`` column, which must not be empty, to a float64 matrix."""
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(batch), -1)
    )


def post_vectors(
    batches: Batches, graph: Broadcast, closure: ClosureAssignment
) -> Batches:
    """Emit one row per vector and assigned ``list``, with ``home`` flagging the nearest list."""
    for batch in batches:
        list_ids, assigned = closure.lists_of(to_embedding_matrix(batch), graph.value)
        rows, ranks = np.nonzero(assigned)
        postings = batch.take(rows).append_column(
            "list", pa.array(list_ids[rows, ranks])
        )
        yield postings.append_column("home", pa.array(ranks == 0))


def route_queries(
    batches: Batches,
    graph: Broadcast,
    pruning: QueryPruning,
    residents: np.ndarray,
    wanted: int,
) -> Batches:
    """Emit one row per query and ``list`` to probe.

    If those lists hold fewer than ``wanted`` vectors, excluding replicas, the query also probes
    the largest lists.
    """
    largest = np.argsort(-residents, kind="stable")
    largest = largest[: np.searchsorted(np.cumsum(residents[largest]), wanted) + 1]
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            queries = batch.slice(start, _ROWS_PER_SLICE)
            list_ids, distances = graph.value.nearest(
                to_embedding_matrix(queries), pruning.beam
            )
            probe_mask = np.zeros((len(queries), len(residents)), dtype=bool)
            is_near = distances <= pruning.ratio * min_nonzero_distances(distances)
            np.put_along_axis(probe_mask, list_ids, is_near, axis=1)
            probe_mask[np.ix_(probe_mask @ residents < wanted, largest)] = True
            rows, probed_list_ids = np.nonzero(probe_mask)
            yield queries.take(rows).append_column("list", pa.array(probed_list_ids))


def min_nonzero_distances(distances: np.ndarray) -> np.ndarray:
    """Return each row's smallest non-zero distance, the baseline for distance ratios."""
    return np.where(distances > 0, distances, np.finfo(np.float32).max).min(
        axis=1, keepdims=True
    )


def find_nearest_vectors(
    queries: pa.Table, vectors: pa.RecordBatch | pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest ``vectors``, excluding its own id.

    A matrix product selects candidates, with a tolerance for rounding error. They are then
    re-ranked by exact distance, computed from vector differences, with ties going to the lower id.
    """
    results = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
    if len(vectors):
        ids, points = _drop_excess_duplicates(vectors, k + 1)
        for start in range(0, len(queries), _ROWS_PER_SLICE):
            batch = queries.slice(start, _ROWS_PER_SLICE)
            query_ids = batch["vec_id"].to_numpy()
            query_points = to_embedding_matrix(batch)
            approx_sq = squared_distances(query_points, points)
            approx_sq[query_ids[:, None] == ids] = np.inf
            kth = min(k, len(ids)) - 1
            cutoffs = np.partition(approx_sq, kth, axis=1)[:, kth]
            cutoffs = cutoffs + 1e-9 * (cutoffs + (query_points**2).sum(axis=1))
            rows, columns = np.nonzero(
                (approx_sq <= cutoffs[:, None]) & (approx_sq < np.inf)
            )
            distances = np.linalg.norm(query_points[rows] - points[columns], axis=1)
            order = np.lexsort((ids[columns], distances, rows))
            top_k = order[_places(rows[order]) < k]
            results.append(
                (query_ids[rows[top_k]], ids[columns[top_k]], distances[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _drop_excess_duplicates(vectors, max_copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` lowest ids per distinct vector, as no others can be in the top k."""
    ids = vectors["vec_id"].to_numpy()
    points = to_embedding_matrix(vectors)
    group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    order = order[run_start_mask(group_ids[order]) | run_start_mask(ids[order])]
    selected = order[_places(group_ids[order]) < max_copies]
    return ids[selected], points[selected]


def _places(group_ids: np.ndarray) -> np.ndarray:
    """Return the zero-based row number within each group. ``group_ids`` must be ascending."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
