"""Compute one tile of a co-occurrence matrix by multiplying two row-aligned sparse matrices."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.operators.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_cost,
)

# How many times faster a dense product is than a sparse one, per scalar multiplication.
_DENSE_SPEEDUP = 200
_MAX_DENSE_CELLS = 1 << 22
_SLICE_PRODUCTS = 1 << 17
_TIE_MARGIN = 1e-9
# A pair of members is encoded as left_index * _PAIR_BASE + right_index.
_PAIR_BASE = 1 << 32

_PairSums = tuple[np.ndarray, np.ndarray]


class _SparseMatrix(NamedTuple):
    members: pa.Array
    lengths: np.ndarray
    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dense(self, rows: slice) -> np.ndarray:
        entries = slice(self.offsets[rows.start], self.offsets[rows.stop])
        matrix = np.zeros((rows.stop - rows.start, len(self.members)))
        row_indices = np.repeat(np.arange(len(matrix)), self.lengths[rows])
        matrix[row_indices, self.columns[entries]] = self.values[entries]
        return matrix


def multiply_tile(
    batches: Iterable[pa.RecordBatch],
    is_diagonal: bool,
    min_total: float,
    top_k: int | None,
) -> pa.Table:
    """Sum ``copies * left value * right value`` per member pair, dropping sums below ``min_total``.

    ``left`` and ``right`` are lists of ``member`` and ``value``. If ``is_diagonal`` is set, they are
    identical and each pair of distinct members is returned once. If ``top_k`` is set, a pair is only
    returned if its sum is among the ``top_k`` highest for either member, allowing for rounding.

    Groups are read one batch at a time and multiplied in slices, so memory use scales with the
    number of distinct pairs rather than the number of groups or products.
    """
    left_members = right_members = pa.array([], pa.string())
    partial_sums = [(np.empty(0, np.int64), np.empty(0))]
    num_pending = 0
    for batch in batches:
        left = _build_sparse_matrix(batch["left"], left_members)
        right = _build_sparse_matrix(batch["right"], right_members)
        left_members = left.members
        right_members = right.members
        copies = np.repeat(batch["copies"].to_numpy(), left.lengths)
        for pairs, products in _multiply_matrices(
            left._replace(values=left.values * copies), right
        ):
            partial_sums.append((pairs, products))
            num_pending += len(pairs)
            if num_pending >= max(_SLICE_PRODUCTS // 2, len(partial_sums[0][0])):
                partial_sums = [_merge_pair_sums(partial_sums)]
                num_pending = 0
    pairs, totals = _merge_pair_sums(partial_sums)
    first, second = np.divmod(pairs, _PAIR_BASE)
    mask = (totals >= min_total) & (first < second if is_diagonal else True)
    if top_k:
        # Diagonal tiles contain self-pairs, which must not count towards the top k.
        scores = np.where(is_diagonal & (first == second), 0.0, totals)
        mask &= _top_k_mask(first, scores, top_k) | _top_k_mask(second, scores, top_k)
    return pa.table(
        {
            "first": left_members.take(first[mask]),
            "second": right_members.take(second[mask]),
            "total": totals[mask],
        }
    )


def _top_k_mask(members: np.ndarray, totals: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the totals in their member's top ``k``, allowing for rounding error."""
    counts = np.bincount(members)
    kth_positions = lengths_to_offsets(counts)[:-1] + np.minimum(counts, k) - 1
    thresholds = totals[np.lexsort((-totals, members))][kth_positions[members]]
    return totals >= thresholds - _TIE_MARGIN


def _build_sparse_matrix(lists: pa.ListArray, known_members: pa.Array) -> _SparseMatrix:
    """Build a CSR matrix, keeping the indices of ``known_members`` and appending new members."""
    entries = lists.flatten()
    entry_members = entries.field("member").cast(known_members.type)
    members = pc.unique(pa.concat_arrays([known_members, entry_members]))
    columns = pc.index_in(entry_members, members).to_numpy().astype(np.int64)
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return _SparseMatrix(
        members,
        lengths,
        lengths_to_offsets(lengths),
        columns,
        entries.field("value").to_numpy(),
    )


def _merge_pair_sums(partial_sums: list[_PairSums]) -> _PairSums:
    pairs, totals = map(np.concatenate, zip(*partial_sums))
    unique_pairs, pair_indices = np.unique(pairs, return_inverse=True)
    return unique_pairs, np.bincount(pair_indices, totals)


def _multiply_matrices(
    left: _SparseMatrix, right: _SparseMatrix
) -> Iterator[_PairSums]:
    cell_count = len(left.members) * len(right.members)
    is_dense = cell_count * len(left.lengths) <= _DENSE_SPEEDUP * (
        left.lengths @ right.lengths
    )
    multiply = (
        _dense_product
        if is_dense and cell_count <= _MAX_DENSE_CELLS
        else _sparse_product
    )
    return multiply(left, right)


def _dense_product(left: _SparseMatrix, right: _SparseMatrix) -> Iterator[_PairSums]:
    cells_per_row = np.full(len(left.lengths), len(left.members) + len(right.members))
    row_slices = slices_by_cost(
        cells_per_row, max(_SLICE_PRODUCTS, len(left.members) * len(right.members))
    )
    product = sum(left.dense(rows).T @ right.dense(rows) for rows in row_slices)
    first, second = np.nonzero(product)
    yield first * _PAIR_BASE + second, product[first, second]


def _sparse_product(left: _SparseMatrix, right: _SparseMatrix) -> Iterator[_PairSums]:
    right_counts = np.repeat(right.lengths, left.lengths)
    right_starts = np.repeat(right.offsets[:-1], left.lengths)
    for left_slice in slices_by_cost(right_counts, _SLICE_PRODUCTS):
        counts = right_counts[left_slice]
        right_indices = concat_ranges(right_starts[left_slice], counts)
        pairs = (
            np.repeat(left.columns[left_slice] * _PAIR_BASE, counts)
            + right.columns[right_indices]
        )
        yield pairs, np.repeat(left.values[left_slice], counts) * right.values[
            right_indices
        ]
