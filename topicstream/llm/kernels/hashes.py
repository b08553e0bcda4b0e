"""Utilities for combining, selecting, sorting and looking up 64-bit hashes."""

from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to distribute uint64 ``values`` uniformly."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive ``hashes``, in order of start position."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_windows] + np.uint64(length)
    for offset in range(1, length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix(combined)


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in every window of ``window_size`` hashes.

    Only the upper 32 bits are compared. Identical windows select the same relative position.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, several times faster on uniformly distributed values.

    Indices are packed into the low bits for a vectorised sort, so the final stable sort runs on
    nearly sorted input.
    """
    index_bits = len(hashes).bit_length()
    packed = (hashes >> index_bits << index_bits) | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    approx_order = (packed & ((1 << index_bits) - 1)).astype(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class DistinctHashes(NamedTuple):
    """Sorted distinct hashes, their first-occurrence indices, and each input's dense rank."""

    values: np.ndarray
    first: np.ndarray
    rank: np.ndarray


def distinct(hashes: np.ndarray) -> DistinctHashes:
    """Deduplicate ``hashes``, like ``np.unique`` with ``return_index`` and ``return_inverse``."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_start = run_start_mask(sorted_hashes)
    rank = np.empty(len(hashes), dtype=np.int32)
    rank[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return DistinctHashes(sorted_hashes[is_start], order[is_start], rank)


class HashIndex:
    """Constant-time lookup of distinct, uniformly distributed hashes, bucketed by top bits."""

    def __init__(self, hashes: np.ndarray) -> None:
        order = argsort_hashes(hashes)
        self._places = np.append(order, -1).astype(np.int32)
        self._ordered = np.append(hashes[order], ~np.uint64(0))
        self._shift = 64 - len(self._ordered).bit_length()
        bucket_sizes = np.bincount((self._ordered >> self._shift).astype(np.int64))
        self._directory = (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Return the position of each ``wanted`` hash among the indexed hashes, or -1 if absent."""
        slots = self._directory[(wanted >> self._shift).astype(np.int64)]
        pending = np.flatnonzero(self._ordered[slots] < wanted)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._ordered[slots[pending]] < wanted[pending]]
        return np.where(self._ordered[slots] == wanted, self._places[slots], -1)
