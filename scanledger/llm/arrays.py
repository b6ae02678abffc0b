"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Target slice size, chosen to keep a task's arrays small and mostly within the CPU cache.
_SLICE_BYTES = 256 * 1024


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into consecutive slices of about ``slice_bytes`` without splitting any value."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = run_boundaries(cumulative_bytes // slice_bytes)
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def merge_ranges(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Merge adjacent or overlapping half-open ranges within ``range(length)`` and return them as (start, end) rows."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=length + 1)
        - np.bincount(ends, minlength=length + 1)
    )
    return np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2)


def hash_values(values: Iterable[bytes | str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value, deterministic across machines."""
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of 64-bit integers to an Arrow array with one bigint list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges ``(left[i], right[i])``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        crosses_components = parents[left] != parents[right]
        left = parents[left[crosses_components]]
        right = parents[right[crosses_components]]
    return parents
