"""Check whether strings are within a given Levenshtein distance, for a single pair or a batch of pairs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Strings are bucketed by length within this ratio, and each bucket is padded to a common length.
_LENGTH_BUCKET_RATIO = 1.5
# Buckets with fewer pairs or longer strings are checked one pair at a time.
_MIN_VECTORIZED_PAIRS = 12
_MAX_VECTORIZED_LENGTH = 2000
# Number of consecutive matching characters needed to realign two strings after a mismatch.
_MATCH_RUN_LENGTH = 8
_TRIGRAM_BITS = 11
# The trigram filter is only worth its cost above this many pairs per string.
_PAIRS_PER_STRING = 3
# Number of distance matrix cells per batch, sized to fit in the CPU cache.
_CELLS_PER_BATCH = 2**16
_STEPS_BETWEEN_CHECKS = 32
_COLUMNS_PER_BATCH = 192


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``, using Ukkonen's O(n + d^2) algorithm."""
    target_diagonal = len(other) - len(one)
    # Furthest row (position in ``one``) reached on each diagonal of the distance matrix with the edits so far.
    furthest = {0: -1}
    for edits in range(limit + 1):
        previous, furthest = furthest, {}
        for diagonal in range(
            max(-edits, target_diagonal - limit + edits),
            min(edits, target_diagonal + limit - edits) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            end = min(len(one), len(other) - diagonal)
            while row < end and one[row] == other[row + diagonal]:
                row += 1
            furthest[diagonal] = min(row, end)
        if furthest.get(target_diagonal) == len(one):
            return True
    return False


def pairs_within_edits(
    strings: list[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for each pair of indices into ``strings``, with a separate limit per pair."""
    lengths = np.fromiter(map(len, strings), np.int64)[pairs]
    pairs = np.where(lengths[:, :1] <= lengths[:, 1:], pairs, pairs[:, ::-1])
    min_lengths = np.minimum(*lengths.T)
    max_lengths = np.maximum(*lengths.T)
    within_limit = max_lengths - min_lengths <= limits
    length_buckets = np.log1p(max_lengths) // math.log(_LENGTH_BUCKET_RATIO)
    for bucket in np.unique(length_buckets[within_limit]):
        rows = np.flatnonzero(within_limit & (length_buckets == bucket))
        if (
            len(rows) < _MIN_VECTORIZED_PAIRS
            or max_lengths[rows].max() > _MAX_VECTORIZED_LENGTH
        ):
            within_limit[rows] = _check_each_pair(
                _pair_within_edits, strings, pairs[rows], limits[rows]
            )
        else:
            rows = rows[np.argsort(max_lengths[rows])]
            length_diffs = max_lengths[rows] - min_lengths[rows]
            within_limit[rows] = _within_edits_vectorized(
                strings, pairs[rows], max_lengths[rows], length_diffs, limits[rows]
            )
    return within_limit


def _check_each_pair(
    test: Callable[[str, str, int], bool],
    strings: list[str],
    pairs: np.ndarray,
    limits: np.ndarray,
) -> list[bool]:
    return [
        test(strings[left], strings[right], limit)
        for (left, right), limit in zip(pairs.tolist(), limits.tolist())
    ]


def _pair_within_edits(one: str, other: str, limit: int) -> bool:
    """Evaluate ``within_edits`` with fast paths for very similar and for unrelated strings.

    ``one`` must be between 0 and ``limit`` characters shorter than ``other``.
    """
    if limit**2 <= len(one):
        return within_edits(one, other, limit)
    if _aligns_greedily(one, other, limit):
        return True
    # Each chunk of ``one`` with no match near the same position in ``other`` needs at least one edit.
    chunk_size = max(4 * len(one) // (5 * limit + 1), 1)
    starts = range(0, len(one), chunk_size)
    num_unmatched = sum(
        other.find(
            one[pos : pos + chunk_size], max(pos - limit, 0), pos + chunk_size + limit
        )
        < 0
        for pos in starts
    )
    return num_unmatched <= limit and _within_edits_myers(one, other, limit)


def _within_edits_myers(one: str, other: str, limit: int) -> bool:
    """Check the edit distance with the bit-parallel algorithm of Myers (1999).

    The distance matrix has one column per character of ``other``, the longer string. A column is stored as the cost in
    its ``top`` row plus bit vectors marking the rows where the cost increases (``vp``) or decreases (``vn``).
    It covers only the rows that a path within the limit can reach.
    """
    code_points = np.frombuffer(one.encode("utf-32-le"), np.uint32)
    length_diff = len(other) - len(one)
    slack, top, bottom, top_cost, vp, vn = (limit - length_diff) // 2, 0, 0, 0, 0, 0

    def get_cost(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_cost + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(other), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(other))
        new_top = max(start - length_diff - slack, 0)
        overlap_mask, top_cost, bottom = (
            (1 << bottom - new_top) - 1,
            get_cost(new_top),
            min(end + slack, len(one)),
        )
        row_mask = (1 << bottom - new_top) - 1
        vp, vn, top = (
            vp >> new_top - top | row_mask ^ overlap_mask,
            vn >> new_top - top & overlap_mask,
            new_top,
        )
        alphabet = "".join(set(other[start:end]))
        is_match = (
            code_points[top:bottom]
            == np.frombuffer(alphabet.encode("utf-32-le"), np.uint32)[:, None]
        )
        masks = np.packbits(is_match, axis=1, bitorder="little")
        match_masks = {
            char: int.from_bytes(mask.tobytes(), "little")
            for char, mask in zip(alphabet, masks)
        }
        for char in other[start:end]:
            diagonal_zero = match_masks[char] | vn
            diagonal_zero |= (diagonal_zero & vp) + vp ^ vp
            hp = (vn | (diagonal_zero | vp) ^ row_mask) << 1 | 1
            vp, vn = (
                (vp & diagonal_zero) << 1 | (hp | diagonal_zero) ^ row_mask
            ) & row_mask, hp & diagonal_zero
        top_cost += end - start
        # Costs never decrease along a diagonal, so it is safe to exit early.
        if end >= length_diff and get_cost(end - length_diff) > limit:
            return False
    return True


def _aligns_greedily(one: str, other: str, limit: int) -> bool:
    """Return whether a greedy alignment on matching runs needs at most ``limit`` edits. ``False`` is inconclusive."""
    pos = other_pos = 0
    while True:
        for step in (64, 16, 4, 1):
            while len(chunk := one[pos : pos + step]) == step and other.startswith(
                chunk, other_pos
            ):
                pos, other_pos = pos + step, other_pos + step
        cost = max(len(one) - pos, len(other) - other_pos)
        if cost <= limit:
            return True
        # Find the matching run that takes the fewest edits to reach.
        cost, skipped, next_match = limit + 1, 0, None
        while skipped < cost and (
            chunk := one[pos + skipped : pos + skipped + _MATCH_RUN_LENGTH]
        ):
            if (
                match_pos := other.find(
                    chunk, other_pos, other_pos + cost - 1 + len(chunk)
                )
            ) >= 0:
                cost = max(skipped, match_pos - other_pos)
                next_match = (pos + skipped, match_pos)
            skipped += 1 + skipped // _MATCH_RUN_LENGTH**2
        if next_match is None:
            return False
        (pos, other_pos), limit = next_match, limit - cost


def _within_edits_vectorized(
    strings: list[str],
    pairs: np.ndarray,
    lengths: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Evaluate ``pairs_within_edits`` for one length bucket.

    The right-hand strings have similar ``lengths``, and the left-hand strings are shorter by ``length_diffs``.
    """
    string_indices, inverse = np.unique(pairs, return_inverse=True)
    left, right = inverse.reshape(-1, 2).T
    padding = int(limits.max()) + 2
    width = int(lengths.max()) + 2 * padding
    padded = "".join(
        ("\0" * padding + strings[index]).ljust(width, "\0")
        for index in string_indices.tolist()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
        -1, width
    )

    rows = np.arange(len(pairs))
    within_limit = np.zeros(len(pairs), bool)
    if len(pairs) > _PAIRS_PER_STRING * len(string_indices):
        # An edit changes at most three trigrams, so this filter has no false negatives.
        rows = rows[_count_missing_trigrams(code_points, right, left) <= 3 * limits]
    if len(rows) < _MIN_VECTORIZED_PAIRS:
        within_limit[rows] = _check_each_pair(
            _within_edits_myers, strings, pairs[rows], limits[rows]
        )
        return within_limit
    code_points = code_points.astype(np.min_scalar_type(code_points.max()))
    batch_size = 2 * _CELLS_PER_BATCH // padding + 1
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        band_radius = (int(limits[batch].max()) + 3) // 4
        windows = sliding_window_view(
            code_points, int(lengths[batch].max()) + 2 * band_radius + 1, axis=1
        )
        left_chars = windows[
            left[batch], padding - band_radius - length_diffs[batch] // 2
        ]
        right_chars = windows[right[batch], padding - band_radius]
        within_limit[batch] = _within_edits_banded(
            left_chars.T[::-1].copy(),
            right_chars.T.copy(),
            length_diffs[batch],
            limits[batch],
            band_radius,
        )
    return within_limit


def _count_missing_trigrams(
    code_points: np.ndarray, source_rows: np.ndarray, target_rows: np.ndarray
) -> np.ndarray:
    """For each pair of ``code_points`` rows, return a lower bound on the source trigrams missing from the target."""
    multiplier = np.uint32(0x9E3779B1)
    counts = np.empty((len(code_points), 2**_TRIGRAM_BITS), np.uint8)
    for start in range(
        0, len(code_points), batch_size := _CELLS_PER_BATCH >> _TRIGRAM_BITS
    ):
        rows = code_points[start : start + batch_size]
        batch_counts = counts[start : start + batch_size].ravel()
        hashes = (
            (rows[:, :-2] * multiplier + rows[:, 1:-1]) * multiplier + rows[:, 2:]
        ) * multiplier >> (32 - _TRIGRAM_BITS)
        hashes += np.arange(len(rows), dtype=np.uint32)[:, None] << _TRIGRAM_BITS
        batch_counts[:] = np.bincount(hashes.ravel(), minlength=len(batch_counts)).clip(
            max=255
        )
    missing_counts = counts.sum(axis=1, dtype=np.uint32)[source_rows]
    for start in range(0, len(source_rows), 4 * batch_size):
        batch = slice(start, start + 4 * batch_size)
        shared_counts = np.minimum(
            counts[source_rows[batch]], counts[target_rows[batch]]
        )
        missing_counts[batch] -= shared_counts.sum(
            axis=1, dtype=np.min_scalar_type(code_points.shape[1])
        )
    return missing_counts


def _within_edits_banded(
    shorter_reversed: np.ndarray,
    longer: np.ndarray,
    length_diffs: np.ndarray,
    limits: np.ndarray,
    band_radius: int,
) -> np.ndarray:
    """Check many pairs with banded dynamic programming, filling one anti-diagonal at a time.

    Only diagonals up to ``2 * band_radius`` are computed. Each pair is one column of ``shorter_reversed`` and
    ``longer``. Padding both ends does not change the distance, and it centers the two strings so that every path within
    the limit stays inside the band.
    """
    cost_cap = int(limits.max()) + 1
    dtype = np.min_scalar_type(cost_cap + _STEPS_BETWEEN_CHECKS + 1)
    # Even diagonals come first. The outermost odd ones are sentinels that bound the band and are never updated.
    diagonals = np.concatenate(
        (
            2 * np.arange(-band_radius, band_radius + 1),
            2 * np.arange(-band_radius, band_radius + 2) - 1,
        )
    )
    num_even = 2 * band_radius + 1
    target_diagonals = length_diffs - length_diffs // 2
    costs = (
        np.abs(diagonals[:, None] + length_diffs // 2).clip(max=cost_cap).astype(dtype)
    )
    costs[[num_even, -1]] = cost_cap
    target_rows = (
        band_radius + target_diagonals // 2 + target_diagonals % 2 * (num_even + 1)
    )
    pair_indices = np.arange(len(length_diffs))
    even = costs[:num_even]
    odd = costs[num_even:]
    indel_buffer = np.empty((num_even, len(length_diffs)), dtype)
    mismatch_buffer = np.empty(indel_buffer.shape, bool)
    phases = [
        (even, odd[:-1], odd[1:], indel_buffer, mismatch_buffer),
        (odd[1:-1], even[:-1], even[1:], indel_buffer[1:], mismatch_buffer[1:]),
    ]

    last_step = len(longer) - num_even
    for step in range(last_step + 1):
        for shift, (current, below, above, indel_costs, mismatches) in enumerate(
            phases
        ):
            shorter_chars = shorter_reversed[
                last_step - step : last_step - step + num_even - shift
            ]
            current += np.not_equal(
                shorter_chars, longer[step + shift : step + num_even], out=mismatches
            ).view(np.uint8)
            np.minimum(below, above, out=indel_costs)
            indel_costs += 1
            np.minimum(current, indel_costs, out=current)
        if step % _STEPS_BETWEEN_CHECKS == 0:
            # Costs never decrease along a diagonal, so it is safe to exit early.
            if (costs[target_rows, pair_indices] > limits).all():
                break
            if costs.max() >= np.iinfo(dtype).max - _STEPS_BETWEEN_CHECKS:
                costs.clip(max=cost_cap, out=costs)
    return costs[target_rows, pair_indices] <= limits
