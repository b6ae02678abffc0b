"""Tests that the batched edit distance check matches the single-pair implementation."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from scanledger.llm.edits import pairs_within_edits, within_edits


@pytest.mark.parametrize(
    "alphabet, length, copies, edits",
    [
        ("ab", 4, 30, 1),
        ("ab\0", 30, 40, 1),
        ("abcdé中😀", 200, 25, 2),
        ("abcdefgh", 4500, 3, 170),
    ],
)
def test_batched_results_match_single_pair_results(alphabet, length, copies, edits):
    rng = random.Random(1)
    # Synthetic test data: a random string and variants with accumulating typos.
    strings = [text := "".join(rng.choices(alphabet, k=length))]
    for _ in range(copies):
        for _ in range(edits):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", rng.choice(alphabet)])
                + text[position + rng.randrange(2) :]
            )
        strings.append(text)
    pairs = list(product(range(len(strings)), repeat=2))
    limits = [rng.randint(0, edits * abs(i - j)) for i, j in pairs]
    expected = [
        within_edits(strings[i], strings[j], limit)
        for (i, j), limit in zip(pairs, limits)
    ]
    assert (
        pairs_within_edits(strings, np.array(pairs), np.array(limits)).tolist()
        == expected
    )
    assert 0.2 < np.mean(expected) < 0.9
