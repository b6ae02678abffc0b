"""Tests for near-duplicate embedding detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scanledger.llm.embedding_dedup import (
    PStableLSH,
    find_near_duplicate_vectors,
    sign_sketches,
    sketch_radius,
)
from scanledger.llm.queries import embedding_near_duplicates
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_components,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    vectors, noise = normalize_vectors(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    return [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in enumerate(components)
    ]


@pytest.mark.parametrize("block_rows", [512, 16])
def test_link_counts_and_components_match_brute_force(spark, large_run, block_rows):
    rng = np.random.default_rng(1)
    unrelated = rng.standard_normal((200, 32))
    chain = [rng.standard_normal(32)]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = [
        3 * make_vectors_at_cosine(unrelated[0], cosine, rng)
        for cosine in np.linspace(0.93, 0.9999, 150)
    ]
    near_threshold = [
        make_vectors_at_cosine(unrelated[1:21], 0.950001, rng),
        make_vectors_at_cosine(unrelated[21:41], 0.949999, rng),
    ]
    vectors = np.concatenate(
        [unrelated, chain, cluster, [cluster[-1]] * 100, *near_threshold]
    )
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, block_rows=block_rows), *RESULT_COLUMNS
    ) == brute_force_dedup(vectors)


def test_query_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    input_rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    result_df = embedding_near_duplicates(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(RESULT_COLUMNS, ("bigint", "bigint", "bigint", "boolean"))
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        np.array([vector for _, vector in input_rows])
    )


@pytest.mark.parametrize("size", [10**3, 10**6, 10**9])
def test_tuned_lsh_meets_target_miss_rate_with_small_buckets_at_every_scale(size):
    rng = np.random.default_rng(1)
    lsh = PStableLSH.tuned(size, 0.95, miss_rate=0.01)
    vectors = rng.standard_normal((5000, 64))
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(make_vectors_at_cosine(vectors, 0.95, rng))).any(
        axis=1
    ).mean() > 0.985
    assert (buckets[1:] == buckets[:-1]).sum() <= 3 + buckets.size * 256 / size


@pytest.mark.parametrize("cosine", [0.9, 0.95, 0.999])
def test_sketches_meet_target_miss_rate_and_reject_unrelated_vectors(cosine):
    rng = np.random.default_rng(1)
    radius = sketch_radius(cosine, miss_rate=0.01)
    vectors = rng.standard_normal((20_000, 64))

    def compute_match_rate(other_vectors):
        return (
            np.bitwise_count(sign_sketches(vectors) ^ sign_sketches(other_vectors)).sum(
                axis=1
            )
            <= radius
        ).mean()

    assert compute_match_rate(make_vectors_at_cosine(vectors, cosine, rng)) > 0.987
    assert compute_match_rate(vectors[::-1]) < 0.001


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0]),
        (23, [-1.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
        ),
        "kept",
    )
    result_df = find_near_duplicate_vectors(vectors_df)
    assert_columns_preserved(result_df.collect())
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (None, 3, 20, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
    ]


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )
