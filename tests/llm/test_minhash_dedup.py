"""Tests for MinHash document deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scanledger.llm import near_groups
from scanledger.llm.arrays import lists_to_matrix
from scanledger.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from scanledger.llm.queries import minhash_near_duplicates
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_components,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force_dedup(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]

    def are_near_duplicates(a, b):
        return (
            a
            and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
            and 100 * len(a & b) >= 80 * len(a | b)
        )

    components = brute_force_components(shingle_sets, are_near_duplicates)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(components)
    ]


def test_sample_output_matches_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    result_df = minhash_near_duplicates(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(RESULT_COLUMNS, ("bigint", "bigint", "bigint", "boolean"))
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(texts, 2)


@pytest.mark.parametrize("size", [2, 5])
def test_large_clusters_stay_connected_across_blocks(spark, large_run, size):
    original = generate_text(100, 1)
    edit_chain = [generate_text(100, 2)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [apply_random_edits(original, seed % 9, seed) for seed in range(150)]
    texts = [
        *variants,
        *edit_chain,
        *[original] * 60,
        *(generate_text(40, seed) for seed in range(10, 40)),
    ]
    expected = brute_force_dedup(texts, size)
    assert 1 < sum(is_kept for *_, is_kept in expected[:150]) < 120
    assert (
        collect_sorted_rows(
            find_near_duplicates(
                make_documents_df(spark, texts), MinHashConfig(size, block_rows=8)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_work_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_map_tiles = near_groups.map_tiles
    tile_stats = []

    def spy_map_tiles(members_df, *args):
        tile_stats.append(
            members_df.groupBy("tile")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(near_groups, "map_tiles", spy_map_tiles)
    texts = [f"{generate_text(200, 1)} copy{i}" for i in range(2000)]
    method = MinHashConfig(block_rows=32)
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), method).filter("kept"),
        "doc_id",
    ) == [(0,)]
    assert sum(row_count for row_count, _ in tile_stats) <= (method.bands + 2) * len(
        texts
    )
    assert (
        max(max_tile_rows for _, max_tile_rows in tile_stats) <= 3 * method.block_rows
    )


def test_jaccard_threshold_is_inclusive_and_exact(spark):
    w_tokens = [f"w{i}" for i in range(1001)]
    v_tokens = [f"v{i}" for i in range(1001)]
    texts = [
        " ".join(tokens)
        for tokens in (w_tokens, w_tokens[:801], v_tokens, v_tokens[:800])
    ]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHashConfig(2)),
        "component_id",
    ) == [(0,), (0,), (2,), (3,)]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    method = MinHashConfig(2)
    original = generate_text(400, 1)
    texts = [
        original,
        *(apply_random_edits(original, 1 + seed % 24, seed) for seed in range(300)),
    ]
    sketches = lists_to_matrix(
        method.signatures(pa.array(texts).cast(pa.binary())).field("sketch")
    ).view(np.uint64)
    hamming_distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    shingle_sets = [shingles(text, 2) for text in texts]
    exact_similarities = np.array(
        [
            len(other & shingle_sets[0]) / len(other | shingle_sets[0])
            for other in shingle_sets
        ]
    )
    assert (
        np.abs(
            [
                method.estimated_similarity(int(distance))
                for distance in hamming_distances
            ]
            - exact_similarities
        ).mean()
        < 0.025
    )
    assert hamming_distances[exact_similarities >= 0.8].max() <= method.sketch_radius


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(150_000, 1)
    half_overlap_text = f"{long_text[: len(long_text) // 2]} {generate_text(75_000, 2)}"
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "One",
        "oNE ",
        "É",
        "é",
        "a\u00a0b",
        "a\vb",
        "A B",
        "x x x x",
        "x x",
        "x",
    ]
    texts += [long_text, apply_random_edits(long_text, 500, 1), half_overlap_text]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), MinHashConfig(2)),
        *RESULT_COLUMNS,
    ) == brute_force_dedup(texts, 2)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a.upper()),
        (None, text_b),
        (7, None),
        (7, None),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "kept", "N_SHINGLES"
    )
    results = find_near_duplicates(docs_df).collect()
    assert_columns_preserved(results)
    actual = [(row.doc_id, row.component_id, row.kept) for row in results]
    expected = [
        *[(5, 5, True), (7, 7, True)] * 2,
        (None, 5, False),
        (7, 5, False),
        (None, None, True),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_b),
        (5, text_a),
        (7, None),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_row_deduplication_and_join_share_one_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark, [(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c")]
        )
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, "c"), (1, "a b")]
    plan = get_physical_plan(deduplicated_df).rpartition("== Initial Plan ==")[2]
    assert (
        sum("Exchange" in line and "doc_hash" in line for line in plan.splitlines())
        == 2
    )
