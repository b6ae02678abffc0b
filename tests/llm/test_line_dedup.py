"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

import os
import random
import string
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanledger.llm.bands import SIZE_TOLERANCE
from scanledger.llm.line_dedup import (
    FuzzyLines,
    normalise,
    remove_duplicate_lines,
    within_edits,
)
from scanledger.llm.queries import duplicate_lines
from scanledger.settings import PASS_BYTES
from scanledger.storage.workspace import SHUFFLE_CLEANUP_SETTING, get_work_dir
from tests.llm.support import (
    assert_columns_preserved,
    brute_force_components,
    apply_random_edits,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@cache
def edit_distance(one, other):
    chars = np.array(list(other), str)
    offsets = np.arange(len(other) + 1)
    row = offsets
    for char in one:
        row = np.concatenate(
            ([row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def add_typos(line, positions):
    # The typos are synthetic.
    return "".join(
        "x" if position in positions else char for position, char in enumerate(line)
    )


def brute_force_dedup(texts):
    lines = [
        (doc_id, line_index, line)
        for doc_id, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
    ]
    distinct_lines = list(
        dict.fromkeys(
            normalised for *_, line in lines if (normalised := normalise(line))
        )
    )
    ngrams = {
        normalised: Counter(
            zip(normalised, normalised[1:], normalised[2:], normalised[3:])
        )
        for normalised in distinct_lines
    }

    def are_near_duplicates(a, b):
        max_edits = max(len(a), len(b)) // 10
        # Each edit changes at most four 4-grams, so the count prefilter has no false negatives.
        return (ngrams[a] - ngrams[b]).total() <= 4 * max_edits and edit_distance(
            a, b
        ) <= max_edits

    component_by_line = dict(
        zip(distinct_lines, brute_force_components(distinct_lines, are_near_duplicates))
    )
    seen = set()
    removed_by_doc = [[] for _ in texts]
    for doc_id, line_index, line in lines:
        if (component := component_by_line.get(normalise(line))) in seen - {None}:
            removed_by_doc[doc_id].append(line_index)
        seen.add(component)
    assert len(seen) < len(distinct_lines) - 10
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_index, line in enumerate(text.split("\n"))
                if line_index not in removed_indices
            ),
            removed_indices,
        )
        for doc_id, (text, removed_indices) in enumerate(zip(texts, removed_by_doc))
    ]


@given(st.text("abc", max_size=12), st.text("abc", max_size=12), st.integers(0, 13))
def test_within_edits_matches_reference_edit_distance(one, other, max_edits):
    assert within_edits(one, other, max_edits) == (
        edit_distance(one, other) <= max_edits
    )


@given(
    st.text("ab", min_size=1, max_size=40),
    st.text("ab", min_size=1, max_size=40),
    st.integers(1, 10),
)
def test_exact_check_fast_paths_match_reference_edit_distance(
    one, other, similarity_tenths
):
    expected = 10 * edit_distance(one, other) <= (10 - similarity_tenths) * max(
        len(one), len(other)
    )
    assert FuzzyLines(min_similarity=similarity_tenths / 10).exact_test([one, other])(
        0, [1]
    ) == [expected]


def test_exact_check_is_correct_above_and_below_threshold():
    rng = random.Random(1)
    line = normalise(generate_text(40, 1))
    variants = [line]
    for _ in range(80):
        # The typos are synthetic.
        previous = variants[-1]
        position = rng.randrange(len(variants[-1]))
        variants.append(
            normalise(
                previous[:position]
                + rng.choice(["", "x", "é"])
                + previous[position + rng.randrange(2) :]
            )
        )
    expected = [
        edit_distance(line, variant) <= max(len(line), len(variant)) // 10
        for variant in variants
    ]
    assert FuzzyLines().exact_test(variants)(0, np.arange(len(variants))) == expected
    assert 10 < sum(expected) < 70


@pytest.mark.parametrize("length", [10, 30, 200, 2000])
@pytest.mark.parametrize("percent", [5, 10, 20])
def test_candidate_recall_is_high_at_similarity_threshold(length, percent):
    rng = random.Random(1)
    method = FuzzyLines(min_similarity=(100 - percent) / 100)
    lines = [generate_text(length // 4, seed)[:length] for seed in range(300)]
    variants = [
        add_typos(line, set(rng.sample(range(length), length * percent // 100)))
        for line in lines
    ]
    (keys, sketches), (variant_keys, variant_sketches) = method.signatures(
        lines
    ), method.signatures(variants)
    hamming_distances = np.bitwise_count(
        (sketches ^ variant_sketches).view(np.uint64)
    ).sum(axis=1)
    assert (
        (keys == variant_keys).any(axis=1) & (hamming_distances <= method.radius)
    ).mean() > 0.97


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_size_filter_has_no_false_negatives(percent):
    method = FuzzyLines(min_similarity=percent / 100)
    lengths = range(1, 10_000)
    longest_sizes = method.sizes(["x" * length for length in lengths]).astype(int)
    shortest_sizes = method.sizes(
        ["x" * (length - length * (100 - percent) // 100) for length in lengths]
    )
    assert abs(longest_sizes - shortest_sizes).max() <= SIZE_TOLERANCE


def test_matches_short_lines_with_word_or_character_edits(spark):
    lines = [
        generate_text(count, f"{count} {seed}")
        for count in (3, 10, 20, 40)
        for seed in range(10)
    ] + ["ab" * 90]
    texts = [
        *lines,
        *(add_typos(line, {5}) for line in lines),
        *(apply_random_edits(line, 1, line) for line in lines),
    ]
    result_df = remove_duplicate_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("method", [FuzzyLines(), FuzzyLines(block_rows=4)])
def test_keeps_one_occurrence_per_connected_component(spark, large_run, method):
    rng = random.Random(1)
    base_line = generate_text(45, 0)
    lines = [apply_random_edits(base_line, seed % 3, seed) for seed in range(120)]
    lines += [
        apply_random_edits(generate_text(45, seed % 20), 1, seed) for seed in range(60)
    ]
    lines += [
        "",
        "---",
        " ".join(reversed(base_line.split())),
        "Page 12 of 31.",
        "PAGE 13, of 31",
    ] * 2
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    result_df = remove_duplicate_lines(make_documents_df(spark, texts), method)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force_dedup(texts)


def file_sizes(directories):
    sizes = {}
    for path in (
        os.path.join(root, name)
        for directory in directories
        for root, _, names in os.walk(directory)
        for name in names
    ):
        with suppress(FileNotFoundError):
            sizes[path] = os.path.getsize(path)
    return sizes


def test_peak_disk_usage_is_below_three_times_input_size(spark, configure):
    configure({PASS_BYTES.key: 0})
    # Use synthetic random letters so that compression does not shrink the data.
    letters = np.random.default_rng(1).choice(
        list(string.ascii_lowercase), (4000, 5, 250)
    )
    texts = ["\n".join(map("".join, lines)) for lines in letters.tolist()]
    docs_df = make_documents_df(spark, [*texts, add_typos(texts[0], {5, 300})])
    shuffle_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    directories = [get_work_dir(spark).removeprefix("file:"), *shuffle_dirs]
    existing_files = file_sizes(directories)
    peak_bytes = 0
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lambda: collect_sorted_rows(
                remove_duplicate_lines(docs_df), "doc_id", "removed_lines"
            )
        )
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in file_sizes(directories).items()
                    if path not in existing_files
                ),
            )
    assert [row for row in future.result() if row[1]] == [(4000, [0, 1, 2, 3, 4])]
    assert 0 < peak_bytes < 3 * letters.size
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_large_cluster_stays_connected_across_blocks(spark):
    originals = [generate_text(60, 1), generate_text(60, 2)]
    texts = [
        *originals,
        *(
            apply_random_edits(originals[seed % 50 == 0], 1, seed)
            for seed in range(2500)
        ),
    ]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, texts), FuzzyLines(block_rows=16)
    )
    assert collect_sorted_rows(
        result_df.filter("text != ''"), "doc_id", "text"
    ) == list(enumerate(originals))


def test_sample_output_has_no_duplicate_lines(spark, sample_dir):
    results = duplicate_lines(spark, sample_dir).collect()
    normalised_lines = [
        normalised
        for row in results
        for line in row.text.split("\n")
        if (normalised := normalise(line))
    ]
    assert (
        len(set(normalised_lines))
        == len(normalised_lines)
        > 0.7 * sum(row.n_lines for row in results)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_line = " ".join(
        f"{prefix}{suffix}"
        for prefix, suffix in zip(
            generate_text(60_000, 1).split(), generate_text(60_000, 2).split()
        )
    )
    rows = [
        (None, "a b\nlast"),
        (1, None),
        (2, ""),
        (3, "a b\n\nA, B\r\n"),
        (3, "a b\n\nA, B\r\n"),
        (4, "ÉTÉ\nété"),
    ]
    rows += [
        (5, long_line),
        (6, f"own\n{apply_random_edits(long_line, 3, 1)}"),
        (7, "again\n" * 50_000),
    ]
    results = remove_duplicate_lines(
        with_clashing_columns(make_documents_df(spark, rows), "n_lines")
    ).collect()
    assert_columns_preserved(results)
    assert len(results) == len(rows)
    assert {(row.doc_id, row.text, row.n_lines) for row in results} == {
        (None, "last", 2),
        (1, None, 0),
        (2, "", 1),
        (3, "a b\n\n", 4),
        (4, "ÉTÉ", 2),
        (5, long_line, 1),
        (6, "own", 2),
        (7, "again\n", 50_001),
    }


@pytest.mark.parametrize("texts", [[], [None], ["\n!\n"]])
def test_input_without_content_lines_is_unchanged(spark, texts):
    assert collect_sorted_rows(
        remove_duplicate_lines(make_documents_df(spark, texts)), "text"
    ) == [(text,) for text in texts]
