"""Tests for separator-based token counting, using round trips through flat token files."""

from __future__ import annotations

import numpy as np
import pytest

from scanledger.llm.token_counts import (
    count_document_tokens,
    list_token_files,
    summarize_token_counts,
)
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

FILE_SCHEMA = "path string, length bigint"
RESULT_COLUMNS = ("document", "start", "n_tokens", "terminated")


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i8", 10**6)]
)
def test_recovers_documents_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(1)
    token_dir = tmp_path / "with space"
    expected = []
    token_dir.mkdir()
    for name in ("a.bin", "b.bin"):
        lengths = [0, 0, 500, *rng.integers(20, size=60).tolist(), 0]
        # When adjacent, these two tokens contain the separator's bytes at an unaligned offset.
        tokens = [
            token
            for length in lengths
            for token in (*rng.choice([0x0200, 0x0001], length), 0x0102)
        ]
        np.array(tokens, dtype).tofile(token_dir / name)
        starts = np.cumsum([0, *lengths]) + np.arange(len(lengths) + 1)
        expected += [
            (f"file:{token_dir / name}", i, starts[i], length, True)
            for i, length in enumerate(lengths)
        ]
    (token_dir / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            count_document_tokens(files_df, 0x0102, dtype, block_tokens)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"", []),
        (b"\1", []),
        (b"\0\0", [(0, 0, 0, True)]),
        (b"\1\1" * 2_000_000, [(0, 0, 2_000_000, False)]),
        (b"\1\1\0\0\1\1\1\1\7", [(0, 0, 1, True), (1, 2, 2, False)]),
    ],
    ids=["empty", "half a token", "separator alone", "no separator", "cut off"],
)
def test_handles_edge_case_files_and_duplicate_or_null_listing_entries(
    spark, tmp_path, content, expected
):
    path = tmp_path / "tokens.bin"
    path.write_bytes(content)
    files_df = spark.createDataFrame(
        [*[(str(path), len(content))] * 2, (None, 8), ("missing", None)], FILE_SCHEMA
    )
    counts_df = count_document_tokens(
        with_clashing_columns(files_df, "n_tokens", "ends"), 0, block_tokens=250_000
    )
    assert collect_sorted_rows(counts_df, *RESULT_COLUMNS) == expected


def test_summarizes_token_counts(spark, tmp_path):
    np.array([5, 0, 5, 5, 5, 0, 5, 5], "<u2").tofile(tmp_path / "tokens.bin")
    summary_df = summarize_token_counts(
        count_document_tokens(list_token_files(spark, str(tmp_path)), 0)
    )
    assert collect_sorted_rows(summary_df, "n_documents", "n_tokens", "max_tokens") == [
        (3, 6, 3)
    ]


def test_handles_empty_directory(spark, tmp_path):
    assert (
        count_document_tokens(list_token_files(spark, str(tmp_path)), 0).collect() == []
    )


def test_rejects_separator_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="must be a value of <u2"):
        count_document_tokens(spark.createDataFrame([], FILE_SCHEMA), 100_257)
