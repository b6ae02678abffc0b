"""End-to-end and per-stage edge case tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text(15, "benchmark")


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture
def corpus_dir(spark, data_dir):
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus_dir):
    book_docs = [
        make_document(doc_id, generate_text(80, doc_id, "bb"), "bb", "books")
        for doc_id in range(40)
    ]
    web_docs = [
        make_document(doc_id, generate_text(80, doc_id)) for doc_id in range(100, 460)
    ]
    bad_texts = [
        "12 34",
        None,
        book_docs[0][1],
        apply_random_edits(book_docs[1][1], 1, 1),
        f"{generate_text(80, 999)} {BENCHMARK_TEXT.upper()}",
    ]
    bad_docs = [
        make_document(1000 + index, text, None, "books")
        for index, text in enumerate(bad_texts)
    ]
    spark.createDataFrame(
        book_docs + web_docs + bad_docs, DOCUMENT_SCHEMA
    ).write.parquet(f"{corpus_dir}/documents.parquet")

    rows = run(spark, corpus_dir).collect()
    assert sorted(tuple(row)[:5] for row in rows if row.source == "books") == book_docs
    # With 75:10 weights, 82 web blocks precede the eleventh books block, where the books source is exhausted.
    assert sum(row.source == "web" for row in rows) == 82 * 4
    assert {row.shard for row in rows} == set(range(40))
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 10),
        ("near_dedup", 11),
        ("decontamination", 12),
        ("mixing", 12),
        ("sharding", 12),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, kept):
    stage = dict(STAGES)[name]
    normal_docs = [
        make_document(doc_id, generate_text(30, doc_id)) for doc_id in range(7)
    ]
    text_only_doc = make_document(None, generate_text(30, 9), None, None)
    edge_cases = [
        normal_docs[0],
        (None,) * 5,
        text_only_doc,
        make_document(7, ""),
        make_document(8, generate_text(100_000, 8)),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(normal_docs + edge_cases, DOCUMENT_SCHEMA),
        "score",
        "kept",
        "spans",
        "in_mix",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.columns == docs_df.columns + (
        ["size", "shard", "slot"] if name == "sharding" else []
    )
    rows = result_df.collect()
    assert_columns_preserved(rows)
    assert len(rows) == kept and Counter(tuple(row)[:5] for row in rows) <= Counter(
        normal_docs + edge_cases
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
