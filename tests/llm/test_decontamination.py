"""Tests for benchmark contamination detection, using reference SQL and handwritten examples."""

from __future__ import annotations

import random

import duckdb
import pytest

from scanledger.llm.decontamination import drop_contaminated, find_contamination
from scanledger.llm.queries import benchmark_contamination
from scanledger.specs import load_spec
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write texts with a tiny vocabulary, so that n-gram matches overlap, nest and belong to several benchmark items."""
    rng = random.Random(1)
    input_dir = tmp_path_factory.mktemp("crowded")

    def make_text(num_words):
        words = rng.choices(["a", "A", "é", "É", "7b"], [9, 9, 2, 1, 1], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\0"]) for word in words
        )

    docs = [
        (doc_id, make_text(rng.randint(0, 40)), None, None, None)
        for doc_id in range(200)
    ]
    items = [(item_id, make_text(rng.randint(6, 16))) for item_id in range(8, 22)]
    edge_case_docs = [
        (None, make_text(30), None, None, None),
        (200, None, None, None, None),
        docs[5],
    ]
    edge_case_items = [(1, None), (2, "..."), (3, "7b É"), (None, "é é"), items[0]]
    spark.createDataFrame(docs + edge_case_docs, DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(items + edge_case_items, ITEM_SCHEMA).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "crowded_dir"])
def test_query_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(
                name, spark.read.parquet(f"{input_dir}/{name}.parquet").toArrow()
            )
        expected = conn.sql(load_spec(benchmark_contamination)).fetchall()
    assert {contaminated for *_, contaminated in expected} == {True, False}
    assert_same_rows(
        collect_sorted_rows(benchmark_contamination(spark, input_dir)), expected
    )


def test_result_is_unchanged_when_benchmark_exceeds_automaton_size_limit(
    spark, crowded_dir
):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{crowded_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    chunked_df = find_contamination(docs_df, benchmark_df, automaton_bytes=1500)
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(
        find_contamination(docs_df, benchmark_df)
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    item = (1, "Which river runs through the Öld town?", "the blue one")
    benchmark_df = spark.createDataFrame(
        [item], "item_id int, question string, answer string"
    )
    text = "😀 Ünrelated… WHICH  river, runs\nthrough the Öld town?! Bathe blue one; The 'blue' one."
    [row] = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, ["question", "answer"], 5
    ).collect()
    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["WHICH  river, runs\nthrough the Öld town", "The 'blue' one"]
    assert (row.n_words, row.n_hit, row.item_ids) == (15, 10, ["1"])


def test_long_text_is_fully_scanned_in_one_pass_without_shuffle(spark):
    benchmark_df = spark.createDataFrame([(1, generate_text(12, 1))], ITEM_SCHEMA)
    texts = [f"{generate_text(300_000, 2)} {generate_text(10, 1)}", generate_text(9, 1)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "contaminated", "spans"
    )
    assert_columns_preserved(find_contamination(docs_df, benchmark_df).collect())
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert clean_df.collect() == docs_df.filter("doc_id = 1").collect()


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEM_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, ["a b"]), empty_benchmark_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
