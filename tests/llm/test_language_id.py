"""Tests for language identification: held-out accuracy and texts with known language proportions."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from scanledger.llm.language_id import (
    fit_proportions,
    identify_languages,
    filter_by_language_score,
    select_languages,
    train_language_model,
)
from scanledger.llm.queries import is_held_out, language_mixtures
from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(300, f"training {seed}", lang), lang)
        for lang in SYLLABLES
        for seed in range(3)
    ]
    return train_language_model(
        spark.createDataFrame(
            [*examples, (None, "x"), ("12", "y"), ("word", None)], LABELLED_SCHEMA
        )
    )


def generate_multilingual_text(**word_counts):
    return " ".join(
        generate_text(count, 1, lang) for lang, count in word_counts.items()
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, data_dir
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_df = docs_df.withColumn(
        "lang", when(is_held_out(), "leaked").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = dict(collect_sorted_rows(docs_df, "doc_id", "lang"))
    results = language_mixtures(spark, data_dir).collect()
    assert len(results) == len(labels)
    assert {row.lang_pred for row in results} <= {*labels.values(), "und"}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in results
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.97
    )


def test_identifies_languages_and_proportions_in_multilingual_text(spark, model):
    texts = [
        generate_multilingual_text(aa=140, bb=60),
        generate_multilingual_text(bb=20, cc=50, dd=30),
        generate_multilingual_text(cc=200, aa=1),
        generate_multilingual_text(aa=80_000, dd=120_000),
    ]
    expected = [
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "dd": 0.3, "bb": 0.2},
        {"cc": 1},
        {"dd": 0.6, "aa": 0.4},
    ]
    results = (
        identify_languages(make_documents_df(spark, texts), model, penalty=3)
        .orderBy("doc_id")
        .collect()
    )
    for row, proportions in zip(results, expected, strict=True):
        assert list(dict(row.languages)) == list(proportions)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.02)


def test_likelihood_fit_and_penalized_selection_match_grid_search():
    rng = np.random.default_rng(1)
    lengths = np.array([300])
    for true_proportions in (
        [1, 0, 0],
        [0.6, 0.4, 0],
        [0.005, 0.3, 0.695],
        [0.3, 0.3, 0.4],
    ):
        likelihoods = np.where(
            np.arange(3)[:, None] == rng.choice(3, 300, p=true_proportions), 1, 0.05
        )
        grid = (
            np.array(
                [
                    (a, b, 100 - a - b)
                    for a, b in product(range(101), repeat=2)
                    if a + b <= 100
                ]
            )
            / 100
        )
        log_likelihoods = np.log(grid @ likelihoods).sum(axis=1)
        assert (
            fit_proportions(likelihoods, lengths, np.ones((3, 1), bool))[1][0]
            > log_likelihoods.max() - 0.05
        )
        expected = grid[
            np.argmax(
                log_likelihoods - 2 * np.log1p(300) * np.count_nonzero(grid, axis=1)
            )
        ]
        proportions = select_languages(likelihoods, lengths, penalty=2)[0].ravel()
        assert (proportions > 0).tolist() == (expected > 0).tolist()
        assert proportions == pytest.approx(expected, abs=0.011)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 € — 😀 _"),
        (None, generate_text(9, 1, "dd").upper()),
        *[(3, generate_text(9, 1))] * 2,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*rows, (4, generate_multilingual_text(aa=40, bb=30, cc=30))]
        ),
        "score",
        "lang_pred",
    )
    result_df = identify_languages(docs_df, model)
    assert_columns_preserved(result_df.collect())
    assert collect_sorted_rows(
        result_df, "doc_id", "lang_pred", F.round("score", 1)
    ) == [
        (None, "dd", 1),
        *[(doc_id, "und", 0) for doc_id in range(3)],
        *[(3, "aa", 1)] * 2,
        (4, "aa", 0.4),
    ]
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id IS NULL OR doc_id = 3"))


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["word"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_rejects_too_many_labels_before_collecting(spark):
    with pytest.raises(ValueError, match="more than 1 different labels"):
        train_language_model(
            spark.createDataFrame([("a", "aa"), ("b", "bb")], LABELLED_SCHEMA),
            max_languages=1,
        )
