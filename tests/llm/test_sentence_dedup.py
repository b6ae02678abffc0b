"""Tests for sentence span deduplication, checked against a brute-force search of all spans."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from scanledger.llm.queries import repeated_passages
from scanledger.llm.sentence_dedup import SentenceSpanConfig, remove_repeated_spans
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def sentences(seed, *lengths):
    return "".join(
        f"{generate_text(length, f'{seed} {i}')}. " for i, length in enumerate(lengths)
    )


def brute_force_dedup(documents, method):
    seen, results = set(), []
    for doc_id, document in enumerate(documents):
        removed_indices = set()
        for start, end in combinations(range(len(document) + 1), 2):
            span = tuple(document[start:end])
            word_count = len("".join(span).split())
            meets_min_length = (
                len(span) >= method.sentences and word_count >= method.min_words
            )
            if span in seen and (meets_min_length or word_count >= method.enough_words):
                removed_indices.update(range(start, end))
            seen.add(span)
        deduplicated_text = "".join(
            sentence for i, sentence in enumerate(document) if i not in removed_indices
        )
        results.append((doc_id, deduplicated_text, len(removed_indices)))
    return results


@pytest.mark.parametrize(
    "method",
    [
        SentenceSpanConfig(),
        SentenceSpanConfig(sentences=2, min_words=1, enough_words=1000),
    ],
)
def test_removed_sentences_match_brute_force(spark, large_run, method):
    rng = random.Random(1)
    sentence_pool = [
        sentences(length, length) for length in (1, 2, 3, 5, 8, 9, 14, 17, 29, 31)
    ]
    documents = [
        rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(80)
    ] + [sentence_pool[4:7]] * 150
    result_df = remove_repeated_spans(
        make_documents_df(spark, map("".join, documents)), method
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_removed_sentences"
    ) == brute_force_dedup(documents, method)


@pytest.mark.parametrize(
    "lengths", [(51,), (26, 25), (17, 17, 17), (2,) * 26, (1, 1, 47, 1, 1)]
)
def test_removes_entire_passage_over_fifty_words_regardless_of_punctuation(
    spark, lengths
):
    passage = sentences(0, *lengths)
    prefix = f"Ünï {sentences(1, 6, 9)}"
    suffix = sentences(2, 4, 12)
    texts = [passage, prefix + passage.upper().replace(" ", "  ") + suffix]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)),
        "doc_id",
        "text",
        "removed_spans",
    ) == [
        (0, passage, []),
        (1, prefix + suffix, [(len(prefix), len(texts[1]) - len(suffix))]),
    ]


def test_detects_repeated_passage_not_aligned_to_sentence_boundaries(spark):
    length_cases = [
        (16, 11, 11, 15),
        (17, 6, 6, 6, 16),
        (25, 1, 25),
        (49, 1, 1),
        (1, 2, 48),
        (11, 29, 11),
        (26, 25),
        (51,),
    ]
    texts, expected = [], []
    for lengths in length_cases:
        head = sentences(f"head {lengths}", *lengths[:-1][:1])
        middle = sentences(f"whole {lengths}", *lengths[1:-1])
        tail = f"{generate_text(lengths[-1], f'tail {lengths}')} "
        original = f"One text opens {head}{middle}{tail}and closes."
        texts += [original, f"Another begins {head}{middle}{tail}then ends."]
        expected += [
            original,
            f"Another begins {head + tail if middle else ''}then ends.",
        ]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


def test_span_hashes_match_source_for_passages_over_fifty_words_but_not_short_ones():
    rng = random.Random(1)
    method = SentenceSpanConfig()
    words = sentences(
        0, *rng.choices((1, 2, 5, 9, 14, 20, 29, 30, 45, 70), k=60)
    ).split()
    source_hashes = set(method.hash_spans(" ".join(words))[0])
    for start in range(len(words) - 50):
        for length in (19, 51):
            hashes, _ = method.hash_spans(
                " ".join(["before", *words[start : start + length], "after"])
            )
            assert source_hashes.isdisjoint(hashes) == (length == 19)


def test_preserves_short_phrases_and_line_breaks(spark):
    passage = sentences(0, 40).strip()
    texts = [
        "Yes. No. Thank you.",
        "Yes. No. Thank you.",
        passage,
        f'He said "go!" {passage}\nNext。{passage}',
    ]
    cleaned_texts = [
        text
        for _, text in collect_sorted_rows(
            remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
        )
    ]
    assert cleaned_texts == [*texts[:3], 'He said "go!" \nNext。']


def test_removed_spans_reproduce_sample_output(spark, sample_dir):
    originals = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    results = repeated_passages(spark, sample_dir).collect()
    for row in results:
        text = originals[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text
    assert (
        0
        < sum(row.n_removed_sentences > 0 for row in results)
        < len(originals) / 2
        == len(results) / 2
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    passage = sentences(0, 10, 10, 10)
    long_text = sentences(1, *[10] * 20_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, passage),
        (4, passage),
        (5, long_text + passage + long_text),
    ]
    results = remove_repeated_spans(
        with_clashing_columns(make_documents_df(spark, rows), "removed_spans")
    ).collect()
    assert_columns_preserved(results)
    assert len(results) == len(rows)
    assert {(row.doc_id, row.text) for row in results} == {
        (None, ""),
        *rows[1:5],
        (5, long_text),
    }


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
