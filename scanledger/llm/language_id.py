"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is a distribution over hashed character n-grams, which assigns a likelihood to every word. A document is
modelled as a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the mixture
proportions, and a language is selected only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_type

from scanledger.llm.arrays import iter_slices
from scanledger.llm.rows import prefix_columns, restore_columns

UNDETERMINED = "und"

# Each letter yields a unigram, a bigram with the preceding character, and a trigram with both neighbours.
_NGRAM_ORDERS = 3
_FEATURE_BITS = 16
# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = 0x9E3779B1
# Probability mass spread uniformly so that n-grams unseen in a language have nonzero probability.
_SMOOTHING = 0.01
# Floor on a word's likelihood ratio against the best language, limiting the effect of outliers such as names or codes.
_MIN_WORD_ODDS = 1e-6
# EM has converged once an iteration improves a document's log-likelihood by less than this.
_TOLERANCE = 0.01

_PROPORTION_TYPE = pa.struct([("lang", pa.string()), ("proportion", pa.float64())])
_MIXTURE_TYPE = pa.struct(
    [("score", pa.float64()), ("languages", pa.list_(_PROPORTION_TYPE))]
)


@dataclass(frozen=True)
class LanguageModel:
    """The ``log_probabilities`` of the hashed n-grams, indexed by language, order and n-gram."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows where either is null.

    Counts are pre-aggregated in each task before the shuffle. The model takes 768 KiB per language regardless of corpus
    size. More than ``max_languages`` labels raise ``ValueError``, which bounds the data collected and broadcast.
    """
    examples = labelled.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).dropna()
    if labelled.agg(count_distinct("lang")).first()[0] > max_languages:
        raise ValueError(f"the rows have more than {max_languages} different labels")
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, ngram int, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NGRAM_ORDERS << _FEATURE_BITS))
    counts[
        pc.index_in(totals["lang"], pa.array(languages, pa.string())), totals["ngram"]
    ] = totals["count"]
    counts = counts.reshape(len(languages), _NGRAM_ORDERS, 2**_FEATURE_BITS)
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(
        axis=2, keepdims=True
    ) + _SMOOTHING / 2**_FEATURE_BITS
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``languages`` (with word proportions, in descending order), ``lang_pred`` and ``score`` to each document.

    Each additional language costs ``penalty`` times the log of the word count. ``lang_pred`` is the main language, and
    ``score`` is its proportion times its probability relative to the unselected languages. Reads only ``text``, without
    truncation, and requires no shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken lexicographically by language. Rows are scored independently. Other columns pass through unless their
    names collide with an output column. Empty input produces empty output.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def infer(texts: pa.Array) -> pa.Array:
        results = [
            _infer_mixtures(chunk, languages, broadcast_log_probs.value, penalty)
            for chunk in iter_slices(texts)
        ]
        return pa.concat_arrays(results)

    # Declared nondeterministic only so that the optimizer does not repeat the inference inside a later filter.
    mixture = arrow_udf(infer, from_arrow_type(_MIXTURE_TYPE)).asNondeterministic()(
        make_valid_utf8("text")
    )
    main_language = coalesce(get("mixture.languages", 0)["lang"], lit(UNDETERMINED))
    inferred = prefix_columns(docs, mixture=mixture)
    return restore_columns(
        inferred,
        lang_pred=main_language,
        score="mixture.score",
        languages="mixture.languages",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows whose main language is identified with at least ``min_score``, preserving the input schema."""
    identified = identify_languages(prefix_columns(docs, text="text"), model)
    return restore_columns(
        identified.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def fit_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's proportions of the ``allowed`` languages and its log-likelihood.

    ``likelihoods`` has a row per language and a column per word, with documents concatenated in order and sized by
    ``word_counts``. ``allowed`` and the proportions have a column per document. Convergence is checked per document.
    """
    proportions = allowed / allowed.sum(axis=0)
    log_liks = np.full(len(word_counts), -np.inf)
    active_docs = np.arange(len(word_counts))
    while len(active_docs):
        offsets = np.cumsum(word_counts) - word_counts
        weighted = likelihoods * np.repeat(
            proportions[:, active_docs], word_counts, axis=1
        )
        marginals = weighted.sum(axis=0)
        proportions[:, active_docs] = (
            np.add.reduceat(weighted / marginals, offsets, axis=1) / word_counts
        )
        new_log_liks = np.add.reduceat(np.log(marginals), offsets)
        improved = new_log_liks - log_liks[active_docs] > _TOLERANCE
        log_liks[active_docs] = new_log_liks
        likelihoods = likelihoods.compress(np.repeat(improved, word_counts), axis=1)
        active_docs = active_docs[improved]
        word_counts = word_counts[improved]
    return proportions, log_liks


def select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's selected language proportions and score. See ``fit_proportions`` for the input layout.

    Greedy forward selection starts from the best single language and tries the others by descending proportion in the
    full mixture. The full mixture's likelihood is an upper bound for any subset, so most documents need no trial fit.
    """
    doc_indices = np.arange(len(word_counts))
    min_gain = penalty * np.log1p(word_counts)
    single_log_liks = np.add.reduceat(
        np.log(likelihoods), np.cumsum(word_counts) - word_counts, axis=1
    )
    selected = np.arange(len(single_log_liks))[:, None] == single_log_liks.argmax(
        axis=0
    )
    proportions = selected.astype(float)
    log_liks = single_log_liks.max(axis=0)
    full_proportions, full_log_liks = fit_proportions(
        likelihoods, word_counts, np.ones_like(selected)
    )
    for candidates in np.argsort(-full_proportions, axis=0, kind="stable"):
        can_improve = (full_log_liks - log_liks > min_gain) & ~selected[
            candidates, doc_indices
        ]
        trial = (selected | (np.arange(len(single_log_liks))[:, None] == candidates))[
            :, can_improve
        ]
        word_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        trial_proportions, trial_log_liks = fit_proportions(
            word_likelihoods, word_counts[can_improve], trial
        )
        accepted = trial_log_liks - log_liks[can_improve] > min_gain[can_improve]
        updated = doc_indices[can_improve][accepted]
        selected[:, updated], proportions[:, updated], log_liks[updated] = (
            trial[:, accepted],
            trial_proportions[:, accepted],
            trial_log_liks[accepted],
        )

    unselected_odds = np.exp(single_log_liks - single_log_liks.max(axis=0)).sum(
        axis=0, where=~selected
    )
    return proportions, np.minimum(proportions.max(axis=0) / (1 + unselected_odds), 1)


def _extract_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return every letter's hashed n-grams by order, each word's start offset, and each text's word count."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    char_counts = np.bincount(code_points)
    # Map letters to lower case and all other characters to 0.
    char_map = np.zeros(len(char_counts), np.uint32)
    for code_point in np.flatnonzero(char_counts):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    code_points = char_map.take(code_points)

    letter_indices = np.flatnonzero(code_points)
    prev_chars = code_points.take(letter_indices - 1)
    hashes = np.zeros(len(letter_indices), np.uint32)
    ngrams = []
    for chars in (
        code_points.take(letter_indices),
        prev_chars,
        code_points.take(letter_indices + 1),
    ):
        hashes = (hashes ^ (hashes >> 15) ^ chars) * _HASH_MULTIPLIER
        ngrams.append((hashes >> (32 - _FEATURE_BITS)).astype(np.intp))
    word_starts = np.flatnonzero(prev_chars == 0)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
    return (
        ngrams,
        word_starts,
        np.diff(letter_indices[word_starts].searchsorted(text_offsets)),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((_NGRAM_ORDERS, 2**_FEATURE_BITS), np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for counts, ngrams in zip(totals[language], _extract_ngrams(chunk)[0]):
                    counts += np.bincount(ngrams, minlength=len(counts))
    for language, counts in totals.items():
        ngram_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ngram_ids)),
                "ngram": ngram_ids,
                "count": counts.take(ngram_ids),
            }
        )


def _infer_mixtures(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    ngrams, word_starts, word_counts = _extract_ngrams(texts)
    mixtures = [(0.0, [])] * len(texts)
    if languages and len(word_starts):
        # The n-gram orders cover the same letters, so average their log-probabilities instead of summing them.
        letter_log_liks = (
            sum(table.take(ids) for table, ids in zip(tables, ngrams))
            for tables in log_probabilities
        )
        word_log_liks = (
            np.array(
                [np.add.reduceat(values, word_starts) for values in letter_log_liks],
                float,
            )
            / _NGRAM_ORDERS
        )
        likelihoods = np.maximum(
            np.exp(word_log_liks - word_log_liks.max(axis=0)), _MIN_WORD_ODDS
        )
        proportions, scores = select_languages(
            likelihoods, word_counts[word_counts > 0], penalty
        )
        for row, score, weights in zip(
            np.flatnonzero(word_counts), scores.tolist(), proportions.T.tolist()
        ):
            detected = [
                (language, weight)
                for language, weight in zip(languages, weights)
                if weight > 0
            ]
            mixtures[row] = score, sorted(detected, key=lambda pair: -pair[1])
    return pa.array(mixtures, _MIXTURE_TYPE)
