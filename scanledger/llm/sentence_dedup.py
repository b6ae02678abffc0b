"""Passage deduplication: remove spans of consecutive sentences that occur earlier in the corpus."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from scanledger.llm.arrays import merge_ranges, hash_values, sorted_distinct
from scanledger.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    prefix_columns,
    restore_columns,
)
from scanledger.operators.joins import lookup_join_with_counts
from scanledger.storage.workspace import materialize

# A sentence ends at a newline, a full-width terminator, or a terminator followed by optional closing quotes or brackets
# and whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[.!?…])["'”’»)\]]*\s|(?<![.!?…]))\s*"""
)
_WORD = re.compile(r"\S+")

_SPANS_TYPE = pa.struct(
    [("hashes", pa.list_(pa.int64())), ("repeated_within", pa.list_(pa.int32()))]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_removed_sentences", pa.int64()),
        (
            "removed_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
    ]
)


@dataclass(frozen=True)
class SentenceSpanConfig:
    """Thresholds that select the sentence spans to compare. Matching ignores case and whitespace.

    A run of sentences qualifies if it has at least ``sentences`` sentences and ``min_words`` words, which avoids false
    matches on common phrases. A run with fewer sentences qualifies if it has ``enough_words`` words. The shortest
    qualifying runs that start or end at each sentence together cover every repeated qualifying run.

    No repeated passage of ``passage_words`` words is left intact, regardless of sentence alignment. Any sentence in it
    has at least half of the remaining words on one side, so a sentence plus that many words before or after it is also
    a span. Only whole sentences are removed, unless that would miss such a passage; it is then removed at word level.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.enough_words, self.passage_words)
            < 1
        ):
            raise ValueError("a span needs at least one sentence and one word")

    def hash_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each span and the indices of spans that duplicate an earlier one in the same text."""
        _, words, word_offsets = _split_sentences(text)
        starts, ends = self._spans(word_offsets)
        hashes = hash_values(
            " ".join(words[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        order = np.argsort(hashes, kind="stable").astype(np.int32)
        return hashes.view(np.int64), order[1:][np.diff(hashes[order]) == 0]

    def cut_spans(
        self, text: str, span_indices: list[int]
    ) -> tuple[str, int, list[tuple[int, int]]]:
        """Remove the given spans and return (remaining text, whole sentences removed, character ranges removed)."""
        boundaries, words, word_offsets = _split_sentences(text)
        starts, ends = (bounds[span_indices] for bounds in self._spans(word_offsets))
        sent_starts, sent_ends = _snap_to_sentence_boundaries(
            word_offsets, starts, ends
        )
        runs = merge_ranges(
            sent_starts[sent_starts < sent_ends],
            sent_ends[sent_starts < sent_ends],
            len(boundaries) - 1,
        )
        word_ranges, char_ranges = word_offsets[runs], np.array(boundaries)[runs]
        is_missed = word_ranges[:, 0].searchsorted(ends) == word_ranges[
            :, 1
        ].searchsorted(starts, "right")
        if is_missed.any():
            word_ranges = merge_ranges(
                *np.hstack((word_ranges.T, (starts[is_missed], ends[is_missed]))),
                len(words),
            )
            char_offsets = [
                word.start()
                for bounds in zip(boundaries, boundaries[1:])
                for word in _WORD.finditer(text, *bounds)
            ]
            char_ranges = np.array([*char_offsets, len(text)])[word_ranges]
        sent_starts, sent_ends = _snap_to_sentence_boundaries(
            word_offsets, *word_ranges.T
        )
        removed = [
            _preserve_line_break(text, start, end)
            for start, end in char_ranges.tolist()
        ]
        retained = zip(
            [0, *(end for _, end in removed)],
            [*(start for start, _ in removed), len(text)],
        )
        return (
            "".join(text[start:end] for start, end in retained),
            int(np.maximum(sent_ends - sent_starts, 0).sum()),
            removed,
        )

    def _spans(self, word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive end word index, given the word offset of each sentence boundary."""
        word_counts = np.diff(word_offsets)
        total_words = word_offsets[-1]
        lengths_with_context = np.maximum(
            (word_counts + self.passage_words + 1) // 2, word_counts
        )
        span_lengths = np.where(
            word_counts < self.enough_words, lengths_with_context, word_counts
        )
        forward_ends = word_offsets[:-1] + span_lengths
        backward_starts = word_offsets[1:] - span_lengths

        forward_runs = self._shortest_runs(word_counts)
        backward_runs = len(word_counts) - self._shortest_runs(word_counts[::-1])[::-1]
        sent_starts, ends = np.concatenate((forward_runs, backward_runs), axis=1)
        runs = word_offsets[np.stack((sent_starts, ends))]
        # A run does not need its own hash if the spans of its first and last sentences lie within it and cover it.
        suffix_starts, prefix_ends = _snap_to_sentence_boundaries(
            word_offsets, backward_starts[ends - 1], forward_ends[sent_starts]
        )
        is_redundant = (
            (forward_ends[sent_starts] <= runs[1])
            & (backward_starts[ends - 1] >= runs[0])
            & (suffix_starts <= prefix_ends)
        )

        # Passages that do not cross a second sentence boundary, and so may not contain a whole sentence in every text.
        second_boundary = np.repeat(
            np.append(word_offsets[1:], total_words)[1:], word_counts
        )
        passage_starts = np.flatnonzero(
            np.arange(total_words) + self.passage_words <= second_boundary
        )

        context_spans = (word_offsets[:-1], forward_ends), (
            backward_starts,
            word_offsets[1:],
        )
        starts, ends = np.hstack(
            (
                runs[:, ~is_redundant],
                *context_spans,
                (passage_starts, passage_starts + self.passage_words),
            )
        )
        return np.divmod(
            sorted_distinct(
                (starts * (total_words + 1) + ends)[
                    (starts >= 0) & (ends <= total_words)
                ]
            ),
            total_words + 1,
        )

    def _shortest_runs(self, word_counts: np.ndarray) -> np.ndarray:
        word_offsets = np.concatenate(([0], np.cumsum(word_counts)))
        starts = np.arange(len(word_counts))
        min_words_ends = word_offsets.searchsorted(word_offsets[:-1] + self.min_words)
        enough_words_ends = word_offsets.searchsorted(
            word_offsets[:-1] + self.enough_words
        )
        ends = np.minimum(
            np.maximum(starts + self.sentences, min_words_ends), enough_words_ends
        )
        return np.stack((starts, ends))[:, ends <= len(word_counts)]


def remove_repeated_spans(
    docs: DataFrame, method: SentenceSpanConfig = SentenceSpanConfig()
) -> DataFrame:
    """Remove spans, as defined by ``method``, that also occur under a lower ``doc_id`` or earlier in the same text.

    Replaces ``text`` and adds ``n_removed_sentences`` and ``removed_spans`` (half-open character ranges in the
    original text). Spans are compared by 64-bit hash, and there is no limit on text length.

    Null and empty texts are unchanged. Null ids sort last. Rows that share an id, such as duplicate rows, are not
    deduplicated against each other. Other columns pass through unless an output column has the same name. Empty input
    produces empty output.
    """

    def hash_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [method.hash_spans(text.as_py() or "") for text in texts], _SPANS_TYPE
        )

    def cut_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(texts, repeats.to_pylist())
        return pa.array(
            [
                indices and method.cut_spans(text.as_py(), indices)
                for text, indices in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    rows = prefix_columns(docs, **document_key())
    text = make_valid_utf8("row:text")
    hashed = rows.select(
        *DOCUMENT_KEY,
        arrow_udf(hash_spans, from_arrow_type(_SPANS_TYPE))(text).alias("spans"),
    )
    hashed = materialize(hashed.select(*DOCUMENT_KEY, "spans.*"))

    annotated = join_documents(rows, _find_repeated_spans(hashed), hashed)
    affected_text = when(col("repeats").isNotNull(), text)
    return restore_columns(
        annotated.withColumn(
            "cut",
            arrow_udf(cut_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
                affected_text, "repeats"
            ),
        ),
        text=coalesce("cut.text", "row:text"),
        n_removed_sentences=coalesce("cut.n_removed_sentences", lit(0)),
        removed_spans=coalesce("cut.removed_spans", array()),
    )


def _find_repeated_spans(hashed: DataFrame) -> DataFrame:
    """Return the indices of duplicate spans (``repeats``) per affected document, excluding first occurrences."""
    spans = hashed.select(*DOCUMENT_KEY, posexplode("hashes").alias("number", "hash"))
    hash_stats = spans.groupBy("hash").agg(
        F.min("doc_rank").alias("first_rank"), count("*").alias("count")
    )
    duplicate_hashes = materialize(hash_stats.where(col("count") > 1))
    cross_doc_repeats = lookup_join_with_counts(
        spans, duplicate_hashes, "hash", counts=duplicate_hashes
    ).where(col("doc_rank") > col("first_rank"))
    repeats = cross_doc_repeats.select(*DOCUMENT_KEY, "number").union(
        hashed.select(*DOCUMENT_KEY, explode("repeated_within"))
    )
    return repeats.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("repeats"))


def _split_sentences(text: str) -> tuple[list[int], list[str], np.ndarray]:
    """Return the sentence boundaries as character offsets, the lowercased words, and each boundary's word offset."""
    boundaries = [len(text) - len(text.lstrip())]
    boundaries += [match.end() for match in _SENTENCE_END.finditer(text, boundaries[0])]
    if boundaries[-1] < len(text):
        boundaries.append(len(text))
    sentences = [
        text[start:end].lower().split()
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return (
        boundaries,
        list(chain.from_iterable(sentences)),
        np.cumsum([0, *map(len, sentences)]),
    )


def _snap_to_sentence_boundaries(
    word_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last sentence boundaries within each word range."""
    return (
        word_offsets.searchsorted(starts),
        word_offsets.searchsorted(ends, "right") - 1,
    )


def _preserve_line_break(text: str, start: int, end: int) -> tuple[int, int]:
    """Exclude the trailing newline from a range that starts mid-line, so removing it does not merge two lines."""
    joins_lines = start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n"
    return start, end - joins_lines
