"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Benchmark items and
documents are both normalized to words surrounded by single spaces, so matches always fall on word boundaries.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from scanledger.llm.arrays import merge_ranges
from scanledger.llm.rows import prefix_columns, restore_columns
from scanledger.storage.workspace import materialize

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Flag the words in each document's ``text`` that are covered by an n-gram from ``benchmark``.

    An n-gram is ``window_words`` consecutive words from one of an item's ``fields``, such as its question or answer,
    or the whole field if it is shorter. Adds ``n_words``, ``n_hit``, ``contaminated``, the matching ``item_ids``
    (sorted as strings), and ``spans``: half-open matched ranges, as word and character offsets into the original text.

    The documents are scanned once and never shuffled. The benchmark's size is computed first: ``automaton_bytes``
    limits the total pattern size of the broadcast automaton, which uses about 40 times that much memory. A larger
    benchmark is split into partitions that each need one scan, with the same result.

    Texts may be of any length. A null text or field has no words. An item with a null ID still matches but is left out
    of ``item_ids``, and duplicate items are listed once. Each row of ``docs`` is evaluated independently. Other columns
    pass through unless their name collides with an output column. Empty ``docs`` produce no rows, and an empty
    benchmark produces no matches.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("field")
    )
    items = items.where(col("field").isNotNull()).withColumn(
        "field", make_valid_utf8("field")
    )
    pattern_bytes = window_words * (
        items.agg(F.sum(octet_length("field"))).first()[0] or 0
    )
    num_partitions = max(1, math.ceil(pattern_bytes / automaton_bytes))

    scanned = prefix_columns(
        docs, found=lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    )
    for partition_id in range(num_partitions):
        partition_items = items.where(
            pmod(xxhash64(*items.columns), lit(num_partitions)) == partition_id
        ).distinct()
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(partition_items.collect(), window_words)
        )
        scanned = (materialize(scanned) if partition_id else scanned).withColumn(
            "found", _scan_for_contamination(automaton)
        )

    n_hit = aggregate(
        "found.spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return restore_columns(
        scanned,
        n_words="found.n_words",
        n_hit=n_hit,
        contaminated=array_size("found.spans") > 0,
        item_ids="found.item_ids",
        spans="found.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, fields: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, with their original columns."""
    return restore_columns(
        find_contamination(prefix_columns(docs, text="text"), benchmark, fields).where(
            ~col("contaminated")
        )
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_tokens(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window_words: int
) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each n-gram to its word count and item IDs. Return ``None`` if there are no n-grams."""
    ngrams: dict[str, tuple[int, set[str]]] = {}
    for item_id, field in items:
        words = _tokenize(field)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            _, item_ids = ngrams.setdefault(
                _join_tokens(words[start : start + length]), (length, set())
            )
            item_ids.update({item_id} - {None})
    automaton = ahocorasick.Automaton()
    for pattern, (length, item_ids) in ngrams.items():
        automaton.add_word(pattern, (length, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton if ngrams else None


def _scan_for_contamination(automaton: Broadcast) -> Column:
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        rows = zip(texts, previous_results.to_pylist())
        return pa.array(
            [
                _scan(text.as_py() or "", automaton.value, previous)
                for text, previous in rows
            ],
            _SCAN_RESULT_TYPE,
        )

    # Declared nondeterministic only so that the optimizer does not repeat the scan inside a later filter.
    return arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE)).asNondeterministic()(
        make_valid_utf8("row:text"), "found"
    )


def _scan(
    text: str, automaton: ahocorasick.Automaton | None, previous: dict | None
) -> tuple[int, list, list[str]]:
    """Scan one text and return a ``_SCAN_RESULT_TYPE`` row, merged with the ``previous`` result."""
    words = _tokenize(text)
    normalized = _join_tokens(words)
    matches = list(automaton.iter(normalized)) if automaton else []
    word_ranges = (
        [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )
    if not matches and not word_ranges:
        return len(words), [], []

    # A match ends on the space after its last word, so the number of earlier spaces is its exclusive end word index.
    space_offsets = np.cumsum([0, *(len(word) + 1 for word in words)])
    end_words = space_offsets.searchsorted(
        [position for position, _ in matches]
    ).tolist()
    word_ranges += [
        (end - length, end) for end, (_, (length, _)) in zip(end_words, matches)
    ]
    char_offsets = [word.span() for word in _WORD.finditer(text)]
    merged_ranges = merge_ranges(*np.array(word_ranges).T, len(words)).tolist()
    item_ids = chain(
        previous["item_ids"] if previous else [],
        *{item_ids for _, (_, item_ids) in matches},
    )
    spans = [
        (first, end, char_offsets[first][0], char_offsets[end - 1][1])
        for first, end in merged_ranges
    ]
    return len(words), spans, sorted(set(item_ids))
