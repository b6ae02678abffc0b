"""Synthetic text and small DataFrames for the corpus operator tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import find_connected_components

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "th ing er ou an wh ly".split(),
    "bb": "sch ung ei kü tz ver".split(),
    "cc": "eau é oi que ç ment".split(),
    "dd": "ка ро ни щ ть ло".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row:text id hash bucket tile item draw found mixture cut lines repeats removed doc_rank text_hash weight blocks "
    "offset component content vector copies _copies _lane with.dot"
).split()


def generate_words(num_words, seed, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, lang="aa"):
    return " ".join(generate_words(num_words, seed, lang))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), num_edits),
        generate_words(num_edits, f"edit {seed}"),
    ):
        words[position] = word
    return " ".join(words)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_clashing_columns(df, *output_cols):
    return df.withColumns(
        {name: lit("untouched") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_columns_preserved(rows):
    assert rows and all(
        row[name] == "untouched" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    assert len(set(rows[0].__fields__)) == len(rows[0].__fields__)


def brute_force_components(items, are_linked):
    """Compare all pairs of ``items`` and return the smallest index in each item's connected component."""
    edges = [
        (a, b)
        for a, b in combinations(range(len(items)), 2)
        if are_linked(items[a], items[b])
    ]
    component_ids = find_connected_components(edges)
    return [component_ids.get(index, index) for index in range(len(items))]
