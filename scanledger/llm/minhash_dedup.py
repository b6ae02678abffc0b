"""Near-duplicate document detection with MinHash LSH, using odd sketches to filter candidate pairs.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Samples shared by
two documents cancel out in the XOR of their bitmaps, so the Hamming distance measures only their differences. This
makes a 64-byte sketch accurate at high similarity, and only texts that pass the sketch filter are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    xxhash64,
)

from scanledger.functions.columns import is_true
from scanledger.llm.arrays import (
    matrix_to_lists,
    hash_values,
    iter_slices,
    mix64,
    sorted_distinct,
)
from scanledger.llm.near_groups import LinkTest, NearDuplicateGrouper
from scanledger.llm.rows import prefix_columns, restore_columns, with_group_minimum
from scanledger.operators.joins import lookup_join_with_counts, prefilter_by_keys
from scanledger.storage.workspace import materialize

# A pair at the threshold passes the sketch filter unless its distance is this many standard deviations above the mean.
_SCREEN_DEVIATIONS = 4.5
# An odd 64-bit multiplier that combines the hashes of consecutive words.
_WORD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's shingle set holds its distinct n-grams of
    ``shingle_words`` words, or its whole word sequence if that is shorter. Documents with a Jaccard similarity of at
    least ``threshold`` are linked. The default band and sketch settings miss one in 10,000 pairs at exactly 0.8.
    ``block_rows`` only controls the amount of work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_samples: int = 6
    sketch_bits: int = 512
    seed: int = 0
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if (
            min(self.shingle_words, self.bands, self.band_samples, self.sketch_bits) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError("sizes must be positive, and sketch_bits a multiple of 64")

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.band_samples

    def estimated_similarity(self, hamming_distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = 1 - 2 * hamming_distance / self.sketch_bits
        return (
            max(0.0, 1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias))
            if parity_bias > 0
            else 0.0
        )

    @property
    def sketch_radius(self) -> int:
        """The maximum Hamming distance at which a pair may still meet the similarity threshold."""
        flips = 2 * self.samples * (1 - self.threshold)
        bits = self.sketch_bits
        decay = math.exp(-2 * flips / bits)
        sampling_var = 2 * flips * self.threshold * decay**2
        collision_var = bits / 4 * (1 - decay**2) - flips * decay**2
        return math.ceil(
            bits / 2 * (1 - decay)
            + _SCREEN_DEVIATIONS * math.sqrt(sampling_var + collision_var)
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute ``n_shingles``, the LSH ``buckets`` (one per band) and the odd ``sketch`` for each binary text."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        shingle_counts = np.zeros(len(texts), np.int64)
        min_hashes = np.full((len(texts), self.samples), 2**32 - 1, np.uint32)
        for row, text in enumerate(texts.fill_null(b"").to_pylist()):
            shingles = self._shingle_hashes(text)
            shingle_counts[row], keys = (
                len(shingles),
                (shingles >> 32).astype(np.uint32) | 1,
            )
            for start in range(0, len(keys), 1024):
                permuted = keys[start : start + 1024, None] * multipliers
                np.minimum(min_hashes[row], permuted.min(axis=0), out=min_hashes[row])

        samples = mix64(min_hashes + (np.arange(self.samples, dtype=np.uint64) << 32))
        buckets = samples.reshape(len(texts), self.bands, self.band_samples).sum(axis=2)
        bit_indices = (samples % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(texts))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * self.sketch_bits)
            & 1
        )
        sketches = (
            np.packbits(parities)
            .view(np.uint64)
            .reshape(len(texts), self.sketch_bits // 64)
        )
        columns = [
            pa.array(shingle_counts),
            matrix_to_lists(buckets),
            matrix_to_lists(sketches),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "buckets", "sketch"])

    def exact_test(self, texts: list[bytes]) -> LinkTest:
        """Build an exact Jaccard threshold test over the full shingle sets, using integer arithmetic and no hashing."""
        sets = self._shingle_numbers(texts)
        in_query = np.zeros(max(shingles[-1] for shingles in sets) + 1, bool)
        numer, denom = Fraction(str(self.threshold)).as_integer_ratio()

        def meets_threshold(query: int, candidates: np.ndarray) -> list[bool]:
            in_query[sets[query]] = True
            overlaps = [
                (np.count_nonzero(in_query[sets[index]]), len(sets[index]))
                for index in candidates
            ]
            in_query[sets[query]] = False
            return [
                denom * int(shared) >= numer * int(len(sets[query]) + size - shared)
                for shared, size in overlaps
            ]

        return meets_threshold

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = shingle_hashes = hash_values(text.lower().split())
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingle_hashes = (
                shingle_hashes[:-1] * _WORD_HASH_MULTIPLIER + word_hashes[offset:]
            )
        return sorted_distinct(shingle_hashes)

    def _shingle_numbers(self, texts: list[bytes]) -> list[np.ndarray]:
        """Dictionary-encode each text's shingle set as sorted, collision-free integer ids."""
        tokenized = [text.lower().split() for text in texts]
        padded = [
            words + [b""] * (self.shingle_words - len(words)) for words in tokenized
        ]
        word_ids = (
            pa.array(chain.from_iterable(padded), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        shingle_ids = word_ids
        for offset in range(1, self.shingle_words):
            ngram_keys = (
                shingle_ids[:-1].astype(np.int64) * len(word_ids) + word_ids[offset:]
            )
            shingle_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        bounds = pairwise(np.cumsum([0, *map(len, padded)]))
        return [
            sorted_distinct(shingle_ids[start : end - self.shingle_words + 1])
            for start, end in bounds
        ]


def find_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` (true for that document).

    Exact duplicates are first deduplicated by a 64-bit hash of the text. Every link between distinct texts is
    verified on their full shingle sets, regardless of length.

    A null, empty or blank text has no shingles and is never linked. A row with a null id can be linked, but is kept
    only if all ids in its component are null. Duplicate rows get the same result. Other columns pass through unless
    their names collide with an output column. Empty input returns an empty DataFrame.
    """
    distinct_texts, components = _find_text_components(docs, method)
    keyed_docs = prefix_columns(docs, id=xxhash64("text"), doc_id="doc_id")
    joined = lookup_join_with_counts(
        keyed_docs, components, "id", counts=distinct_texts, how="left"
    )
    component_id = coalesce("component_id", "doc_id")
    kept = component_id.eqNullSafe(col("doc_id"))
    return restore_columns(
        joined,
        n_shingles=coalesce("n_shingles", lit(0)),
        component_id=component_id,
        kept=kept,
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, with their original columns, deduplicated by id and text."""
    _, components = _find_text_components(docs, method)
    # Keying on both text and id avoids skew from copies of one text. Hashing the id makes the join null-safe.
    join_keys = ["id", "doc_hash"]
    canonical = components.select(
        "id", xxhash64("component_id").alias("doc_hash"), "n_shingles"
    )
    rows = prefix_columns(
        docs, id=xxhash64("text"), doc_hash=xxhash64("doc_id")
    ).dropDuplicates(join_keys)
    has_words = is_true(col("row:text").rlike(r"\S"))
    return restore_columns(
        rows.join(canonical, join_keys, "left").filter(
            col("n_shingles").isNotNull() | ~has_words
        )
    )


def _find_text_components(
    docs: DataFrame, method: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``count`` per text hash (``id``), and ``n_shingles`` and ``component_id`` for the non-blank texts."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [method.signatures(chunk) for chunk in iter_slices(texts)]
        )

    signature_udf = arrow_udf(
        compute_signatures,
        "n_shingles bigint, buckets array<bigint>, sketch array<bigint>",
    )
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("id"),
        col("text").cast("binary").alias("content"),
    )
    signatures = texts.select(
        "doc_id", "id", signature_udf("content").alias("signature")
    )
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        count("*").alias("count"),
        any_value("signature").alias("signed"),
    )
    distinct_texts = materialize(
        signatures.groupBy("id")
        .agg(*agg_exprs)
        .select("id", "doc_id", "count", "signed.*")
    )
    non_blank = distinct_texts.filter(col("n_shingles") > 0)

    def fetch_contents(ids: DataFrame) -> DataFrame:
        return prefilter_by_keys(texts.drop("doc_id"), ids, "id").dropDuplicates(["id"])

    grouper = NearDuplicateGrouper(
        method.sketch_radius, method.exact_test, method.block_rows, sparse=True
    )
    components = with_group_minimum(
        non_blank, grouper.find(non_blank, fetch_contents), "doc_id", "component_id"
    )
    return distinct_texts, components.select("id", "n_shingles", "component_id")
