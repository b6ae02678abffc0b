"""Exact and fuzzy line deduplication across a corpus.

Lines are matched by edit distance. An edit changes only the character n-grams that overlap it, so matching lines share
many n-grams and collide in MinHash LSH bands (Broder, 1997). The n-gram length, the number of bands and the prefilter
applied before the edit distance check are all derived from the similarity threshold.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scanledger.llm.arrays import hash_values, iter_slices, run_boundaries
from scanledger.llm.bands import (
    MAX_ITEM_SIZE,
    SIZE_TOLERANCE,
    pack_signatures,
    find_lsh_candidates,
    signature_schema,
)
from scanledger.llm.edits import pairs_within_edits, within_edits
from scanledger.llm.near_groups import LinkTest, NearDuplicateGrouper
from scanledger.llm.occurrences import (
    OCCURRENCE_SCHEMA,
    LINE_KEY,
    pack_occurrences,
    split_occurrences,
)
from scanledger.llm.packs import PACKED_WRITE_OPTIONS
from scanledger.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    prefix_columns,
    restore_columns,
)
from scanledger.operators.joins import prefilter_by_keys
from scanledger.settings import BROADCAST_BYTES
from scanledger.storage.workspace import (
    materialize,
    short_lived_shuffles,
    temporary_union,
)

__all__ = ["FuzzyLines", "normalise", "remove_duplicate_lines", "within_edits"]

# Normalisation maps digits to 0 and these characters to spaces.
_SEPARATORS = string.punctuation + "\t\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.digits + _SEPARATORS).encode(), b"0" * 10 + b" " * len(_SEPARATORS)
)
# N-grams are hashed with their line segment; otherwise long lines in the same language would all look similar.
_PARTS = 4
_MAX_NGRAM_LENGTH = 16
_HASHES_PER_BAND = 3
_SKETCH_BITS_PER_HASH = 3
# Enough text to hash lines of similar length in large batches.
_SLICE_BYTES = 1024**2
# Sized so that a batch's n-grams and hash draws fit in the CPU cache.
_DRAWS_PER_BATCH = 2**18
# The hash occupies the low bits of a 32-bit word; the high bits hold the line index or draw number.
_HASH_BITS = 24
_HASH_MASK = 2**_HASH_BITS - 1
_MAX_LINES_PER_BATCH = 2 ** (32 - _HASH_BITS)
_EMPTY_SLOT = 2**31
_MAX_DRAWS_PER_NGRAM = (_EMPTY_SLOT >> _HASH_BITS) - 1
# Comparing a line against this many blocks is cheaper than comparing it with its neighbours again in every band.
_WHOLE_BLOCKS = 8
# Per-document overhead in a broadcast hash table, excluding its line numbers.
_BROADCAST_ROW_BYTES = 96
# Upper bound on the combined size of a slice's working arrays.
_WORKING_BYTES = 16 * _SLICE_BYTES
_DOCUMENT_TYPE = "struct<doc_rank: bigint, text_hash: bigint>"


@dataclass(frozen=True)
class FuzzyLines:
    """Configuration for fuzzy line matching.

    Normalisation lowercases a line, replaces every digit with 0 and collapses ASCII punctuation and whitespace to
    single spaces. Two lines match if 1 - edit distance / max length is at least ``min_similarity``.

    The search is probabilistic. The false-negative rate is about ``miss_rate`` for pairs exactly at the threshold with
    randomly placed single-character edits, and higher if the edits are evenly spaced. It is far lower for pairs that
    are more similar or differ in whole words. ``block_rows`` only controls task size.
    """

    min_similarity: float = 0.9
    miss_rate: float = 0.01
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.miss_rate < 1 and 0 < self.min_similarity <= 1):
            raise ValueError(
                "miss_rate must lie between 0 and 1, and min_similarity above 0 and at most 1"
            )

    @property
    def gram(self) -> int:
        """The largest n-gram length for which the allowed edits always leave at least half the n-grams intact."""
        max_edit_rate = max(
            1 - Fraction(str(self.min_similarity)), Fraction(1, 2 * _MAX_NGRAM_LENGTH)
        )
        return max(1 // (2 * max_edit_rate), 1)

    @property
    def overlap(self) -> float:
        """The expected n-gram Jaccard similarity of two lines at the threshold, assuming randomly placed edits."""
        intact_fraction = self.min_similarity**self.gram
        return intact_fraction / (2 - intact_fraction)

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_rate``."""
        band_miss_prob = 1 - self.overlap**_HASHES_PER_BAND
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def radius(self) -> int:
        """The maximum sketch Hamming distance: four standard deviations above the mean for a pair at the threshold."""
        num_hashes = self.bands * _HASHES_PER_BAND
        bits = _SKETCH_BITS_PER_HASH
        mismatch_prob = 1 - self.overlap
        variance = num_hashes * mismatch_prob * (bits + self.overlap * bits**2) / 4
        return math.ceil(
            num_hashes * mismatch_prob * bits / 2 + 4 * math.sqrt(variance)
        )

    def signatures(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one 32-bit key per band and a sketch packed into 64-bit words for each normalised line."""
        lengths = np.fromiter(map(len, lines), np.int64)
        minhashes = np.empty((len(lines), self.bands * _HASHES_PER_BAND), np.uint32)
        for rows in _batch_by_length(lengths, minhashes.shape[1]):
            ngram_counts = lengths[rows] + self.gram - 1
            ngrams = _hash_ngrams(
                [lines[row] for row in rows.tolist()], ngram_counts, self.gram
            )
            minhashes[rows] = _compute_minhashes(
                ngrams, ngram_counts, minhashes.shape[1]
            )

        # Bucket by length, since lines of very different lengths cannot match. Boundaries are staggered across bands.
        bucket_width = max(-7 * math.log(self.min_similarity), 0.1)
        keys = (
            np.log(lengths)[:, None] / bucket_width + np.arange(self.bands) / self.bands
        ).astype(np.uint32)
        for hashes in np.hsplit(minhashes, _HASHES_PER_BAND):
            keys = _mix32(_mix32(keys) + hashes)
        low_bytes = _mix32(minhashes).astype(np.uint8)
        bits = np.hstack([low_bytes & 1 << bit for bit in range(_SKETCH_BITS_PER_HASH)])
        sketches = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
        return keys.view(np.int32), sketches.view(np.int64)

    def sizes(self, lines: list[str]) -> np.ndarray:
        """Return log-scaled lengths of normalised lines. Matching lines differ by at most ``SIZE_TOLERANCE``."""
        # The epsilon prevents rounding from separating two lengths exactly at the threshold.
        step = (1e-6 - math.log(self.min_similarity)) / SIZE_TOLERANCE
        return np.minimum(
            np.log(np.fromiter(map(len, lines), np.int64)) / step, MAX_ITEM_SIZE
        ).astype(np.uint8)

    def exact_test(self, lines: list[str]) -> LinkTest:
        """Build an edit similarity predicate over the normalised lines. The left index may be a scalar or an array."""
        normalized = [normalise(line) for line in lines]
        numerator, denominator = (
            1 - Fraction(str(self.min_similarity))
        ).as_integer_ratio()
        max_edits = np.array(
            [len(line) * numerator // denominator for line in normalized]
        )

        def are_similar(left: int | np.ndarray, right: np.ndarray) -> list[bool]:
            pairs = np.column_stack(np.broadcast_arrays(left, right))
            return pairs_within_edits(
                normalized, pairs, np.maximum(max_edits[left], max_edits[right])
            ).tolist()

        return are_similar


def remove_duplicate_lines(
    docs: DataFrame, method: FuzzyLines = FuzzyLines()
) -> DataFrame:
    """Deduplicate lines, keeping the first by ``doc_id`` and line number in each connected component of matches.

    Replaces ``text`` and adds ``n_lines`` (the original count) and ``removed_lines`` (zero-based line numbers). Lines
    are split on line feeds and may be any length. Identical normalised lines are deduplicated by 64-bit hash first.

    Lines without words are always kept. Null text stays null and has no lines. Null ids sort last, and ties on id are
    broken by text hash. Rows with the same id and text are treated as one document and get the same result. Other
    columns pass through unless their names collide with an output column. Empty input produces empty output.
    """
    texts = prefix_columns(docs, **document_key(), text=make_valid_utf8("text"))
    grouper = NearDuplicateGrouper(
        method.radius,
        method.exact_test,
        method.block_rows,
        in_bulk=True,
        whole_blocks=_WHOLE_BLOCKS,
    )
    schema = f"documents array<{_DOCUMENT_TYPE}>, {OCCURRENCE_SCHEMA}, {signature_schema(method.bands)}"
    slices = texts.select(*DOCUMENT_KEY, "text").mapInArrow(
        partial(_compute_line_signatures, method=method), schema
    )
    with short_lived_shuffles(docs.sparkSession), ExitStack() as stack:
        signatures = stack.enter_context(
            temporary_union(docs.sparkSession, [slices], PACKED_WRITE_OPTIONS)
        )
        metadata = materialize(signatures.select("documents", "firsts", "repeats"))
        candidates = find_lsh_candidates(
            signatures, method.bands, method.radius, method.block_rows, stack.close
        )
        first_occurrences, exact_duplicates = split_occurrences(metadata, candidates)
        components = materialize(
            grouper.settle(
                candidates, lambda _: _fetch_line_contents(first_occurrences, texts)
            )
        )

    matched = first_occurrences.join(components, "id")
    canonical_ids = matched.groupBy("component").agg(
        min_by("id", struct(*LINE_KEY)).alias("id")
    )
    removals = exact_duplicates.unionByName(
        matched.join(canonical_ids, "id", "left_anti").drop("component")
    )
    return _remove_marked_lines(
        _join_removals(
            texts.drop("text"), removals, metadata.select(inline("documents"))
        )
    )


def normalise(line: str) -> str:
    """Normalise a line for comparison."""
    return b" ".join(_normalize_text(line).split()).decode()


def _normalize_text(text: str) -> bytes:
    return text.lower().encode().translate(_NORMALIZATION_TABLE)


def _mix32(words: np.ndarray) -> np.ndarray:
    """Mix 32-bit words in place using the MurmurHash3 finaliser."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        words ^= words >> shift
        words *= factor
    words ^= words >> 16
    return words


def _batch_by_length(lengths: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Yield batches of line indices, with line lengths in each batch differing by at most a factor of two."""
    order = np.argsort(lengths)
    sorted_lengths, start = lengths[order], 0
    while start < len(order):
        batch_size = math.ceil(
            _DRAWS_PER_BATCH
            / max(sorted_lengths[start], num_slots * math.log(num_slots))
        )
        end = min(
            start + min(batch_size, _MAX_LINES_PER_BATCH),
            sorted_lengths.searchsorted(2 * sorted_lengths[start], side="right"),
        )
        yield order[start:end]
        start = end


def _hash_ngrams(
    lines: list[str], ngram_counts: np.ndarray, ngram_length: int
) -> np.ndarray:
    """Return odd 32-bit n-gram hashes of the padded, normalised lines. ``ngram_counts`` gives the number per line.

    Each repeat of an n-gram gets a distinct hash, so edits are not overweighted in repetitive lines.
    """
    code_points = np.frombuffer(
        ("\n" * (ngram_length - 1)).join(["", *lines, ""]).encode("utf-32-le"),
        np.uint32,
    )
    segment_sizes = np.diff(
        ngram_counts[:, None] * np.arange(_PARTS + 1) // _PARTS
    ).ravel()
    hashes = np.repeat(
        _mix32(np.arange(len(segment_sizes), dtype=np.uint32) % _PARTS), segment_sizes
    )
    for offset in range(ngram_length):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= 0x9E3779B1
    hashes >>= 32 - _HASH_BITS
    hashes |= np.repeat(
        np.arange(len(lines), dtype=np.uint32) << _HASH_BITS, ngram_counts
    )
    hashes.sort()
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    boundaries = run_boundaries(hashes[duplicates])
    repeat_ranks = (
        np.arange(len(duplicates)) + 1 - np.repeat(boundaries[:-1], np.diff(boundaries))
    ).astype(np.uint32)
    hashes &= _HASH_MASK
    hashes[duplicates] += _mix32(repeat_ranks)
    return _mix32(hashes) | 1


def _compute_minhashes(
    ngrams: np.ndarray, ngram_counts: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return ``num_slots`` MinHash values per line. The collision probability per slot is the Jaccard similarity.

    Each n-gram draws one slot per round, and a slot keeps the smallest hash from its earliest round. A line is done
    once all its slots are filled, so it costs its n-gram count plus about ``num_slots * log(num_slots)`` draws instead
    of n-grams times slots (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    """
    minhashes = np.full((len(ngram_counts), num_slots), _EMPTY_SLOT, np.uint32)
    active_lines = np.arange(len(ngram_counts))
    completed_rounds = 0
    target_draws = num_slots * max(math.log(num_slots) - 0.5, 1)
    while len(active_lines):
        rounds = np.arange(
            1,
            min(math.ceil(target_draws / ngram_counts.mean()), _MAX_DRAWS_PER_NGRAM)
            + 1,
            dtype=np.uint32,
        )[:, None]
        draws = ngrams * (_mix32(rounds + completed_rounds) | 1)
        slot_indices = draws // (2**32 // num_slots + 1)
        slot_indices += np.repeat(
            (active_lines * num_slots).astype(np.uint32), ngram_counts
        )
        draws &= _HASH_MASK
        draws |= rounds << _HASH_BITS
        np.minimum.at(
            minhashes.ravel(), slot_indices.ravel().astype(np.intp), draws.ravel()
        )
        # Clear the round number so that stored hashes compare lower than all later draws.
        minhashes &= _EMPTY_SLOT | _HASH_MASK
        incomplete = minhashes.take(active_lines, axis=0).max(axis=1) == _EMPTY_SLOT
        ngrams = ngrams[np.repeat(incomplete, ngram_counts)]
        active_lines = active_lines[incomplete]
        ngram_counts = ngram_counts[incomplete]
        completed_rounds = completed_rounds + len(rounds)
        target_draws = 2 * num_slots
    return minhashes


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], method: FuzzyLines
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text slice with its ``documents``, line occurrences and signatures (deduplicated per batch)."""
    # After freeing a block this large, glibc reuses memory for smaller arrays instead of mapping new pages.
    np.empty(_WORKING_BYTES, np.uint8)
    for batch in batches:
        seen_ids, offset = set(), 0
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            doc_indices, line_numbers, lines = _extract_normalized_lines(chunk)
            ids, documents = hash_values(lines).view(np.int64), batch.select(
                DOCUMENT_KEY
            ).slice(offset, len(chunk))
            occurrences = np.column_stack(
                [
                    ids,
                    *(key.to_numpy()[doc_indices] for key in documents.columns),
                    line_numbers,
                ]
            )
            new_lines = {
                line_id: line.decode()
                for line_id, line in zip(ids.tolist(), lines)
                if line_id not in seen_ids
            }
            lines = list(new_lines.values())
            signatures = pack_signatures(
                np.fromiter(new_lines, np.int64),
                *method.signatures(lines),
                method.sizes(lines),
            )
            packed_documents = pa.ListArray.from_arrays(
                [0, len(chunk)], documents.to_struct_array()
            )
            yield pa.record_batch(
                {"documents": packed_documents}
                | pack_occurrences(occurrences)
                | signatures
            )
            seen_ids.update(new_lines)
            offset += len(chunk)


def _extract_normalized_lines(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the document index, line number and normalised content of every line that contains words."""
    normalized = [_normalize_text(text) for text in texts.fill_null("").to_pylist()]
    characters = np.frombuffer(b"\n".join([b"", *normalized]), np.uint8)
    is_space = characters == ord(" ")
    is_newline = characters == ord("\n")
    single_spaced = characters[1:][
        ~(is_space[1:] & (is_space | is_newline)[:-1])
    ].tobytes()
    lines = [line.rstrip() for line in single_spaced.split(b"\n")]
    nonempty_indices = np.flatnonzero(np.fromiter(map(len, lines), np.int64))
    lines = list(filter(None, lines))

    doc_offsets = np.cumsum([0, *(text.count(b"\n") + 1 for text in normalized)])
    doc_indices = doc_offsets.searchsorted(nonempty_indices, side="right") - 1
    return doc_indices, nonempty_indices - doc_offsets[doc_indices], lines


def _fetch_line_contents(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``id`` and ``content`` of stored ``occurrences``. Small lookups are prefiltered before any shuffle."""
    join_key = xxhash64("text_hash", col("line").cast("int")).alias("place")
    lookup_keys = occurrences.select("id", "text_hash", join_key)
    source_docs = prefilter_by_keys(
        texts.select("text_hash", "text"), lookup_keys, "text_hash"
    )
    source_lines = source_docs.select(
        "text_hash", posexplode(split("text", "\n")).alias("line", "content")
    )
    contents = prefilter_by_keys(
        source_lines.select(join_key, "content"), lookup_keys, "place"
    ).dropDuplicates(["place"])
    return contents.join(lookup_keys, "place").select("id", "content")


def _join_removals(
    texts: DataFrame, removals: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Join the ``removed`` line numbers, broadcasting them when small enough to avoid shuffling the texts."""
    removed = collect_set(col("line").cast("int")).alias("removed")
    removals_by_doc = materialize(
        removals.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(removed)
    )
    size_bytes = (
        removals_by_doc.agg(
            F.sum(_BROADCAST_ROW_BYTES + 4 * array_size("removed").cast("bigint"))
        ).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES.of(texts.sparkSession):
        return texts.join(broadcast(removals_by_doc), list(DOCUMENT_KEY), "left")
    return join_documents(texts, removals_by_doc, stored_keys)


def _remove_marked_lines(marked: DataFrame) -> DataFrame:
    with_lines = marked.withColumn("lines", split(make_valid_utf8("row:text"), "\n"))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return restore_columns(
        with_lines,
        text=when(col("removed").isNull(), col("row:text")).otherwise(
            deduplicated_text
        ),
        n_lines=coalesce(array_size("lines"), lit(0)),
        removed_lines=coalesce(sort_array("removed"), array()),
    )
