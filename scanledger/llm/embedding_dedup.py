"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with cosine similarity ``c`` are ``sqrt(2 - 2c)`` apart. Each hash table projects them onto several
Gaussian directions and quantises the results, so nearby vectors tend to share a bucket.

There are dozens of tables, so only a 16-byte sketch of each vector is shuffled to its buckets: the signs of additional
random projections (Charikar, 2002). Full vectors are joined in only for candidates with similar sketches, which are
then verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scanledger.llm.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    mix64,
    label_components,
)
from scanledger.llm.rows import prefix_columns, restore_columns, with_group_minimum
from scanledger.llm.tiles import (
    block_index,
    replicate_to_tiles,
    map_tiles,
    iter_multi_member_tiles,
    with_block_count,
)
from scanledger.operators.joins import lookup_join_with_counts
from scanledger.operators.linking import connected_components
from scanledger.storage.workspace import materialize

# Quantisation step width, as a multiple of the distance at the similarity threshold.
_STEP_WIDTH = 5
# Target number of unrelated vectors per bucket. Comparing them is far cheaper than shuffling more tables.
_VECTORS_PER_BUCKET = 128
_HASH_BATCH_SIZE = 1024
_SKETCH_BITS = 128
# Fraction of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.1


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each keyed by ``projections`` projections quantised in steps of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> PStableLSH:
        """Size the keys for ``num_vectors``, with enough tables to meet ``miss_rate`` at the similarity threshold."""
        width = _STEP_WIDTH * max(math.sqrt(2 - 2 * min_cosine), 0.01)
        target_buckets = max(num_vectors / _VECTORS_PER_BUCKET, 2)
        projections = math.ceil(
            -math.log(target_buckets, _collision_probability(width / math.sqrt(2)))
        )
        tables = math.ceil(
            math.log(miss_rate, 1 - _collision_probability(_STEP_WIDTH) ** projections)
        )
        return cls(tables, projections, width, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return one bucket key per table for each row. Vectors of different dimensions get different buckets."""
        directions, offsets, weights = self._draw(vectors.shape[1])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bins = np.floor(
            _quantize(unit_vectors) @ directions / self.width + offsets
        ).astype(np.int64)
        keys = (
            ((2 * bins + 1) * weights)
            .reshape(len(vectors), self.tables, self.projections)
            .sum(axis=2)
        )
        return mix64(keys).view(np.int64)

    def _draw(self, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if components not in self._drawn:
            rng = np.random.default_rng([self.seed, components])
            count = self.tables * self.projections
            directions = _quantize(rng.standard_normal((components, count)))
            self._drawn[components] = (
                directions,
                rng.random(count),
                rng.integers(2**63, size=count),
            )
        return self._drawn[components]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Link rows whose ``embedding`` values have cosine similarity of at least ``min_cosine``, in double precision.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest ``vec_id`` in the
    connected component) and ``kept`` (whether the row has that id). Regardless of input size, a pair exactly at the
    threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often. Identical vectors
    are counted and deduplicated by 64-bit hash. Links are counted within tasks and never materialised as rows.
    ``block_rows`` only controls task size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other and get the same result. A row with a null id can be linked
    but is kept only if every id in its component is null. Other columns pass through unless their names collide with
    an output column. Empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and miss_rate between 0 and 1"
        )
    vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    rows = prefix_columns(vectors, vec_id="vec_id", vector=vector).withColumn(
        "id", xxhash64("vector")
    )
    distinct = rows.groupBy("id").agg(
        F.min("vec_id"), F.count("*"), any_value("vector")
    )
    distinct = materialize(distinct.toDF("id", "vec_id", "count", "vector"))
    valid = distinct.filter(col("vector").isNotNull())
    lsh = PStableLSH.tuned(
        valid.count(), min_cosine, (1 - _SKETCH_MISS_FRACTION) * miss_rate, seed
    )
    clusters = _find_clusters(
        valid,
        lsh,
        sketch_radius(min_cosine, _SKETCH_MISS_FRACTION * miss_rate),
        block_rows,
    )
    links = materialize(_find_links(valid.drop("vec_id"), clusters, lsh, min_cosine))

    components = connected_components(links.select("id", "root"))
    link_counts = links.groupBy("id").agg(F.sum("partners").alias("partners"))
    linked = with_group_minimum(valid, components, "vec_id", "component_id").join(
        link_counts, "id", "left"
    )
    n_links = (col("count") - 1 + coalesce("partners", lit(0))).alias("n_links")
    joined = lookup_join_with_counts(
        rows,
        linked.select("id", n_links, "component_id"),
        "id",
        counts=distinct,
        how="left",
    )
    component_id = coalesce("component_id", "vec_id")
    is_canonical = component_id.eqNullSafe(col("vec_id"))
    return restore_columns(
        joined,
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=is_canonical,
    )


def sign_sketches(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return each row's SimHash sketch: the signs of its random projections, packed into 64-bit words."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.packbits(
        _quantize(unit_vectors) @ _sign_projection_matrix(seed, vectors.shape[1]) > 0,
        axis=1,
    ).view(np.uint64)


def sketch_radius(min_cosine: float, miss_rate: float) -> int:
    """Return the sketch Hamming radius that a pair at ``min_cosine`` exceeds with probability at most ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for bits in range(_SKETCH_BITS, 1, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    # Rounding alone can flip a sign between parallel vectors.
    return 1


def _find_clusters(
    distinct: DataFrame, lsh: PStableLSH, radius: int, block_rows: int
) -> DataFrame:
    """Return each ``id`` that shares a bucket with a similar sketch, with its candidate cluster ``memberships``.

    A cluster found in several tables is assigned only to the first.
    """

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique():
                for chunk in pa.table(batch.filter(pc.equal(dims, dim))).to_batches(
                    _HASH_BATCH_SIZE
                ):
                    vectors = _rescale_vectors(chunk["vector"])
                    sketches = sign_sketches(vectors, lsh.seed)
                    buckets = lsh.buckets(vectors)
                    columns = {
                        "id": chunk["id"],
                        "sketch": matrix_to_lists(sketches),
                        "buckets": matrix_to_lists(buckets),
                    }
                    yield pa.record_batch(columns)

    hashed = distinct.select("id", "vector").mapInArrow(
        add_buckets, "id long, sketch array<long>, buckets array<long>"
    )
    members = hashed.select(
        "id", "sketch", posexplode("buckets").alias("table", "bucket")
    )
    tiled = replicate_to_tiles(
        with_block_count(members, block_rows),
        block_index("bucket", "blocks"),
        col("blocks"),
    )
    schema = "id bigint, side tinyint, table int, tile bigint"
    return (
        map_tiles(
            tiled.drop("bucket", "blocks"),
            partial(_cluster_sketches, radius=radius),
            schema,
        )
        .repartition("id")
        .groupBy("id", "tile", "side")
        .agg(F.min("table").alias("table"))
        .groupBy("id")
        .agg(collect_list(struct("tile", "side", "table")).alias("memberships"))
    )


def _cluster_sketches(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Cluster similar sketches and drop singletons. Each cluster becomes a ``tile``, keyed by its ids and sides."""
    sketches = lists_to_matrix(batch["sketch"]).view(np.uint64)
    sides = batch["side"].to_numpy()
    labels = np.arange(len(batch))
    for tile in iter_multi_member_tiles(batch):
        left, right = sketches[tile][sides[tile] <= 0], sketches[tile][sides[tile] >= 0]
        distances = sum(
            np.bitwise_count(x[:, None] ^ y) for x, y in zip(left.T, right.T)
        )
        pairs = _extract_tile_pairs(distances <= radius, sides[tile])
        labels[tile] = tile.start + label_components(tile.stop - tile.start, *pairs)
    cluster_keys = np.zeros(len(batch), np.uint64)
    np.add.at(cluster_keys, labels, mix64(batch["id"].to_numpy() + sides))
    keyed = batch.select(["id", "side", "table"]).append_column(
        "tile", cluster_keys[labels].view(np.int64)
    )
    return keyed.filter(np.bincount(labels)[labels] > 1)


def _find_links(
    distinct: DataFrame, clusters: DataFrame, lsh: PStableLSH, min_cosine: float
) -> DataFrame:
    """Return the linked row count (``partners``) and local component ``root`` for each ``id`` and tile with links."""

    def verify_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, row_counts, tables, sides = (
            batch[name].to_numpy() for name in ("id", "count", "table", "side")
        )
        link_counts = np.zeros_like(row_counts)
        roots = ids.copy()
        for tile in iter_multi_member_tiles(batch):
            vectors = _rescale_vectors(batch["vector"][tile])
            left, right = _find_similar_pairs(vectors, sides[tile], min_cosine)
            if len(left):
                # A pair is counted only in the first table in which it shares a bucket.
                for earlier_buckets in lsh.buckets(vectors).T[: tables[tile.start]]:
                    is_new = earlier_buckets[left] != earlier_buckets[right]
                    left, right = left[is_new], right[is_new]
                np.add.at(
                    link_counts[tile],
                    np.concatenate((left, right)),
                    row_counts[tile][np.concatenate((right, left))],
                )
                roots[tile] = ids[tile][label_components(len(vectors), left, right)]
        return pa.record_batch(
            {"id": ids, "partners": link_counts, "root": roots}
        ).filter(link_counts > 0)

    members = clusters.join(distinct, "id").select(
        *distinct.columns, inline("memberships")
    )
    return map_tiles(
        members, verify_candidates, "id bigint, partners bigint, root bigint"
    )


@cache
def _sign_projection_matrix(seed: int, components: int) -> np.ndarray:
    rng = np.random.default_rng([seed, components, _SKETCH_BITS])
    return _quantize(rng.standard_normal((components, _SKETCH_BITS)))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection. ``ratio`` is step width over distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so that dot products are exact and every machine computes the same buckets."""
    return np.rint(values * 2**20) / 2**20


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to double precision and scale each by a power of two so that squaring cannot overflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_similar_pairs(
    vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs meeting ``min_cosine``, within a tile's single block or across its two blocks."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    squared_norms = np.square(vectors).sum(axis=1)
    cosines = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    )
    return _extract_tile_pairs(cosines >= min_cosine, sides)


def _extract_tile_pairs(
    is_match: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a tile's left-by-right boolean match matrix to the row indices of its unique pairs."""
    left, right = np.nonzero(is_match if sides[0] else np.triu(is_match, 1))
    return np.flatnonzero(sides <= 0)[left], np.flatnonzero(sides >= 0)[right]
