"""Near-duplicate clustering using bucketing, bit-sketch filtering and exact verification on full contents.

1. *Generate candidates.* The members of each bucket are compared by the Hamming distance of their sketches. Items
   connected by similar sketches form a neighbourhood. Most items have no neighbour, so their contents are not shuffled.
2. *Verify.* Each neighbourhood receives its contents once. A task finds a spanning forest of the verified links, which
   takes about one exact comparison per near-duplicate instead of one per pair.
3. *Merge across blocks.* Buckets and neighbourhoods too large for a task were split into blocks, so some pairs have not
   been compared. By now most members of such a bucket share one component and need no comparison with each other. Only
   the rest are compared with all members. The result is equivalent to verifying every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    when,
    xxhash64,
)

from scanledger.llm.arrays import (
    lists_to_matrix,
    mix64,
    label_components,
    sorted_distinct,
)
from scanledger.llm.tiles import (
    block_index,
    replicate_to_tiles,
    map_tiles,
    iter_multi_member_tiles,
    with_block_count,
)
from scanledger.operators.joins import size_aware_lookup_join
from scanledger.operators.linking import connected_components
from scanledger.storage.workspace import materialize

# Given one content index and an array of candidate indices, returns whether each candidate is a verified match.
LinkTest = Callable[[int, np.ndarray], list[bool]]

_MAX_PAIRS_PER_TEST = 2**18


@dataclass(frozen=True)
class NearDuplicateGrouper:
    """Group items whose sketches differ by at most ``radius`` bits and whose contents match according to ``test``.

    A block holds about ``block_rows`` items or ``block_bytes`` of contents, and a task compares at most two blocks.
    Set ``sparse`` when most buckets are singletons, to filter those out before any sketch is shuffled.
    With ``in_bulk``, the predicate must also accept an array of left indices, and gets pairs from many tiles at once.
    A neighbourhood of up to ``whole_blocks`` blocks is merged as one bucket, so its pairs are compared only once more.
    """

    radius: int
    test: Callable[[list], LinkTest]
    block_rows: int = 512
    block_bytes: int = 4 * 1024**2
    sparse: bool = False
    in_bulk: bool = False
    whole_blocks: int = 1

    def find(
        self, items: DataFrame, load_contents: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return every ``id`` that is linked to another, with the smallest id in its group as ``component``.

        ``items`` is a materialized table with one row per bigint ``id``; ``buckets`` and ``sketch`` are bigint arrays.
        ``load_contents`` takes a DataFrame of ids and returns one (``id``, ``content``) row each; extra ids are fine.
        """
        return self.settle(materialize(self._screen_buckets(items)), load_contents)

    def settle(
        self, candidates: DataFrame, load_contents: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run the verification and merge stages of ``find``.

        ``candidates`` is a materialized table with ``id``, ``sketch`` and the ``candidate_aggregates`` columns.
        """
        anchor_edges = candidates.select("id", explode("anchors").alias("anchor"))
        neighbourhoods = connected_components(anchor_edges).toDF("id", "neighbourhood")
        to_verify = candidates.drop("anchors").join(neighbourhoods, "id", "left")
        load = least(
            1 / self.block_rows + octet_length("content") / self.block_bytes, lit(1)
        )
        enriched = materialize(
            to_verify.join(load_contents(candidates.select("id")), "id").withColumn(
                "load", load
            )
        )

        neighbours = enriched.filter(col("neighbourhood").isNotNull())
        block_counts = neighbours.groupBy("neighbourhood").agg(
            _block_count(F.sum("load")).alias("blocks")
        )
        neighbours = size_aware_lookup_join(
            neighbours, materialize(block_counts), "neighbourhood"
        )
        components = connected_components(
            self._confirm(_assign_overlapping_blocks(neighbours))
        )

        multi_block_items = neighbours.filter(col("blocks") > 1).select("id", "blocks")
        unresolved_buckets = (
            when(col("blocks") > self.whole_blocks, col("buckets"))
            .when(
                col("blocks") > 1, array_append("crowded_buckets", col("neighbourhood"))
            )
            .otherwise(col("crowded_buckets"))
        )
        label = coalesce("component", "id").alias("label")
        unresolved = materialize(
            enriched.join(multi_block_items, "id", "left")
            .filter(array_size(unresolved_buckets) > 0)
            .join(components, "id", "left")
            .select(
                explode(unresolved_buckets).alias("bucket"),
                "id",
                "sketch",
                "load",
                label,
            )
        )
        if unresolved.isEmpty():
            return components
        clusters = self._screen_across_groups(unresolved).join(
            enriched.select("id", "sketch", "content"), "id"
        )
        return connected_components(components.union(self._confirm(clusters)))

    def _screen_buckets(self, items: DataFrame) -> DataFrame:
        """Return one row per item that has a similar sketch in one of its blocks, or is in an oversized bucket.

        Each row lists those ``buckets``, the oversized ones as ``crowded_buckets``, and the item's ``anchors`` (the
        smallest id in each of its sketch clusters). No list is longer than the item's own list of buckets.
        """
        members = with_block_count(
            items.select("id", "sketch", explode("buckets").alias("bucket")),
            self.block_rows,
        )
        tile = col("bucket").bitwiseXOR(block_index("bucket", "blocks")).alias("tile")
        tiled = members.select(
            tile, "bucket", "id", "sketch", (col("blocks") > 1).alias("crowded")
        )
        if self.sparse:
            # Oversized buckets are never singletons, so their members skip both the count and the join.
            single_block = tiled.filter(~col("crowded")).drop("sketch")
            with_counts = single_block.withColumn(
                "members", count("*").over(Window.partitionBy("tile"))
            )
            colliding = (
                with_counts.filter(col("members") > 1)
                .drop("members")
                .join(items.select("id", "sketch"), "id")
            )
            tiled = tiled.filter("crowded").unionByName(colliding)
        schema = "bucket bigint, id bigint, sketch array<bigint>, crowded boolean, anchor bigint"
        memberships = map_tiles(
            tiled, partial(_find_candidates, radius=self.radius), schema
        )
        return memberships.groupBy("id").agg(
            any_value("sketch").alias("sketch"), *candidate_aggregates()
        )

    def _screen_across_groups(self, members: DataFrame) -> DataFrame:
        """Return clusters (``tile``, ``id``, ``label``) of members with similar sketches but different labels."""
        tiled = _assign_tiles_around_core(members).select(
            "tile", "id", "label", "sketch"
        )
        schema = "id bigint, label bigint, tile bigint"
        return map_tiles(
            tiled, partial(_find_mixed_clusters, radius=self.radius), schema
        ).distinct()

    def _confirm(self, members: DataFrame) -> DataFrame:
        """Verify links within each tile and return label pairs that span the resulting connected components."""
        tiled = members.select("tile", "label", "sketch", "content")
        verify = partial(
            _verify_links_batched if self.in_bulk else _verify_links,
            radius=self.radius,
            test=self.test,
        )
        return map_tiles(tiled, verify, "label bigint, root bigint")


def candidate_aggregates() -> list[Column]:
    """Return aggregates that collect a candidate's ``bucket``, ``crowded`` and ``anchor`` rows into array columns."""
    return [
        collect_set("anchor").alias("anchors"),
        collect_set("bucket").alias("buckets"),
        collect_set(when(col("crowded"), col("bucket"))).alias("crowded_buckets"),
    ]


def _block_count(load: Column) -> Column:
    return greatest(ceil(load), lit(1)).cast("int")


def _assign_overlapping_blocks(neighbours: DataFrame) -> DataFrame:
    """Assign one ``tile`` per neighbourhood, splitting large ones in two different ways so their blocks overlap."""
    replicated = neighbours.withColumn(
        "cut", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    tile = xxhash64("neighbourhood", "cut", block_index("cut", "blocks"))
    return replicated.withColumns({"tile": tile, "label": col("id")})


def _assign_tiles_around_core(members: DataFrame) -> DataFrame:
    """Assign tiles covering all pairs in a bucket except those within its core, the label with the highest load."""
    label_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    bucket_stats = label_loads.groupBy("bucket").agg(
        count("*").alias("labels"),
        max_by("label", "load").alias("core"),
        _block_count(F.max("load")).alias("core_blocks"),
        _block_count(F.sum("load") - F.max("load")).alias("other_blocks"),
    )
    members = size_aware_lookup_join(
        members, materialize(bucket_stats.filter(col("labels") > 1)), "bucket"
    )
    in_core = col("label") == col("core")
    n_other = col("other_blocks")
    block = when(in_core, n_other + block_index("bucket", "core_blocks")).otherwise(
        block_index("bucket", n_other)
    )
    return replicate_to_tiles(
        members, block, when(in_core, n_other).otherwise(n_other + col("core_blocks"))
    )


def _find_candidates(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    clusters = _cluster_sketches(batch, ids, radius)
    anchors = ids.copy()
    np.minimum.at(anchors, clusters, ids)
    is_candidate = (np.bincount(clusters)[clusters] > 1) | batch["crowded"].to_numpy(
        zero_copy_only=False
    )
    members = batch.select(["bucket", "id", "sketch", "crowded"])
    return members.append_column("anchor", anchors[clusters]).filter(is_candidate)


def _find_mixed_clusters(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    clusters = _cluster_sketches(batch, batch["label"].to_numpy(), radius)
    # Key each cluster by a hash of its member ids, so a cluster found in many buckets is verified only once.
    cluster_hashes = np.zeros(len(batch), np.uint64)
    np.add.at(cluster_hashes, clusters, mix64(batch["id"].to_numpy()))
    tiled = batch.select(["id", "label"]).append_column(
        "tile", cluster_hashes[clusters].view(np.int64)
    )
    return tiled.filter(np.bincount(clusters)[clusters] > 1)


def _verify_links(
    batch: pa.RecordBatch, radius: int, test: Callable[[list], LinkTest]
) -> pa.RecordBatch:
    labels = batch["label"].to_numpy()
    sketches = lists_to_matrix(batch["sketch"])
    roots = labels.copy()
    for tile in iter_multi_member_tiles(batch):
        roots[tile] = _flood_fill(
            labels[tile],
            sketches[tile],
            radius,
            test(batch["content"][tile].to_pylist()),
        )
    return pa.record_batch({"label": labels, "root": roots}).filter(labels != roots)


def _verify_links_batched(
    batch: pa.RecordBatch, radius: int, test: Callable[[list], LinkTest]
) -> pa.RecordBatch:
    """Vectorize ``_verify_links`` across all tiles by comparing each row with later rows at increasing offsets.

    Each predicate call covers more offsets than the last and skips pairs that are already connected. A pair of
    contents that appears in many tiles is tested only once.
    """
    tiles = batch["tile"].to_numpy()
    sketches = lists_to_matrix(batch["sketch"])
    labels, label_idx = np.unique(batch["label"].to_numpy(), return_inverse=True)
    contents = batch["content"].dictionary_encode()
    are_linked = test(contents.dictionary.to_pylist())
    content_idx = contents.indices.to_numpy()
    rows = np.arange(len(tiles))
    roots = np.arange(len(labels))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - rows - 1
    max_offset = remaining_in_tile.max()
    tested_offset = 0
    pending_pairs = []
    n_pending = 0
    shape = (len(contents.dictionary),) * 2
    rejected = np.empty(0, np.intp)
    for offset in range(1, max_offset + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        lefts = rows[roots[label_idx[rows]] != roots[label_idx[rows + offset]]]
        near = lefts[
            _hamming_distances(
                sketches.take(lefts, axis=0), sketches.take(lefts + offset, axis=0)
            )
            <= radius
        ]
        pending_pairs.append(np.stack((near, near + offset)))
        n_pending += len(near)
        if n_pending and (
            offset >= min(8 * tested_offset, max_offset)
            or n_pending >= _MAX_PAIRS_PER_TEST
        ):
            pairs = np.hstack(pending_pairs)
            pair_keys = np.ravel_multi_index(
                (np.minimum(*content_idx[pairs]), np.maximum(*content_idx[pairs])),
                shape,
            )
            untested = sorted_distinct(pair_keys[~np.isin(pair_keys, rejected)])
            rejected = np.append(
                rejected,
                untested[
                    ~np.array(are_linked(*np.unravel_index(untested, shape)), bool)
                ],
            )
            links = pairs[:, ~np.isin(pair_keys, rejected)]
            roots = label_components(len(labels), *roots[label_idx[links]])[roots]
            tested_offset = offset
            pending_pairs = []
            n_pending = 0
    return pa.record_batch({"label": labels, "root": labels[roots]}).filter(
        labels != labels[roots]
    )


def _hamming_distances(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((sketches ^ others).view(np.uint64)).sum(
        axis=1, dtype=np.int32
    )


def _cluster_sketches(
    batch: pa.RecordBatch, labels: np.ndarray, radius: int
) -> np.ndarray:
    """Link rows in a tile with similar sketches and different labels, and map each row to its cluster's first row."""
    tiles = batch["tile"].to_numpy()
    sketches = lists_to_matrix(batch["sketch"])
    rows_left_in_tile = np.searchsorted(tiles, tiles, side="right") - np.arange(
        len(tiles)
    )
    rows = np.arange(len(tiles))
    lefts, rights = [rows[:0]], [rows[:0]]
    for offset in range(1, rows_left_in_tile.max()):
        rows = rows[rows_left_in_tile[rows] > offset]
        near = rows[
            _hamming_distances(
                sketches.take(rows, axis=0), sketches.take(rows + offset, axis=0)
            )
            <= radius
        ]
        near = near[labels[near] != labels[near + offset]]
        lefts.append(near)
        rights.append(near + offset)
    return label_components(len(tiles), np.concatenate(lefts), np.concatenate(rights))


def _flood_fill(
    labels: np.ndarray, sketches: np.ndarray, radius: int, is_linked: LinkTest
) -> np.ndarray:
    """Return the smallest label each member can reach through verified links. Visited members are not retested."""
    roots = labels.copy()
    unvisited = np.argsort(labels)
    while len(unvisited):
        root = labels[unvisited[0]]
        stack = unvisited[labels[unvisited] == root].tolist()
        unvisited = unvisited[labels[unvisited] != root]
        while stack and len(unvisited):
            member = stack.pop()
            near = unvisited[
                _hamming_distances(sketches[unvisited], sketches[member]) <= radius
            ]
            if len(near) and len(linked := near[is_linked(member, near)]):
                is_reached = np.isin(labels[unvisited], labels[linked])
                roots[unvisited[is_reached]] = root
                stack = stack + unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
    return roots
