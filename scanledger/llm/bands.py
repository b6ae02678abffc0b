"""Find LSH candidates with similar sketches across many bands, for large numbers of small items.

One row per item and band would be many times larger than the items themselves, so signatures are stored and shuffled
as packed arrays, and bands are processed a few at a time. Each pass releases its shuffle files before the next starts.

Most of an item's buckets contain no other item of a similar size. The band keys are therefore shuffled first, without
sketches, to build *candidate groups* (the ``circles`` column): runs of bucket members whose consecutive sizes are
within the tolerance. The much larger sketches are shuffled only to those groups. A group's ID is derived from its
members, so a group that appears in several bands is compared only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, inline, octet_length, pmod, posexplode

from scanledger.llm.arrays import (
    matrix_to_lists,
    run_boundaries,
    mix64,
    label_components,
    sorted_distinct,
)
from scanledger.llm.packs import (
    PACKED_WRITE_OPTIONS,
    pack_by_partition,
    hash_partition,
    pack_array,
    packed_bytes,
    packed_schema,
    estimate_task_count,
    tiled_schema,
    unpack_array,
)
from scanledger.llm.tiles import SAMPLES_PER_BLOCK, map_tiles
from scanledger.settings import PASS_BYTES
from scanledger.storage.workspace import (
    materialize,
    short_lived_shuffles,
    temporary_union,
)

# An item's size is stored in one byte. Items whose sizes differ by more than the tolerance need not be compared.
MAX_ITEM_SIZE = 255
SIZE_TOLERANCE = 3

# Bytes shuffled per item in addition to its sketch: an ID, a size and a count.
_ITEM_BYTES = 13
# Above this item count, 32-bit tags collide too often.
_MAX_SHORT_TAGS = 2**28
# A pass may shuffle this multiple of the total item bytes, including sketches, even if ``PASS_BYTES`` is lower.
_ITEMS_PER_PASS = 2
# Scales ``block_rows``: a task can compare this many sketches in place of one item with its full content.
_SKETCHES_PER_ITEM = 64
# A band's buckets are hash partitioned, and each task needs several partitions to balance the load.
_PARTITIONS_PER_TASK = 8
# The keys of one in this many items are also stored separately, so sampling does not have to scan all keys.
_SAMPLE_ONE_IN = 64
# Limits the hot buckets per band, since they are collected to the driver.
_MAX_HOT_BUCKETS = 4096
# A member's sort key is its block index times this stride, plus its size.
_BLOCK_STRIDE = 2 * MAX_ITEM_SIZE
_MAX_SMALL_SPAN = 512
_PAIRS_PER_BATCH = 2**14
_MEMBERS_PER_BATCH = 2**17
# These bits of a group ID identify the group, or its bucket if the bucket is hot. The lowest bit is set only for hot
# buckets. The bits above the mask determine the group's task.
_ID_MASK = 2**40 - 1
# Groups up to this size are partitioned by their smallest tag, so overlapping groups often share a task.
_SMALL_GROUP_SIZE = 64
# Fields emitted for each member with a similar sketch in its group, and for every member of a hot bucket.
_MATCH_DTYPES = {"buckets": np.int64, "anchors": np.int64, "crowded": np.bool_}
_ITEM_COLUMNS = ("ids", "sizes", "sketches")
_CANDIDATE_LIST_COLUMNS = ("sketch", "anchors", "buckets", "crowded_buckets")


def signature_schema(bands: int) -> str:
    """Return the schema of the rows produced by ``pack_signatures``."""
    return packed_schema(
        "ids",
        "sizes",
        "sketches",
        "sampled_ids",
        "sampled_keys",
        *map(_band_key_column, range(bands)),
    )


def pack_signatures(
    ids: np.ndarray, keys: np.ndarray, sketches: np.ndarray, sizes: np.ndarray | int = 0
) -> dict[str, pa.Array]:
    """Pack items into one row. Each has a 64-bit ID, a 32-bit key per band, a sketch of 64-bit words and a size.

    Each band has its own column, so a pass reads only the keys it needs.
    """
    columns = {
        "ids": ids,
        "sizes": np.full(len(ids), sizes, np.uint8),
        "sketches": sketches,
    }
    is_sampled = mix64(ids) % _SAMPLE_ONE_IN == 0
    columns |= {"sampled_ids": ids[is_sampled], "sampled_keys": keys[is_sampled]}
    columns |= {_band_key_column(band): row for band, row in enumerate(keys.T)}
    packed = pa.array([values.tobytes() for values in columns.values()], pa.binary())
    return {name: packed.slice(index, 1) for index, name in enumerate(columns)}


def find_lsh_candidates(
    signatures: DataFrame,
    bands: int,
    radius: int,
    block_rows: int,
    release: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Return materialized candidates for ``NearGroups.settle`` from materialized ``pack_signatures`` rows.

    Duplicate items are allowed. ``release`` is called after the last read of the signatures, so the caller can free
    their storage.
    """
    spark, signatures = signatures.sparkSession, signatures.filter(
        octet_length("sizes") > 0
    )
    workload = _estimate_workload(signatures)
    sketches_per_block = max(
        _SKETCHES_PER_ITEM * block_rows, workload.count // _MAX_HOT_BUCKETS
    )

    def iter_passes() -> Iterator[DataFrame]:
        all_bands = _sample_bands(signatures, bands, sketches_per_block, workload.homes)
        with (
            temporary_union(
                spark,
                _iter_group_passes(signatures, all_bands, workload),
                PACKED_WRITE_OPTIONS,
            ) as groups,
            temporary_union(
                spark,
                [signatures.select(*_ITEM_COLUMNS).coalesce(workload.homes)],
                PACKED_WRITE_OPTIONS,
            ) as items,
        ):
            release()
            yield from _iter_match_passes(items, groups, radius, workload)

    passes = iter_passes()
    with (
        short_lived_shuffles(spark),
        closing(passes),
        temporary_union(spark, passes, PACKED_WRITE_OPTIONS) as matches,
    ):
        schema = ", ".join(
            [
                "id bigint",
                *(f"{name} array<bigint>" for name in _CANDIDATE_LIST_COLUMNS),
            ]
        )
        match_bytes = packed_bytes(matches, "crowded") * sum(
            np.dtype(dtype).itemsize for dtype in _MATCH_DTYPES.values()
        )
        return materialize(
            map_tiles(
                matches,
                _aggregate_matches,
                schema,
                estimate_task_count(spark, workload.item_bytes + match_bytes),
            )
        )


@dataclass(frozen=True)
class _Workload:
    """Item count, total item bytes, shuffle budget per pass, and number of tasks needed for the items (``homes``)."""

    count: int
    item_bytes: int
    pass_bytes: int
    homes: int

    @property
    def tag(self) -> np.dtype:
        """The dtype of the tags returned by ``tags_of``."""
        return np.dtype(np.int32 if self.count <= _MAX_SHORT_TAGS else np.int64)

    def tags_of(self, ids: np.ndarray) -> np.ndarray:
        """Hash IDs to the tags that represent them in buckets. Items whose tags collide join each other's groups."""
        return _hash_int64(ids).astype(self.tag)


@dataclass(frozen=True)
class _Band:
    """An LSH band, with the sorted keys of its hot buckets (``crowded``) and how many ``blocks`` each is split into."""

    number: int
    crowded: np.ndarray
    blocks: np.ndarray

    def blocks_of(
        self, keys: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of hot-bucket members and their block IDs, which serve as their group IDs."""
        rows = np.flatnonzero(np.isin(keys, self.crowded))
        buckets = _hash_int64((keys[rows].astype(np.int64) << 32) + self.number)
        salts = (
            _hash_int64(tags[rows] ^ buckets)
            % self.blocks[self.crowded.searchsorted(keys[rows])]
        )
        return rows, _hash_int64(buckets + salts) & ~_ID_MASK | buckets & _ID_MASK | 1


def _band_key_column(band: int) -> str:
    return f"keys_{band}"


def _hash_int64(values: np.ndarray) -> np.ndarray:
    return mix64(values).view(np.int64)


def _unpack_items(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    ids = unpack_array(batch["ids"], np.int64)
    sizes = unpack_array(batch["sizes"], np.uint8)
    return {
        "ids": ids,
        "sizes": sizes,
        "sketches": unpack_array(batch["sketches"], np.int64).reshape(len(ids), -1),
    }


def _estimate_workload(signatures: DataFrame) -> _Workload:
    spark = signatures.sparkSession
    count = packed_bytes(signatures, "sizes") or 1
    (sketch_bytes,) = signatures.select(
        octet_length("sketches") / octet_length("sizes")
    ).first() or [0]
    item_bytes = count * (_ITEM_BYTES + int(sketch_bytes))
    pass_bytes = max(PASS_BYTES.of(spark), _ITEMS_PER_PASS * item_bytes)
    return _Workload(
        count, item_bytes, pass_bytes, estimate_task_count(spark, item_bytes)
    )


def _sample_bands(
    signatures: DataFrame, bands: int, block_rows: int, num_tasks: int
) -> list[_Band]:
    """Estimate each band's hot buckets from a sample of the items. The estimate affects only partitioning."""
    sample_one_in = (
        max(block_rows // (SAMPLES_PER_BLOCK * _SAMPLE_ONE_IN), 1) * _SAMPLE_ONE_IN
    )

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = unpack_array(batch["sampled_ids"], np.int64)
            keys = unpack_array(batch["sampled_keys"], np.int32)
            is_sampled = mix64(ids) % sample_one_in == 0
            yield pa.record_batch(
                {
                    "id": ids[is_sampled],
                    "keys": matrix_to_lists(
                        keys.reshape(-1, bands)[is_sampled].astype(np.int64)
                    ),
                }
            )

    packed_sample = signatures.select("sampled_ids", "sampled_keys").coalesce(num_tasks)
    sample = packed_sample.mapInArrow(sample_keys, "id bigint, keys array<bigint>")
    block_counts = ceil(F.count("*") * sample_one_in / block_rows).alias("blocks")
    buckets = (
        sample.distinct()
        .select(posexplode("keys").alias("band", "key"))
        .groupBy("band", "key")
        .agg(block_counts)
    )
    hot_buckets = buckets.filter(col("blocks") > 1).toArrow().sort_by("key")
    band_numbers, keys, block_counts = (
        column.to_numpy() for column in hot_buckets.columns
    )
    return [
        _Band(band, keys[band_numbers == band], block_counts[band_numbers == band])
        for band in range(bands)
    ]


def _iter_group_passes(
    signatures: DataFrame, bands: list[_Band], workload: _Workload
) -> Iterator[DataFrame]:
    # Each bucket member is shuffled as a tag, a key and a size.
    band_bytes = (workload.tag.itemsize + 4 + 1) * workload.count
    # Spark cleans up shuffle files asynchronously, so two consecutive passes may be on disk at once.
    num_passes = math.ceil(len(bands) / (workload.pass_bytes // (2 * band_bytes)))
    for pass_bands in (
        bands[pass_index::num_passes] for pass_index in range(num_passes)
    ):
        yield _build_candidate_groups(
            signatures,
            pass_bands,
            workload,
            estimate_task_count(signatures.sparkSession, len(pass_bands) * band_bytes),
        )


def _build_candidate_groups(
    signatures: DataFrame, bands: list[_Band], workload: _Workload, num_tasks: int
) -> DataFrame:
    """Return the packed group IDs (``circles``), member ``counts`` and ``members`` for the given bands.

    The member ``total`` and ``sample`` columns are used to size the next step without reading the packed arrays.
    """
    partitions_per_band = math.ceil(_PARTITIONS_PER_TASK * num_tasks / len(bands))

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = workload.tags_of(unpack_array(batch["ids"], np.int64))
            sizes = unpack_array(batch["sizes"], np.uint8)
            for band_index, band in enumerate(bands):
                keys = unpack_array(batch[_band_key_column(band.number)], np.int32)
                partition_ids, (hot_rows, block_ids) = hash_partition(
                    keys, partitions_per_band
                ), band.blocks_of(keys, tags)
                partition_ids[hot_rows] = hash_partition(block_ids, partitions_per_band)
                yield pack_by_partition(
                    partition_ids,
                    band_index * partitions_per_band,
                    tags=tags,
                    keys=keys,
                    sizes=sizes,
                )

    def build_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups = [
            _build_partition_groups(partition, bands[band_index], workload.tag)
            for band_index, partition in _iter_partitions(batch, partitions_per_band)
        ]
        return pa.concat_batches(groups)

    projected = signatures.select(
        "ids", "sizes", *[_band_key_column(band.number) for band in bands]
    ).coalesce(num_tasks)
    partitioned = projected.mapInArrow(
        partition_keys, tiled_schema("tags", "keys", "sizes")
    )
    stats_schema = "total bigint, sample array<struct<member: bigint, route: bigint>>"
    return map_tiles(
        partitioned,
        build_groups,
        f"{packed_schema('circles', 'counts', 'members')}, {stats_schema}",
        num_tasks,
    )


def _iter_match_passes(
    items: DataFrame, groups: DataFrame, radius: int, workload: _Workload
) -> Iterator[DataFrame]:
    """Yield each pass's match records: members that have a similar sketch in their group or are in a hot bucket."""
    spark = items.sparkSession
    num_members = groups.agg(F.sum("total")).first()[0] or 1
    # The band keys have been released by now, which leaves room to double the budget per pass.
    shuffle_bytes = num_members * workload.item_bytes // workload.count
    pass_bytes = 2 * workload.pass_bytes
    num_tasks = estimate_task_count(spark, min(shuffle_bytes, workload.pass_bytes))
    if shuffle_bytes > pass_bytes:
        num_sampled_copies = (
            groups.select(inline("sample"))
            .select("member", pmod("route", num_tasks))
            .distinct()
            .count()
        )
        shuffle_bytes = (
            _SAMPLE_ONE_IN * num_sampled_copies * workload.item_bytes // workload.count
        )
    # Each group member is shuffled as a tag and a group ID.
    member_bytes = (workload.tag.itemsize + 8) * num_members
    num_passes = math.ceil(
        max(shuffle_bytes / pass_bytes, member_bytes / workload.pass_bytes)
    )
    num_join_tasks = estimate_task_count(
        spark, workload.item_bytes + member_bytes // num_passes
    )

    def compare_sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_items = _unpack_items(batch)
        matches = pa.concat_batches(
            [
                _find_candidates(batch_items, rows, group_ids, radius)
                for rows, group_ids in _iter_group_batches(batch)
            ]
        )
        rows, *match_columns = (
            column.to_numpy(zero_copy_only=False) for column in matches.columns
        )
        partition_ids = hash_partition(
            batch_items["ids"][rows], _PARTITIONS_PER_TASK * workload.homes
        )
        return _pack_annotated_items(
            partition_ids, rows, batch_items, dict(zip(_MATCH_DTYPES, match_columns))
        )

    for pass_index in range(num_passes):
        grouped_items = _join_items_to_groups(
            items, groups, workload, num_join_tasks, num_tasks, pass_index, num_passes
        )
        yield map_tiles(
            grouped_items,
            compare_sketches,
            tiled_schema(*_ITEM_COLUMNS, "counts", *_MATCH_DTYPES),
            num_tasks,
        )


def _join_items_to_groups(
    items: DataFrame,
    groups: DataFrame,
    workload: _Workload,
    num_join_tasks: int,
    num_tasks: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Return each item once per ``tile`` that holds one of its groups in pass ``pass_index``.

    Items and group memberships are co-partitioned by tag, which is the join key.
    """

    def partition_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_by_partition(
                hash_partition(workload.tags_of(batch_items["ids"]), num_join_tasks),
                **batch_items,
            )
            for batch_items in map(_unpack_items, batches)
        )

    def partition_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = unpack_array(batch["circles"], np.int64)
            counts = unpack_array(batch["counts"], np.int32)
            in_pass = (
                hash_partition(group_ids & ~_ID_MASK, num_passes * num_tasks)
                // num_tasks
                == pass_index
            )
            members = unpack_array(batch["members"], workload.tag)[
                np.repeat(in_pass, counts)
            ]
            yield pack_by_partition(
                hash_partition(members, num_join_tasks),
                members=members,
                circles=np.repeat(group_ids[in_pass], counts[in_pass]),
            )

    def join_on_tag(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_items = _unpack_items(batch)
        item_rows, member_rows = _match_ids_to_tags(
            batch_items["ids"], unpack_array(batch["members"], workload.tag), workload
        )
        group_ids = unpack_array(batch["circles"], np.int64)[member_rows]
        return _pack_annotated_items(
            hash_partition(group_ids & ~_ID_MASK, num_passes * num_tasks) % num_tasks,
            item_rows,
            batch_items,
            {"circles": group_ids},
        )

    items_by_tag = items.coalesce(num_join_tasks).mapInArrow(
        partition_items, tiled_schema(*_ITEM_COLUMNS)
    )
    members_by_tag = groups.coalesce(num_join_tasks).mapInArrow(
        partition_members, tiled_schema("members", "circles")
    )
    combined = items_by_tag.unionByName(members_by_tag, allowMissingColumns=True)
    return map_tiles(
        combined,
        join_on_tag,
        tiled_schema(*_ITEM_COLUMNS, "counts", "circles"),
        num_join_tasks,
    )


def _match_ids_to_tags(
    ids: np.ndarray, tags: np.ndarray, workload: _Workload
) -> tuple[np.ndarray, np.ndarray]:
    """Join the distinct ``ids`` to ``tags`` on their tag, and return each match's row index in both arrays."""
    distinct_ids, rows = np.unique(ids, return_index=True)
    id_tags = workload.tags_of(distinct_ids)
    order = np.argsort(id_tags)
    offsets = run_boundaries(id_tags[order])
    matched_rows = pa.ListArray.from_arrays(offsets, rows[order]).take(
        pc.index_in(tags, pa.array(id_tags[order[offsets[:-1]]]))
    )
    return matched_rows.flatten().to_numpy(), np.repeat(
        np.arange(len(tags)), matched_rows.value_lengths().to_numpy()
    )


def _pack_annotated_items(
    partition_ids: np.ndarray,
    rows: np.ndarray,
    items: dict[str, np.ndarray],
    item_annotations: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Pack the given ``rows`` of ``items`` with their annotations, storing each item once per partition.

    ``counts`` holds the number of annotations per item. The first annotation column is a hash used to deduplicate them.
    """
    sort_keys = partition_ids.astype(np.int64) * len(items["ids"]) + rows
    order = np.argsort(
        sort_keys << 20 | next(iter(item_annotations.values())) & (2**20 - 1)
    )
    columns, is_new = [
        values.take(order) for values in (sort_keys, *item_annotations.values())
    ], np.ones(len(order), bool)
    is_new[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    sort_keys, *columns = (values[is_new] for values in columns)

    annotation_offsets = sorted_distinct(run_boundaries(sort_keys))
    tiles, rows = np.divmod(sort_keys[annotation_offsets[:-1]], len(items["ids"]))
    tile_offsets = sorted_distinct(run_boundaries(tiles))
    packed = {
        name: pack_array(values.take(rows, axis=0), tile_offsets)
        for name, values in items.items()
    }
    packed["counts"] = pack_array(
        np.diff(annotation_offsets).astype(np.int32), tile_offsets
    )
    packed |= {
        name: pack_array(values, annotation_offsets[tile_offsets])
        for name, values in zip(item_annotations, columns)
    }
    return pa.record_batch({"tile": tiles[tile_offsets[:-1]]} | packed)


def _aggregate_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate match records into one row per candidate, with its sketch, anchors, buckets and hot buckets."""
    items = _unpack_items(batch)
    buckets, anchors, is_hot = (
        unpack_array(batch[name], dtype) for name, dtype in _MATCH_DTYPES.items()
    )
    candidate_ids, rows, candidate_indices = np.unique(
        items["ids"], return_index=True, return_inverse=True
    )
    candidate_indices = np.repeat(
        candidate_indices, unpack_array(batch["counts"], np.int32)
    )
    edges = _spanning_anchors(candidate_ids, candidate_indices, anchors)
    pairs_by_column = [
        edges,
        (candidate_indices, buckets),
        (candidate_indices[is_hot], buckets[is_hot]),
    ]
    list_columns = [
        matrix_to_lists(items["sketches"].take(rows, axis=0)),
        *(_collect_sets(len(candidate_ids), *pairs) for pairs in pairs_by_column),
    ]
    return pa.record_batch(
        [candidate_ids, *list_columns], ["id", *_CANDIDATE_LIST_COLUMNS]
    )


def _spanning_anchors(
    candidate_ids: np.ndarray, candidate_indices: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the candidate-anchor edges to one per candidate and one per distinct anchor, preserving connectivity.

    The larger a connected component is, the more of its members have a different anchor in each band.
    """
    ids, nodes = np.unique(
        np.concatenate((candidate_ids, anchors)), return_inverse=True
    )
    candidate_nodes, anchor_nodes = np.split(nodes, [len(candidate_ids)])
    roots = label_components(len(ids), candidate_nodes[candidate_indices], anchor_nodes)
    first_rows = np.unique(anchor_nodes, return_index=True)[1]
    return np.concatenate(
        (np.arange(len(candidate_ids)), candidate_indices[first_rows])
    ), np.concatenate((ids[roots[candidate_nodes]], anchors[first_rows]))


def _collect_sets(num_keys: int, keys: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return the list of distinct ``values`` for each key in ``range(num_keys)``."""
    order = np.lexsort((values, keys))
    keys = keys[order]
    values = values[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return pa.ListArray.from_arrays(
        keys[is_new].searchsorted(np.arange(num_keys + 1)), values[is_new]
    )


def _iter_partitions(
    batch: pa.RecordBatch, partitions_per_band: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the band index and rows of each partition (``tile``) in a batch."""
    tiles = batch["tile"].to_numpy()
    offsets = run_boundaries(tiles)
    return (
        (int(tiles[start]) // partitions_per_band, batch[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _build_partition_groups(
    partition: pa.RecordBatch, band: _Band, tag_dtype: np.dtype
) -> pa.RecordBatch:
    """Build the ``_build_candidate_groups`` output row for one partition."""
    tags, keys, sizes = (
        unpack_array(partition["tags"], tag_dtype),
        unpack_array(partition["keys"], np.int32),
        unpack_array(partition["sizes"], np.uint8),
    )
    hot_rows, block_ids = band.blocks_of(keys, tags)
    hot_groups = (
        *np.unique(block_ids, return_counts=True),
        tags[hot_rows[np.argsort(block_ids)]],
    )
    if len(hot_rows):
        tags, keys, sizes = (
            np.delete(values, hot_rows) for values in (tags, keys, sizes)
        )
    group_ids, counts, members = map(
        np.concatenate, zip(_group_by_size_runs(tags, keys, sizes), hot_groups)
    )
    columns = {
        "circles": group_ids,
        "counts": counts.astype(np.int32),
        "members": members,
    }

    is_sampled = members % _SAMPLE_ONE_IN == 0
    partition_keys = np.repeat(group_ids, counts)[is_sampled] >> _ID_MASK.bit_length()
    sample = pa.StructArray.from_arrays(
        [members[is_sampled].astype(np.int64), partition_keys], ["member", "route"]
    )
    stats = {
        "total": [len(members)],
        "sample": pa.ListArray.from_arrays([0, len(sample)], sample),
    }
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in columns.items()} | stats
    )


def _group_by_size_runs(
    tags: np.ndarray, keys: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the IDs, member counts and members of the candidate groups in unsplit buckets."""
    # Storing the row index in the low bits avoids an argsort. Overflow can only cause extra comparisons.
    row_bits = len(tags).bit_length()
    sort_keys = (keys.astype(np.int64) << 9 | sizes) << row_bits | np.arange(len(tags))
    sort_keys.sort()
    continues_run = np.zeros(len(tags) + 1, bool)
    continues_run[1:-1] = np.diff(sort_keys >> row_bits) <= SIZE_TOLERANCE
    grouped_rows = np.flatnonzero(continues_run[:-1] | continues_run[1:])
    members = tags[sort_keys[grouped_rows] & (2**row_bits - 1)]
    starts = np.flatnonzero(~continues_run[grouped_rows])
    counts = np.diff(starts, append=len(members))
    min_tags = np.minimum.reduceat(members, starts)
    group_hashes = np.add.reduceat(_hash_int64(members), starts)
    group_ids = (
        np.where(counts <= _SMALL_GROUP_SIZE, _hash_int64(min_tags), group_hashes)
        & ~_ID_MASK
        | group_hashes & _ID_MASK & ~1
    )
    has_multiple_tags = min_tags < np.maximum.reduceat(members, starts)
    return (
        group_ids[has_multiple_tags],
        counts[has_multiple_tags],
        members[np.repeat(has_multiple_tags, counts)],
    )


def _iter_group_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the members' item row indices and group IDs, sorted by group ID, in batches that never split a group."""
    group_ids, counts = unpack_array(batch["circles"], np.int64), unpack_array(
        batch["counts"], np.int32
    )
    order = np.argsort(group_ids)
    rows, group_ids = np.repeat(np.arange(len(counts)), counts)[order], group_ids[order]
    offsets = [
        *np.unique(group_ids.searchsorted(group_ids[::_MEMBERS_PER_BATCH])),
        len(group_ids),
    ]
    return ((rows[start:end], group_ids[start:end]) for start, end in pairwise(offsets))


def _find_candidates(
    items: dict[str, np.ndarray], rows: np.ndarray, group_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return the candidates' item ``rows`` and ``_MATCH_DTYPES`` columns for one batch from ``_iter_group_batches``."""
    sort_keys = (
        np.cumsum(np.diff(group_ids, prepend=group_ids[0]) != 0) * _BLOCK_STRIDE
        + items["sizes"][rows]
    )
    order, spans = _sort_blocks_by_span(sort_keys)
    rows, group_ids = rows[order], group_ids[order]

    ids = items["ids"][rows]
    is_hot = group_ids & 1 == 1
    clusters = _cluster_sketches(
        sort_keys[order], spans, items["sketches"].take(rows, axis=0).T.copy(), radius
    )
    anchors = ids.copy()
    cluster_hashes = np.zeros(len(rows), np.int64)
    has_multiple_ids = np.zeros(len(rows), bool)
    np.minimum.at(anchors, clusters, ids)
    has_multiple_ids[clusters[ids != anchors[clusters]]] = True
    # Clusters in an unsplit bucket have no outgoing edges. Hashing their members deduplicates them across bands.
    np.add.at(cluster_hashes, clusters, _hash_int64(ids))
    buckets = np.where(is_hot, group_ids & _ID_MASK, cluster_hashes[clusters])
    members = pa.record_batch(
        {
            "rows": rows,
            "buckets": buckets,
            "anchors": anchors[clusters],
            "crowded": is_hot,
        }
    )
    return members.filter(has_multiple_ids[clusters] | is_hot)


def _sort_blocks_by_span(sort_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort members by descending block span, and the spans in that order.

    A block's span is the largest number of its members whose sizes are all within the tolerance of each other.
    """
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    offsets = run_boundaries(sort_keys // _BLOCK_STRIDE)
    window_counts = sort_keys.searchsorted(
        sort_keys + SIZE_TOLERANCE, side="right"
    ) - np.arange(len(sort_keys))
    spans = np.repeat(
        np.maximum.reduceat(window_counts, offsets[:-1]), np.diff(offsets)
    )
    by_span = np.argsort(-spans, kind="stable")
    return order[by_span], spans[by_span]


def _within_hamming_radius(
    sketches: np.ndarray, other_sketches: np.ndarray, radius: int
) -> np.ndarray:
    return (
        np.bitwise_count((sketches ^ other_sketches).view(np.uint64)).sum(
            axis=0, dtype=np.int32
        )
        <= radius
    )


def _cluster_sketches(
    sort_keys: np.ndarray, spans: np.ndarray, sketches: np.ndarray, radius: int
) -> np.ndarray:
    """Label each member with the first index in its connected component of similar sketches, within its block.

    Members must be in ``_sort_blocks_by_span`` order, with one column of ``sketches`` per member.
    """
    roots, start = np.arange(len(sort_keys)), 0
    for end in run_boundaries(sort_keys // _BLOCK_STRIDE)[1:]:
        if spans[start] <= _MAX_SMALL_SPAN:
            break
        roots[start:end] = start + _flood_fill(sketches[:, start:end], radius)
        start = end
    # Vectorize across all small blocks: compare each member with the one ``step`` positions after it.
    ascending_spans = spans[::-1].copy()
    for step in range(1, spans[start:].max(initial=0)):
        end = len(spans) - ascending_spans.searchsorted(step, side="right")
        is_similar = _within_hamming_radius(
            sketches[:, start : end - step], sketches[:, start + step : end], radius
        )
        left = start + np.flatnonzero(is_similar)
        left = left[
            (abs(sort_keys[left + step] - sort_keys[left]) <= SIZE_TOLERANCE)
            & (roots[left] != roots[left + step])
        ]
        if len(left):
            roots[:end] = label_components(end, roots[left], roots[left + step])[
                roots[:end]
            ]
    return roots


def _flood_fill(sketches: np.ndarray, radius: int) -> np.ndarray:
    """Cluster one large block by breadth-first search. Visited members are not compared with each other."""
    roots = np.arange(sketches.shape[1])
    unvisited = roots.copy()
    unvisited_sketches = sketches
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        unvisited_sketches = unvisited_sketches[:, 1:]
        while len(frontier) and len(unvisited):
            batch_size = _PAIRS_PER_BATCH // len(unvisited) + 1
            is_similar = _within_hamming_radius(
                sketches[:, frontier[:batch_size], None],
                unvisited_sketches[:, None],
                radius,
            ).any(axis=0)
            frontier = frontier[batch_size:]
            if is_similar.any():
                roots[unvisited[is_similar]] = root
                frontier = np.concatenate((frontier, unvisited[is_similar]))
                unvisited = unvisited[~is_similar]
                unvisited_sketches = unvisited_sketches.compress(~is_similar, axis=1)
    return roots
