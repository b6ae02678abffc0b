"""Tests for LSH candidate search on packed signatures, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from scanledger.llm.arrays import mix64, label_components
from scanledger.llm.bands import (
    MAX_ITEM_SIZE,
    SIZE_TOLERANCE,
    pack_signatures,
    find_lsh_candidates,
)
from scanledger.settings import PASS_BYTES


def test_components_match_brute_force_for_small_and_large_buckets(spark):
    rng = np.random.default_rng(1)
    count = 1500
    radius = 44
    ids = np.arange(count)
    sketches = rng.integers(-(2**63), 2**63, (count, 2))
    keys = np.column_stack(
        [rng.integers(-bound, bound, count) for bound in (1, 10, 1000)]
    ).astype(np.int32)
    overlapping_slices = [slice(0, 1000), slice(0, 0), slice(700, count)]
    batches = [
        pa.table(pack_signatures(ids[sl], keys[sl], sketches[sl]))
        for sl in overlapping_slices
    ]
    candidates = find_lsh_candidates(
        spark.createDataFrame(pa.concat_tables(batches)), 3, radius, block_rows=512
    ).collect()

    within_radius = (
        np.bitwise_count((sketches[:, None] ^ sketches).view(np.uint64)).sum(axis=2)
        <= radius
    )
    left, right = np.nonzero(
        within_radius & (keys[:, None] == keys).any(axis=2) & (ids[:, None] != ids)
    )
    assert sorted(row.id for row in candidates) == sorted(set(left))
    assert 100 < len(candidates) < 1000
    assert all(row.sketch == sketches[row.id].tolist() for row in candidates)
    edges = np.array([(row.id, anchor) for row in candidates for anchor in row.anchors])
    assert (
        label_components(count, *edges.T) == label_components(count, left, right)
    ).all()


def get_shuffle_write_bytes(spark):
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_sketches_are_not_shuffled_to_singleton_buckets(spark):
    rng = np.random.default_rng(1)
    count = 5000
    num_bands = 40
    ids = rng.integers(-(2**63), 2**63, count)
    sketches = rng.integers(-(2**63), 2**63, (count, 9))
    keys = rng.integers(-(2**31), 2**31, (count, num_bands), np.int32)
    keys[1, 17], sketches[1] = keys[0, 17], sketches[0]
    signatures_df = spark.createDataFrame(
        pa.table(pack_signatures(ids, keys, sketches))
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert {
        row.id
        for row in find_lsh_candidates(
            signatures_df, num_bands, 100, block_rows=512
        ).collect()
    } == set(ids[:2])
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < num_bands * sketches.nbytes / 3
    )


def test_candidates_require_sizes_within_tolerance(spark, configure):
    configure({PASS_BYTES.key: 0})
    rng = np.random.default_rng(1)
    count = 1500
    radius = 106
    ids = np.arange(count)
    sketches = rng.integers(-(2**63), 2**63, (count, 4))
    sizes = rng.integers(-20, 20, count) % (MAX_ITEM_SIZE + 1)
    keys = np.column_stack(
        [
            rng.integers(-bound, bound, count)
            for bound in (1, 2, 3, 5, 10, 30, 100, 1000)
        ]
    )
    overlapping_slices = [slice(0, 1000), slice(700, count)]
    batches = [
        pack_signatures(ids[sl], keys[sl].astype(np.int32), sketches[sl], sizes[sl])
        for sl in overlapping_slices
    ]
    candidates = find_lsh_candidates(
        spark.createDataFrame(pa.concat_tables(map(pa.table, batches))), 8, radius, 512
    ).collect()

    within_radius = (
        np.bitwise_count((sketches[:, None] ^ sketches).view(np.uint64)).sum(axis=2)
        <= radius
    )
    is_comparable = (keys[:, None] == keys).any(axis=2) & (
        abs(sizes[:, None] - sizes) <= SIZE_TOLERANCE
    )
    left, right = np.nonzero(within_radius & is_comparable & (ids[:, None] != ids))
    assert sorted(row.id for row in candidates) == sorted(set(left))
    assert 100 < len(candidates) < 1000
    edges = np.array([(row.id, anchor) for row in candidates for anchor in row.anchors])
    assert (
        label_components(count, *edges.T) == label_components(count, left, right)
    ).all()


def test_edge_count_is_bounded_when_bands_partition_a_cluster_differently(spark):
    rng = np.random.default_rng(1)
    count = 3000
    num_bands = 30
    ids = np.arange(count)
    keys = rng.integers(0, 20, (count, num_bands), np.int32)
    signatures_df = spark.createDataFrame(
        pa.table(pack_signatures(ids, keys, np.zeros((count, 1), np.int64)))
    )
    candidates = find_lsh_candidates(
        signatures_df, num_bands, 0, block_rows=512
    ).collect()
    edges = np.array([(row.id, anchor) for row in candidates for anchor in row.anchors])
    assert not label_components(count, *edges.T).any()
    assert len(edges) < 5 * count


def test_sketches_are_shuffled_once_when_items_collide_in_every_band(spark):
    rng = np.random.default_rng(1)
    num_pairs = 2500
    num_bands = 40
    ids = rng.integers(-(2**63), 2**63, 2 * num_pairs)
    sketches = rng.integers(-(2**63), 2**63, (2 * num_pairs, 9))
    keys = rng.integers(-(2**31), 2**31, (num_pairs, num_bands), np.int32).repeat(
        2, axis=0
    )
    sketches[1] = sketches[0]
    signatures_df = spark.createDataFrame(
        pa.table(pack_signatures(ids, keys, sketches))
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert {
        row.id
        for row in find_lsh_candidates(
            signatures_df, num_bands, 100, block_rows=512
        ).collect()
    } == set(ids[:2])
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < num_bands * sketches.nbytes / 3
    )


def test_tag_collisions_do_not_drop_edges(spark):
    id_pool = np.arange(400_000)
    tags = mix64(id_pool).astype(np.uint32)
    order = np.argsort(tags)
    collisions = np.flatnonzero(np.diff(tags[order]) == 0)
    colliding_ids = np.concatenate((order[collisions], order[collisions + 1]))
    ids = np.concatenate((colliding_ids, colliding_ids + len(id_pool)))
    pair_ids = np.tile(colliding_ids, 2)[:, None]
    signatures_df = spark.createDataFrame(
        pa.table(pack_signatures(ids, pair_ids.astype(np.int32), pair_ids))
    )
    candidates = find_lsh_candidates(signatures_df, 1, 0, block_rows=512).collect()
    assert len(collisions) > 5
    assert {row.id: row.anchors for row in candidates} == dict(
        zip(ids.tolist(), pair_ids.tolist())
    )
