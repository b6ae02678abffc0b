"""Size-balanced sharding of indivisible groups using the Karmarkar-Karp (1982) largest differencing method.

Each item starts as a partial partition with that item in one shard. The two partial partitions with the largest spread
are merged repeatedly, pairing the largest shard of one with the smallest of the other, until only one remains.

To scale to any number of groups, items are hashed into bins and each task partitions one bin. The resulting subsets
become the items of the next level, reducing the item count by a factor of 100. A few bins pass through unchanged so
that the final level still has small items to offset the imbalance left by large ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName
from scanledger.llm.rows import join_positions, prefix_columns, restore_columns
from scanledger.operators.joins import lookup_join_with_counts
from scanledger.storage.workspace import materialize

# Per-document storage overhead for the id and length fields.
RECORD_OVERHEAD_BYTES = 16

# Number of bins in the second-to-last level, and number of bins per level that pass through unchanged.
_FINAL_BINS = 256
_UNCHANGED_BINS = 8
# Approximate number of items per shard in each bin.
_ITEMS_PER_SUBSET = 100


def document_size(text: ColumnOrName = "text") -> Column:
    """Return a document's stored size in bytes: its UTF-8 text length (0 if null) plus the record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: ColumnOrName = "text",
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a ``slot`` within it (consecutive from 0, randomly ordered by ``seed``).

    Rows with the same ``group`` share a shard. Shards are balanced on total ``size`` (default ``document_size``) using
    the differencing method. A group larger than the target shard size gets its own shard. Shards and slots are
    computed from hashes and sizes only, so the full rows are shuffled once and never materialized.

    Null is treated as a regular group, and null or negative sizes count as 0. There is no limit on text length. Ties
    are broken by hash, so the result is independent of row order. Duplicate rows and rows with a null id each get a
    slot. Other columns pass through unless an output column has the same name. Some shards are empty if there are
    fewer groups than shards. Empty input produces empty output.
    """
    rows = prefix_columns(
        docs,
        item=xxhash64(group),
        size=greatest(document_size() if size is None else size, lit(0)).cast("bigint"),
        draw=xxhash64(lit(seed), "doc_id", group),
    )
    keys = materialize(rows.select("item", "draw", "size"))
    groups = materialize(
        keys.groupBy("item").agg(F.sum("size").alias("size"), count("*").alias("count"))
    )
    sharded = lookup_join_with_counts(
        keys.drop("size"),
        balance_items(groups.drop("count"), num_shards),
        "item",
        counts=groups,
    )
    return restore_columns(
        join_positions(rows, materialize(sharded), "shard", "draw"),
        "size",
        "shard",
        slot="position",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def balance_items(items: DataFrame, num_shards: int) -> DataFrame:
    """Assign each item a ``shard``. ``items`` must be materialized, with a unique bigint ``item`` and its ``size``."""
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    num_bins = max(
        math.ceil(items.count() / (_ITEMS_PER_SUBSET * num_shards)), _FINAL_BINS
    )
    subsets = _partition_bins(
        items.withColumn("bin", pmod(xxhash64("item"), lit(num_bins))), num_shards
    )
    bundle_id = when(col("bin") < _UNCHANGED_BINS, col("item")).otherwise(
        xxhash64(lit(num_bins), "bin", "shard")
    )
    members = materialize(subsets.select("item", "size", bundle_id.alias("bundle")))

    bundles = members.groupBy(col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    if num_bins > _FINAL_BINS:
        assignments = balance_items(materialize(bundles), num_shards)
    else:
        assignments = _partition_bins(
            bundles.withColumn("bin", lit(0).cast("bigint")), num_shards
        )
    bundle_shards = assignments.select(col("item").alias("bundle"), "shard")
    return members.join(bundle_shards, "bundle").select("item", "shard")


def largest_differencing(sizes: Sequence[int], num_shards: int) -> np.ndarray:
    """Return a shard id for each size. Shard 0 is the largest, and ties in spread go to the earlier partition."""
    # A partial partition is a list of non-empty (sum, members) subsets, sorted by descending sum.
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Pairing in reverse order matches each side's largest subsets with empty ones, so only the smallest are merged.
        overlap = max(len(left) + len(right) - num_shards, 0)
        merged = map(
            _merge_subsets,
            left[len(left) - overlap :],
            reversed(right[len(right) - overlap :]),
        )
        subsets = [
            *left[: len(left) - overlap],
            *right[: len(right) - overlap],
            *merged,
        ]
        subsets.sort(key=itemgetter(0), reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == num_shards else 0
        heapq.heappush(heap, (min_sum - subsets[0][0], index, subsets))

    shard_ids = np.zeros(len(sizes), np.int32)
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        shard_ids[members] = shard
    return shard_ids


def _merge_subsets(
    one: tuple[int, list[int]], other: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    return one[0] + other[0], one[1] + other[1]


def _partition_bins(items: DataFrame, num_shards: int) -> DataFrame:
    def partition_bin(members: pa.Table) -> pa.Table:
        members = members.sort_by("item")
        return members.append_column(
            "shard", [largest_differencing(members["size"].to_pylist(), num_shards)]
        )

    return items.groupBy("bin").applyInArrow(
        partition_bin, "item bigint, size bigint, bin bigint, shard int"
    )
