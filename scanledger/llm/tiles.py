"""Skew-tolerant pairwise comparison within hash buckets.

Members are rows with a ``bucket`` and an ``id``. A tile is a set of members that one task compares in memory. A
normal-sized bucket is a single tile. An oversized bucket is split into blocks, with one tile for each pair of blocks
that must be compared. This covers every candidate pair without materializing the pairs as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName
from scanledger.llm.arrays import run_boundaries
from scanledger.operators.joins import size_aware_lookup_join
from scanledger.storage.workspace import materialize

# Expected number of sampled rows per block when detecting oversized buckets.
SAMPLES_PER_BLOCK = 32


def with_block_count(members: DataFrame, rows_per_block: int) -> DataFrame:
    """Add ``blocks``, the number of blocks of about ``rows_per_block`` members in each row's bucket.

    Bucket sizes are estimated from a sample, which only affects how the work is split.
    """
    fraction = min(1.0, SAMPLES_PER_BLOCK / rows_per_block)
    num_blocks = (
        ceil(count("*") / (fraction * rows_per_block)).cast("int").alias("blocks")
    )
    oversized_buckets = materialize(
        members.sample(fraction, seed=0)
        .groupBy("bucket")
        .agg(num_blocks)
        .filter(col("blocks") > 1)
    )
    return size_aware_lookup_join(members, oversized_buckets, "bucket", "left").fillna(
        {"blocks": 1}
    )


def block_index(group: ColumnOrName, num_blocks: ColumnOrName) -> Column:
    """Hash a member's ``group`` and ``id`` to a zero-based block index below ``num_blocks``."""
    return pmod(xxhash64(group, "id"), num_blocks).cast("int")


def replicate_to_tiles(
    members: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each member to every ``tile`` pairing its ``block`` with one of the first ``num_partner_blocks`` blocks.

    ``side`` is 0 when a block is paired with itself; otherwise it is -1 for one block of the tile and 1 for the other.
    """
    partner = col("_partner")
    tile = xxhash64("bucket", least(block, partner), greatest(block, partner))
    replicated = members.withColumn(
        "_partner", explode(sequence(lit(0), num_partner_blocks - 1))
    )
    return replicated.withColumns(
        {"tile": tile, "side": signum(block - partner).cast("tinyint")}
    ).drop("_partner")


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, where each tile's rows are contiguous.

    If tiles are numbered from 0, set ``tasks`` to distribute them round-robin across that many partitions.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            rows = batch if pending is None else pa.concat_batches([pending, batch])
            last_tile_start = run_boundaries(rows["tile"].to_numpy())[-2]
            if last_tile_start:
                yield compare(rows[:last_tile_start])
            pending = rows[last_tile_start:]
        if pending is not None:
            yield compare(pending)

    partitioned = (
        members.repartitionById(tasks, col("tile").cast("int"))
        if tasks
        else members.repartition("tile")
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(compare_batches, schema)


def iter_multi_member_tiles(batch: pa.RecordBatch) -> Iterator[slice]:
    """Yield a row slice for each tile in the batch that has more than one member."""
    boundaries = run_boundaries(batch["tile"].to_numpy()).tolist()
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end - start > 1
    )
