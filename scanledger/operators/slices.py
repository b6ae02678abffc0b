"""Range-partition the ordered rows of hot keys into consecutive slices that each fit in one task.

The boundaries are sampled rows. They are computed once, so every scan and task retry assigns a row to the same
slice, whereas ``repartitionByRange`` would resample them each time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from scanledger.operators.skew import HotKeys
from scanledger.settings import SHUFFLE_PARTITIONS, TASK_ROWS

SLICE_COL = "_slice"
FIRST_SLICE_COL = "_first_slice"

# Slices are hash-partitioned, so several per partition are needed to balance the load.
_SLICES_PER_PARTITION = 16
# A sort position sampled this many times holds about half a partition's share of the hot rows.
_HOT_POSITION_MIN_SAMPLES = _SLICES_PER_PARTITION // 2
# Caps the data that is collected and broadcast: the boundaries, and later one row per slice.
_MAX_BOUNDARIES = 2**16


@dataclass(frozen=True)
class SliceBoundaries:
    """The slice boundaries (``borders``) of each ``hot`` key, sorted by the ``order`` columns.

    ``floods`` holds the hot positions: combinations of key and sort values with too many tied rows for one task.
    No boundary can split them.
    """

    hot: HotKeys
    order: Sequence[str]
    borders: DataFrame
    most_borders: int
    floods: HotKeys

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COL``, increasing in sort order, and the key's ``FIRST_SLICE_COL``; both -1 for non-hot keys."""
        keyed = df.withColumn("_key", when(self.hot.matches, struct(*self.hot.columns)))

        # Binary search for the number of boundaries below the row, one step per bit.
        joined = keyed.join(broadcast(self.borders), "_key", "left").withColumn(
            "_below", lit(0)
        )
        for bit in reversed(range(self.most_borders.bit_length())):
            is_above_boundary = get(
                "_borders", col("_below") + (2**bit - 1)
            ) < struct(*self.order)
            joined = joined.withColumn(
                "_below", col("_below") + when(is_above_boundary, 2**bit).otherwise(0)
            )

        first_slice = coalesce(FIRST_SLICE_COL, lit(-1))
        slice_id = first_slice + col("_below")
        return joined.select(
            *df.columns, first_slice.alias(FIRST_SLICE_COL), slice_id.alias(SLICE_COL)
        )


def sample_slice_boundaries(
    df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> SliceBoundaries | None:
    """Sample slice boundaries for the hot keys. Return ``None`` if there are no hot keys or the sample is empty."""
    if not hot_keys:
        return None
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(df.sparkSession),
        hot_keys.total_rows / TASK_ROWS.of(df.sparkSession),
    )
    target_sample_size = min(
        _SLICES_PER_PARTITION * num_partitions, _MAX_BOUNDARIES // 2
    )
    fraction = min(1.0, target_sample_size / hot_keys.total_rows)
    sample = df.filter(hot_keys.matches).sample(fraction, seed=1).limit(_MAX_BOUNDARIES)
    position_hash = xxhash64(*hot_keys.columns, *order_cols).alias("hash")
    by_position = sample.groupBy(
        struct(*hot_keys.columns).alias("_key"),
        struct(*order_cols).alias("position"),
        position_hash,
    )
    boundaries_per_key = (
        by_position.count()
        .groupBy("_key")
        .agg(
            sort_array(collect_list("position")).alias("_borders"),
            F.count("*").alias("_distinct"),
            collect_list(
                when(col("count") >= _HOT_POSITION_MIN_SAMPLES, struct("hash", "count"))
            ).alias("_floods"),
        )
    )
    arrow_table = boundaries_per_key.toArrow()
    boundary_counts = arrow_table["_distinct"].to_pylist()
    if not boundary_counts:
        return None
    first_slices = pa.array(
        [0, *accumulate(count + 1 for count in boundary_counts[:-1])], pa.int32()
    )
    # Without an explicit schema, Spark would interpret naive timestamps in the session time zone.
    schema = StructType(
        [*boundaries_per_key.schema, StructField(FIRST_SLICE_COL, IntegerType())]
    )
    boundaries = df.sparkSession.createDataFrame(
        arrow_table.append_column(FIRST_SLICE_COL, first_slices), schema
    )
    hot_positions = {
        position["hash"]: position["count"] / fraction
        for position in chain(*arrow_table["_floods"].to_pylist())
    }
    return SliceBoundaries(
        hot_keys,
        order_cols,
        boundaries,
        max(boundary_counts),
        HotKeys([*hot_keys.columns, *order_cols], hot_positions),
    )
