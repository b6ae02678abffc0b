"""Detect hot keys with too many rows for one task, such as the placeholder patient or a heavily duplicated row.

Hot keys are detected from a small random sample. The sample only affects the query plan, never the results.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from scanledger.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TASK_ROWS

# Expected sample count for a key with ``HOT_KEY_ROWS`` rows; determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 25
# An eighth of the rows is too much for one task, even in a session with fewer shuffle partitions.
_MIN_PARTITION_SHARES = 8
# Caps the number of keys collected to the driver for being too large for one task.
_MAX_OVERSIZED_KEYS = 2048
# Number of duplicates of one row that a task expands at a time.
_COPIES_PER_CHUNK = 1000

COPY_COUNT_COL = "_copies"
COPY_INDEX_COL = "_copy"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``, with estimated row counts by key hash. Falsy if there are none.

    ``table_rows`` is the estimated row count across all keys, hot or not, if the whole table was sampled.
    """

    columns: Sequence[str]
    rows_by_hash: Mapping[int, float]
    table_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key; never null."""
        return _key_hash(self.columns).isin(list(self.rows_by_hash))

    @property
    def total_rows(self) -> float:
        """The estimated row count across all hot keys."""
        return sum(self.rows_by_hash.values())


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], most_rows: float = math.inf
) -> HotKeys:
    """Find the keys whose row count exceeds both ``HOT_KEY_ROWS`` and one shuffle partition's share of all rows.

    There are therefore fewer such keys than partitions. This triggers a job that reads only the key ``columns``;
    materialize ``df`` first if it is expensive to compute.

    Keys with over ``most_rows`` rows need not exceed a partition's share; the largest few thousand are returned.
    """
    spark = df.sparkSession
    fraction = _SAMPLES_PER_HOT_KEY / max(HOT_KEY_ROWS.of(spark), _SAMPLES_PER_HOT_KEY)
    num_partitions = max(SHUFFLE_PARTITIONS.of(spark), _MIN_PARTITION_SHARES)
    sample = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .select(_key_hash(columns).alias("key_hash"))
    )
    # The rollup row with a null hash is the grand total, so it always sorts first.
    sorted_counts = (
        sample.rollup("key_hash")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key_hash"))
    )
    sample_counts = dict(
        sorted_counts.limit(max(num_partitions, _MAX_OVERSIZED_KEYS) + 1).collect()
    )
    sample_size = sample_counts.pop(None, 0)
    threshold = max(
        _SAMPLES_PER_HOT_KEY, min(sample_size / num_partitions, most_rows * fraction)
    )
    rows_by_hash = {
        key_hash: count / fraction
        for key_hash, count in sample_counts.items()
        if count > threshold
    }
    hot_keys = HotKeys(columns, rows_by_hash, sample_size / fraction)
    if hot_keys:
        _log.info(
            "spreading %d hot keys of %s with about %d rows",
            len(hot_keys.rows_by_hash),
            columns,
            hot_keys.total_rows,
        )
    return hot_keys


def repartition_by_row_count(
    df: DataFrame, estimated_rows: float, *key_cols: str
) -> DataFrame:
    """Repartition ``df`` by ``key_cols``, targeting at most about ``TASK_ROWS`` rows per task.

    The session's partition count is fixed, and adaptive execution coalesces partitions by compressed size, down to one
    per core. Narrow rows take many times that size in a hash table or a sort, so large inputs get an explicit count.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(estimated_rows / TASK_ROWS.of(spark))
    if num_partitions <= min(
        SHUFFLE_PARTITIONS.of(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*key_cols)
    return df.repartition(num_partitions, *key_cols)


def apply_per_key(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, whose groupings and windows must all include ``key``, with as few shuffles as skew allows.

    Non-hot keys are shuffled once and reuse that partitioning for every step. Hot keys skip this repartition, so
    each step partially aggregates before it shuffles and distributes them by its own, finer-grained key.
    """
    hot_keys = find_hot_keys(df, [key])
    non_hot_result = transform(
        repartition_by_row_count(df.filter(~hot_keys.matches), hot_keys.table_rows, key)
    )
    return (
        non_hot_result.unionByName(transform(df.filter(hot_keys.matches)))
        if hot_keys
        else non_hot_result
    )


def collapse_duplicates(df: DataFrame, is_hot: Column) -> DataFrame:
    """Collapse identical rows matching ``is_hot`` before any shuffle; add each row's count as ``COPY_COUNT_COL``."""
    collapsed = (
        df.filter(is_hot).groupBy(*df.columns).agg(F.count("*").alias(COPY_COUNT_COL))
    )
    return df.filter(~is_hot).withColumn(COPY_COUNT_COL, lit(1)).unionByName(collapsed)


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``COPY_COUNT_COL`` times, spread across all tasks and indexed from 0 in ``COPY_INDEX_COL``."""
    last_index = col(COPY_COUNT_COL) - 1
    chunk_start = col(COPY_INDEX_COL)
    chunks = df.filter(last_index > 0).withColumn(
        COPY_INDEX_COL, explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession))
    copy_indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        df.filter(last_index == 0)
        .withColumn(COPY_INDEX_COL, lit(0))
        .unionByName(repartitioned.withColumn(COPY_INDEX_COL, explode(copy_indices)))
    )


def _key_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*columns)
