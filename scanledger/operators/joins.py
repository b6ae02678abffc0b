"""Skew-safe joins for tables in which a single key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. It also
detects skew by compressed size, which misses heavily duplicated rows. These joins do not rely on AQE. The join key
must have the same type on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from scanledger.operators.skew import HotKeys, find_hot_keys
from scanledger.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS

# Estimated size of a value in a broadcast hash table, excluding string contents.
_BYTES_PER_VALUE = 16
# Maximum number of ids in an IN filter pushed down to a scan.
_MAX_IN_LIST_IDS = 10_000


@dataclass(frozen=True)
class TableStats:
    """A table's row count, whether it is small enough to broadcast, and the min and max of its ``key``."""

    rows: int
    fits_broadcast: bool
    key: str
    lowest: int | None
    highest: int | None

    def in_range(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this key range. If ids increase over time, this lets the scan skip older files."""
        return df.filter(col(self.key).between(self.lowest, self.highest))


def compute_table_stats(df: DataFrame, key: str) -> TableStats:
    """Compute stats for ``df``, checking its estimated size against ``BROADCAST_BYTES``. The schema must be flat."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_BYTES_PER_VALUE * len(df.columns)))
    row_count, total_bytes, min_key, max_key = df.agg(
        count("*"), F.sum(row_bytes), F.min(key), F.max(key)
    ).first()
    return TableStats(
        row_count,
        (total_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession),
        key,
        min_key,
        max_key,
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``df`` rows whose ``key`` occurs in ``keys_df``, without shuffling ``df``.

    If the keys are small enough to broadcast, a semi join filters exactly. Otherwise only a key range filter is
    applied, and the downstream join removes the remaining unmatched rows.
    """
    ids = keys_df.select(key)
    stats = compute_table_stats(ids, key)
    if not stats.fits_broadcast:
        return stats.in_range(df)
    return stats.in_range(df).join(broadcast(ids), key, "left_semi").select(*df.columns)


def prefilter_by_id_list(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like ``prefilter_by_keys``, for the few integer ids of a micro-batch. Other key types leave ``df`` unchanged.

    The ids are pushed down as an IN filter, so Parquet skips row groups and pages whose range contains none of them.
    """
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        return df
    ids = keys_df.select(key).dropna().distinct().take(_MAX_IN_LIST_IDS + 1)
    if len(ids) > _MAX_IN_LIST_IDS:
        return prefilter_by_keys(df, keys_df, key)
    return df.filter(
        f"`{key}` IN ({', '.join(f'{row[0]}L' for row in ids)})" if ids else "false"
    )


def skew_safe_inner_join(
    left: DataFrame, right: DataFrame, key: str, left_stats: TableStats | None = None
) -> DataFrame:
    """Inner join two DataFrames, either of which may be skewed on the join key.

    If ``left_stats`` shows that ``left`` is small, it is broadcast to avoid shuffling ``right``. Otherwise hot keys
    are salted across all partitions, and the matching rows on the other side are replicated for each salt.
    """
    if left_stats is not None:
        right = left_stats.in_range(right)
        if left_stats.fits_broadcast:
            return broadcast(left).join(right, key)

    left_hot_keys = find_hot_keys(left, [key])
    right_hot_keys = find_hot_keys(right, [key])
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, key)

    num_salts = SHUFFLE_PARTITIONS.of(left.sparkSession)
    # Salt by input partition id: it is all that distinguishes duplicate rows, and it is stable across task retries.
    partition_salt = array(spark_partition_id() % num_salts)
    all_salts = sequence(lit(0), lit(num_salts - 1))
    no_salt = array(lit(0))
    left_salts = (
        when(left_hot_keys.matches, partition_salt)
        .when(right_hot_keys.matches, all_salts)
        .otherwise(no_salt)
    )
    right_salts = (
        when(left_hot_keys.matches, all_salts)
        .when(right_hot_keys.matches, partition_salt)
        .otherwise(no_salt)
    )
    salted_left = left.withColumn("_salt", explode(left_salts))
    salted_right = right.withColumn("_salt", explode(right_salts))
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    *key: str,
    how: str = "inner",
    once_per: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` (``inner``, ``left`` or ``left_semi``) to a ``lookup`` table that is unique on the join key.

    Non-hot keys use a shuffle join. Hot keys use a broadcast join with one lookup row per key, and ``find_hot_keys``
    bounds their number. ``once_per`` names the id column of ``df`` to deduplicate on, together with the join key.
    For non-hot keys, deduplication reuses the join's shuffle. Pass precomputed ``hot`` keys to skip
    sampling ``df``.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    non_hot_rows = df.filter(~hot.matches)
    hot_rows = df.filter(hot.matches)
    if once_per is not None:
        non_hot_rows = non_hot_rows.repartition(*key).dropDuplicates([*key, once_per])
        hot_rows = hot_rows.dropDuplicates([*key, once_per])
    joined = non_hot_rows.join(lookup, list(key), how)
    if not hot:
        return joined
    return joined.unionByName(
        hot_rows.join(broadcast(lookup.filter(hot.matches)), list(key), how)
    )


def size_aware_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialized ``lookup`` if it is small enough, otherwise fall back to ``lookup_join``."""
    if compute_table_stats(lookup, key).fits_broadcast:
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, key, how=how)


def lookup_join_with_counts(
    df: DataFrame, lookup: DataFrame, *key: str, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, for a ``df`` that is expensive to scan, using its per-key row ``count`` from ``counts``.

    ``df`` is scanned once and never sampled. Each hot key is salted in proportion to its row count, and its lookup
    row is replicated for each salt. The hot keys are broadcast, as there are fewer than two per shuffle partition.
    """
    rows_per_salt = greatest(
        F.sum("count") / (2 * SHUFFLE_PARTITIONS.of(df.sparkSession)), lit(1.0)
    )
    salt_counts = counts.select(
        *key, ceil(col("count") / counts.agg(rows_per_salt).first()[0]).alias("_salts")
    )
    hot_keys = broadcast(salt_counts.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(key), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(df, spark_partition_id() % num_salts)
        .join(replicated_lookup, [*key, "_salt"], how)
        .drop("_salt")
    )
