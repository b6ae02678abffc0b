"""Helpers for pass-through columns, document keys and row numbering within large groups."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, xxhash64

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.operators.joins import lookup_join_with_counts, lookup_join
from scanledger.operators.skew import (
    COPY_COUNT_COL,
    COPY_INDEX_COL,
    HotKeys,
    collapse_duplicates,
    expand_duplicates,
    find_hot_keys,
)
from scanledger.settings import SHUFFLE_PARTITIONS

DOCUMENT_KEY = ("doc_rank", "text_hash")

_COLUMN_PREFIX = "row:"
_NULL_ID_RANK = 2**63 - 1
# Buckets are hash-partitioned, so each partition needs several for the load to even out.
_BUCKETS_PER_PARTITION = 4


def prefix_columns(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Rename the columns of ``rows`` to ``row:<name>`` to avoid collisions with internal names, and add ``columns``."""
    input_cols = [
        col(f"`{name.replace('`', '``')}`").alias(_prefixed_name(name))
        for name in rows.columns
    ]
    return rows.select(
        *input_cols, *[as_column(value).alias(name) for name, value in columns.items()]
    )


def restore_columns(
    prefixed: DataFrame, *names: str, **columns: ColumnOrName
) -> DataFrame:
    """Select the prefixed columns under their original names, then add or overwrite ``names`` and ``columns``."""
    result_cols = {
        name: as_column(value).alias(name)
        for name, value in (dict(zip(names, names)) | columns).items()
    }
    original_names = {
        column: unquote(column[len(_COLUMN_PREFIX) :])
        for column in prefixed.columns
        if column.startswith(_COLUMN_PREFIX)
    }
    restored_cols = [
        result_cols.pop(name.lower(), col(column).alias(name))
        for column, name in original_names.items()
    ]
    return prefixed.select(*restored_cols, *result_cols.values())


def document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify a document even if its id is null or duplicated.

    The key sorts by ``doc_id``, nulls last.
    """
    return {
        "doc_rank": coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK)),
        "text_hash": xxhash64("text"),
    }


def join_documents(
    rows: DataFrame, results: DataFrame, materialized_keys: DataFrame
) -> DataFrame:
    """Left join ``results``, unique per ``DOCUMENT_KEY``, to ``rows``. ``materialized_keys`` holds each row's key."""
    key_counts = materialized_keys.groupBy(*DOCUMENT_KEY).count()
    return lookup_join_with_counts(
        rows, results, *DOCUMENT_KEY, counts=key_counts, how="left"
    )


def with_group_minimum(
    items: DataFrame, components: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` in each item's component, or its own value if it has none."""
    members = components.join(items.select("id", value_col), "id")
    min_by_component = members.groupBy("component").agg(
        F.min(value_col).alias(output_col)
    )
    min_by_id = lookup_join(components, min_by_component, "component").select(
        "id", output_col
    )
    return items.join(min_by_id, "id", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )


def with_positions(rows: DataFrame, group_col: str, hash_col: str) -> DataFrame:
    """Add a zero-based ``position`` within each ``group_col`` (must be non-null), ordered by the 64-bit ``hash_col``.

    To avoid sending a whole group to one task, groups are split into even buckets by the leading bits of the hash.
    Each bucket is numbered independently and offset by a prefix sum of bucket sizes. Scans ``rows`` more than once.
    """
    bucket_bits = (
        _BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(rows.sparkSession)
    ).bit_length()
    bucketed = rows.withColumn("_lane", shiftright(hash_col, 64 - bucket_bits))
    bucket_sizes = bucketed.groupBy(group_col, "_lane").agg(count("*").alias("_rows"))
    offsets = bucket_sizes.select(
        group_col,
        "_lane",
        _exclusive_running_sum("_rows", [group_col], ["_lane"]).alias("_offset"),
    )
    numbered = _with_offset_positions(
        bucketed,
        offsets,
        [group_col, "_lane"],
        hash_col,
        find_hot_keys(rows, [hash_col]),
    )
    return numbered.select(*rows.columns, "position")


def join_positions(
    rows: DataFrame, materialized_keys: DataFrame, group_col: str, hash_col: str
) -> DataFrame:
    """Add ``group_col`` and ``position`` (see ``with_positions``) to wide ``rows``, shuffling them only once.

    ``materialized_keys`` has one row per input row: its group and the columns that determine it, including ``hash_col``.
    """
    join_keys = materialized_keys.drop(group_col).columns
    offsets = (
        with_positions(materialized_keys, group_col, hash_col)
        .groupBy(group_col, *join_keys)
        .agg(F.min("position").alias("_offset"))
    )
    numbered = _with_offset_positions(
        rows, offsets, join_keys, hash_col, find_hot_keys(materialized_keys, [hash_col])
    )
    return numbered.select(*rows.columns, group_col, "position")


def _with_offset_positions(
    rows: DataFrame,
    offsets: DataFrame,
    join_keys: list[str],
    hash_col: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``position``, numbering the rows of each join key in ``hash_col`` order from that key's ``_offset``."""
    counted = (
        collapse_duplicates(rows, hot_keys.matches)
        if hot_keys
        else rows.withColumn(COPY_COUNT_COL, lit(1))
    )
    position = col("_offset") + _exclusive_running_sum(
        COPY_COUNT_COL, join_keys, [hash_col, COPY_COUNT_COL]
    )
    numbered = counted.join(offsets.hint("shuffle_hash"), join_keys).withColumn(
        "position", position
    )
    return (
        expand_duplicates(numbered).withColumn(
            "position", col("position") + col(COPY_INDEX_COL)
        )
        if hot_keys
        else numbered
    )


def _prefixed_name(name: str) -> str:
    return _COLUMN_PREFIX + quote(name).replace(".", "%2E")


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)
