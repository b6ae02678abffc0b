"""Packed arrays: many small items in one binary value, so that Spark stores and shuffles them as a single row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from scanledger.llm.arrays import run_boundaries

# Packed hashes rarely repeat and are never filtered on, so compression and column statistics only add overhead.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

_TASK_BYTES = 32 * 1024**2


def packed_schema(*column_names: str) -> str:
    """Return a DDL schema with one binary column per name."""
    return ", ".join(f"{name} binary" for name in column_names)


def tiled_schema(*column_names: str) -> str:
    """Return a DDL schema with a ``tile`` partition key followed by the packed columns."""
    return f"tile bigint, {packed_schema(*column_names)}"


def packed_bytes(df: DataFrame, column_name: str) -> int:
    """Return the total size of a packed column in bytes."""
    return df.agg(F.sum(octet_length(column_name))).first()[0] or 0


def estimate_task_count(spark: SparkSession, shuffle_bytes: int) -> int:
    """Estimate the number of tasks needed to use every core and keep the data per task small."""
    return max(spark.sparkContext.defaultParallelism, shuffle_bytes // _TASK_BYTES)


def pack_array(rows: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive boundaries into one binary value."""
    offsets = (boundaries * rows[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(rows)],
    )


def unpack_array(packed: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    """Return a zero-copy NumPy view of consecutive binary values. Nulls contribute no elements."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], dtype)


def hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash 32-bit or 64-bit ``keys`` to partition ids in ``range(n_partitions)``."""
    keys32 = keys if keys.itemsize == 4 else ((keys >> 32) + keys).astype(np.uint32)
    hashes = keys32.view(np.uint32) * np.uint32(0x9E3779B1) >> 1
    return (hashes // (2**31 // n_partitions + 1)).astype(
        np.min_scalar_type(n_partitions)
    )


def pack_by_partition(
    partition_ids: np.ndarray, tile_offset: int = 0, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per distinct partition id, with that id plus ``tile_offset`` as its ``tile``."""
    order = np.argsort(partition_ids, kind="stable")
    boundaries = np.unique(run_boundaries(partition_ids.take(order)))
    packed = {
        name: pack_array(values.take(order, axis=0), boundaries)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"tile": partition_ids[order[boundaries[:-1]]].astype(np.int64) + tile_offset}
        | packed
    )
