"""Separate the first occurrence of each line in a corpus from its duplicates.

An occurrence is four 64-bit integers: the line's ``id`` and its ``LINE_KEY``. Most lines are unique and do not need
their own row, so occurrences are shuffled as packed arrays. Each slice of texts is deduplicated map-side, shuffling
only its first occurrence of each line, which prevents skew from very common lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, pmod

from scanledger.llm.packs import (
    pack_by_partition,
    packed_bytes,
    estimate_task_count,
    tiled_schema,
    unpack_array,
)
from scanledger.llm.rows import DOCUMENT_KEY
from scanledger.llm.tiles import map_tiles
from scanledger.storage.workspace import materialize

LINE_KEY = (*DOCUMENT_KEY, "line")

_FIELD_NAMES = ("id", *LINE_KEY)
_FIELDS_DDL = ", ".join(f"{name} bigint" for name in _FIELD_NAMES)

OCCURRENCE_SCHEMA = f"firsts binary, repeats array<struct<{_FIELDS_DDL}>>"


def pack_occurrences(occurrences: np.ndarray) -> dict[str, pa.Array]:
    """Pack the occurrences from a slice of texts into a single ``OCCURRENCE_SCHEMA`` row."""
    first_seen, duplicates = _split_first_and_repeated(occurrences)
    duplicate_list = pa.ListArray.from_arrays(
        [0, len(duplicates)], _to_record_batch(duplicates).to_struct_array()
    )
    return {
        "firsts": pa.array([first_seen.tobytes()], pa.binary()),
        "repeats": duplicate_list,
    }


def split_occurrences(
    slices: DataFrame, lookup_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``pack_occurrences`` rows into first occurrences of ``lookup_ids`` and all duplicates."""
    n_tasks = estimate_task_count(slices.sparkSession, packed_bytes(slices, "firsts"))

    def partition_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_seen in map(_unpack_first_occurrences, batches):
            yield pack_by_partition(
                (first_seen[:, 0] % n_tasks).astype(np.min_scalar_type(n_tasks)),
                firsts=first_seen,
            )

    def flag_first_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        first_seen, duplicates = map(
            _to_record_batch,
            _split_first_and_repeated(_unpack_first_occurrences(batch)),
        )
        rows = pa.concat_batches(
            [duplicates, first_seen.filter(pc.is_in(first_seen["id"], batch["id"]))]
        )
        return rows.append_column(
            "is_first", pa.array(np.arange(len(rows)) >= len(duplicates))
        )

    tiled = (
        slices.select("firsts")
        .coalesce(n_tasks)
        .mapInArrow(partition_by_id, tiled_schema("firsts"))
    )
    combined = tiled.unionByName(
        lookup_ids.select(pmod("id", n_tasks).alias("tile"), "id"),
        allowMissingColumns=True,
    )
    flagged = materialize(
        map_tiles(
            combined,
            flag_first_occurrences,
            f"{_FIELDS_DDL}, is_first boolean",
            n_tasks,
        )
    )
    all_duplicates = (
        flagged.filter(~col("is_first"))
        .drop("is_first")
        .unionByName(slices.select(inline("repeats")))
    )
    return flagged.filter("is_first").drop("is_first"), all_duplicates


def _unpack_first_occurrences(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_array(batch["firsts"], np.int64).reshape(-1, len(_FIELD_NAMES))


def _to_record_batch(occurrences: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(_FIELD_NAMES, occurrences.T.copy())))


def _split_first_and_repeated(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's first occurrence and those with later line keys. Copies of a document share line keys."""
    ids = pa.array(occurrences[:, 0]).dictionary_encode()
    first_seen = np.full(
        (len(_FIELD_NAMES), len(ids.dictionary)), np.iinfo(np.int64).max
    )
    group_idx = ids.indices.to_numpy()
    is_first = np.ones(len(ids), bool)
    for min_values, values in zip(first_seen, occurrences.T):
        np.minimum.at(min_values, group_idx[is_first], values[is_first])
        is_first &= values == min_values[group_idx]
    return first_seen.T, occurrences[~is_first]
