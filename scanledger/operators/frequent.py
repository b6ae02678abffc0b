"""Single-pass detection of frequent values (heavy hitters) without shuffling the long tail of rare values."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from scanledger.storage.workspace import materialize


def find_frequent_values(
    df: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Return a string column's frequent non-null values, with ``count_estimate`` and the exact ``total_rows`` (N).

    Uses lossy counting (Manku and Motwani, 2002) with Arrow batches as buckets: a batch emits a value only if its
    share of the batch exceeds ``error``. Estimates therefore undercount by at most ``error * N`` and never
    overcount. Every value in over ``support * N`` rows is returned, and none in under ``(support - error) * N``.
    """
    if not 0 <= error < support:
        raise ValueError(
            f"error must be at least 0 and below the support {support}, got {error}"
        )

    def count_values_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(pc.value_counts(batch.column(0)))
            yield counts.filter(pc.greater(counts["counts"], error * batch.num_rows))
            # Emit the batch size in a sentinel row with a null value.
            yield pa.record_batch([[None], [batch.num_rows]], schema=counts.schema)

    non_null_values = df.select(column).filter(col(column).isNotNull())
    counts = non_null_values.mapInArrow(
        count_values_per_batch, "values string, counts bigint"
    ).toDF(column, "count_estimate")
    estimates = materialize(
        counts.groupBy(column).agg(F.sum("count_estimate").alias("count_estimate"))
    )
    total_rows = estimates.filter(isnull(column)).select("count_estimate").scalar()
    is_frequent = col("count_estimate") > (support - error) * col("total_rows")
    return (
        estimates.filter(isnotnull(column))
        .withColumn("total_rows", total_rows)
        .filter(is_frequent)
    )
