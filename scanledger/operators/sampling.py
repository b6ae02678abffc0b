"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows without replacement; add n as ``stratum_size``.

    Each row's unique ``key`` is hashed with the seed and the lowest hashes are selected, so the sample is
    deterministic, including across task retries. To avoid sorting a whole stratum, rows are counted per band of
    hash values, and only the bands that contain selected rows are ranked, each independently.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    row_hash = xxhash64(lit(seed).cast("bigint"), key)
    hashed = df.withColumns(
        {
            "_stratum": struct(*strata),
            "_ticket": row_hash,
            "_band": shiftright(row_hash, 64 - _BAND_BITS),
        }
    )

    band_window = Window.partitionBy("_stratum").orderBy("_band")
    stratum_size = F.sum("count").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_count = F.sum("count").over(band_window) - col("count")
    selected_bands = (
        hashed.groupBy("_stratum", "_band")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "_places": ceil(stratum_size / one_in) - preceding_count,
            }
        )
        .filter(col("_places") > 0)
        .drop("count")
    )

    rank = row_number().over(
        Window.partitionBy("_stratum", "_band").orderBy("_ticket", key)
    )
    ranked = hashed.join(selected_bands, ["_stratum", "_band"]).withColumn(
        "_rank", rank
    )
    return ranked.filter(col("_rank") <= col("_places")).select(
        *df.columns, "stratum_size"
    )
