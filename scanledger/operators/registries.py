"""Name lookups against the physician and location registries.

The joins have no broadcast hint. Spark broadcasts a registry automatically while its size is under
``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffle join if it ever exceeds that.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit


class RegistryKeyError(ValueError):
    """Raised when a registry has a null or duplicate id, which would drop or duplicate rows in a join."""


def require_unique_ids(registries: Mapping[str, DataFrame]) -> None:
    """Raise ``RegistryKeyError`` on a null or duplicate id. ``registries`` is keyed by id column name."""
    id_dfs = [
        df.select(lit(id_col).alias("key"), col(id_col).alias("id"))
        for id_col, df in registries.items()
    ]
    id_counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("key", "id")
        .agg(count("*").alias("rows"))
    )
    violation = id_counts.filter((col("rows") > 1) | col("id").isNull()).first()
    if violation is not None:
        reason = (
            "is null"
            if violation.id is None
            else f"{violation.id} occurs {violation.rows} times"
        )
        raise RegistryKeyError(f"{violation.key} {reason}")


def with_physician_name(rows: DataFrame, physicians: DataFrame) -> DataFrame:
    """Add ``physician_name`` by looking up ``attending_physician_id``; null for an unknown id."""
    physician_names = physicians.select(
        col("physician_id").alias("attending_physician_id"), "physician_name"
    )
    return rows.join(physician_names, "attending_physician_id", "left")


def with_location_name(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_name`` by looking up ``location_id``; null for an unknown id."""
    return rows.join(
        locations.select("location_id", "location_name"), "location_id", "left"
    )


def with_names(
    rows: DataFrame, physicians: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``physician_name`` and ``location_name``."""
    return with_location_name(with_physician_name(rows, physicians), locations)
