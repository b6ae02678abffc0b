"""Exact quantiles of integer durations.

Spark's ``percentile`` holds a group's values in the memory of a single task. This module first counts rows per
distinct value, using partial aggregation, and sorts only that histogram. For minutes or days, the histogram size
is bounded by the time range regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, when


def grouped_histograms(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> GroupedData:
    """Build a histogram of ``value_col`` per group, ready for ``agg`` with this module's aggregate expressions."""
    histogram = df.groupBy(*group_cols, col(value_col).alias("_value")).agg(
        count("*").alias("_rows")
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "_last_rank": F.sum("_rows").over(cumulative_window),
        "_size": F.sum("_rows").over(group_window),
    }
    return histogram.withColumns(rank_columns).groupBy(*group_cols)


def size() -> Column:
    """Return the group's row count."""
    return F.sum("_rows")


def mean() -> Column:
    """Return the group's mean value."""
    return F.sum(col("_rows") * col("_value").cast("double")) / size()


def maximum() -> Column:
    """Return the group's maximum value."""
    return F.max("_value")


def nearest_rank_quantile(probability: float) -> Column:
    """Return the ``ceil(probability * n)``-th smallest value."""
    return _value_at_rank(ceil(col("_size") * Decimal(str(probability))))


def interpolated_quantile(probability: float) -> Column:
    """Return the linearly interpolated quantile at position ``probability * (n - 1)`` of the sorted values."""
    lower_rank = floor((col("_size") - 1) * probability) + 1
    lower = _value_at_rank(lower_rank)
    upper = _value_at_rank(least(lower_rank + 1, col("_size")))
    position = (size() - 1) * probability
    return lower + (upper - lower) * (position - floor(position))


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("_last_rank") >= rank, col("_value")))
