"""Skew-safe window functions: lag, lead and running sums within a key.

A window sends each key to one task, which the placeholder patient or the busiest location would overload. Hot keys
are therefore split into slices, each forming its own window partition in the same shuffle as the other keys.
One summary row per slice, from a second scan of only the required columns, carries values across slice boundaries.
The task count scales with the row count, so memory per task stays bounded.

Windows over daily aggregates do not need this, because the number of calendar days bounds their size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.operators.skew import (
    COPY_COUNT_COL,
    COPY_INDEX_COL,
    collapse_duplicates,
    expand_duplicates,
    find_hot_keys,
    repartition_by_row_count,
)
from scanledger.operators.slices import (
    FIRST_SLICE_COL,
    SLICE_COL,
    SliceBoundaries,
    sample_slice_boundaries,
)
from scanledger.settings import TASK_ROWS
from scanledger.storage.workspace import materialize


@dataclass(frozen=True)
class LastBefore:
    """The last non-null value of the column named ``value`` in the preceding rows."""

    value: str

    def over(self, window: WindowSpec) -> Column:
        return expr(f"lag(`{self.value}`) IGNORE NULLS").over(window)

    def summary(self, order: Sequence[str]) -> Column:
        return max_by(self.value, when(isnotnull(self.value), struct(*order)))

    def combine(self, local_value: Column, carryover: Column) -> Column:
        return coalesce(local_value, carryover)

    def over_counted_rows(self) -> Self:
        return self

    def from_other_copies(self) -> Column:
        return when(col(COPY_INDEX_COL) > 0, col(self.value))


class FirstAfter(LastBefore):
    """The first non-null value of the column named ``value`` in the following rows."""

    def over(self, window: WindowSpec) -> Column:
        return expr(f"lead(`{self.value}`) IGNORE NULLS").over(window)

    def summary(self, order: Sequence[str]) -> Column:
        return min_by(self.value, when(isnotnull(self.value), struct(*order)))

    def from_other_copies(self) -> Column:
        return when(col(COPY_INDEX_COL) < col(COPY_COUNT_COL) - 1, col(self.value))


@dataclass(frozen=True)
class SumBefore:
    """The running sum of ``value`` over the preceding rows, or 0 for the first row."""

    value: ColumnOrName

    def over(self, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(self.value).over(preceding_rows), lit(0))

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, local_value: Column, carryover: Column) -> Column:
        return local_value + coalesce(carryover, lit(0))

    def over_counted_rows(self) -> Self:
        return replace(self, value=as_column(self.value) * col(COPY_COUNT_COL))

    def from_other_copies(self) -> Column:
        return coalesce(as_column(self.value) * col(COPY_INDEX_COL), lit(0))


RunningAggregate = LastBefore | SumBefore


def with_ordered_columns(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    drop_copies: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``columns``, computed over a window partitioned by ``by`` and sorted by ``order`` (ascending, nulls first).

    Rows that tie on key and order must have the same input values, and are treated as consecutive rows.
    ``drop_copies`` deduplicates identical rows first, reusing the window's shuffle.

    Detecting and slicing hot keys scans ``df`` several times. If it is expensive to compute, pass the source table
    of its keys as ``keys_from``, so that ``df`` is computed only once.
    """
    hot_keys = find_hot_keys(
        df if keys_from is None else keys_from,
        by,
        most_rows=TASK_ROWS.of(df.sparkSession),
    )
    if hot_keys and keys_from is not None:
        df = materialize(df)
    slices = sample_slice_boundaries(df, hot_keys, order)
    if slices is None or not slices.floods or drop_copies:
        return _compute_over_slices(
            df, by, order, columns, slices, drop_copies, hot_keys.table_rows
        )

    # Collapse heavily duplicated rows into one row with a count before applying the window.
    # The hash tiebreaker lets slice boundaries fall between the remaining tied rows.
    is_heavy_duplicate = slices.floods.matches
    collapsed = collapse_duplicates(df, is_heavy_duplicate).withColumn(
        "_tiebreak", when(is_heavy_duplicate, xxhash64(*df.columns))
    )
    refined_order = [*order, "_tiebreak"]
    weighted_aggs = {name: agg.over_counted_rows() for name, agg in columns.items()}
    refined_slices = sample_slice_boundaries(collapsed, hot_keys, refined_order)
    windowed = _compute_over_slices(
        collapsed,
        by,
        refined_order,
        weighted_aggs,
        refined_slices,
        drop_copies,
        hot_keys.table_rows,
    )
    result_cols = [
        agg.combine(agg.from_other_copies(), col(name)) for name, agg in columns.items()
    ]
    return (
        expand_duplicates(windowed)
        .select(*df.columns, *result_cols)
        .toDF(*df.columns, *columns)
    )


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    drop_copies: bool = False,
) -> DataFrame:
    """Add skew-safe ``lag`` columns that ignore nulls. ``columns`` maps each output name to its source column."""
    return with_ordered_columns(
        df,
        by,
        order,
        {name: LastBefore(source) for name, source in columns.items()},
        drop_copies,
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a skew-safe ``row_number`` as a bigint column."""
    return with_ordered_columns(df, by, order, {name: SumBefore(lit(1))}).withColumn(
        name, col(name) + 1
    )


def _compute_over_windows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumns({name: agg.over(window) for name, agg in columns.items()})


def _compute_over_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    slices: SliceBoundaries | None,
    drop_copies: bool,
    estimated_rows: float,
) -> DataFrame:
    def apply_window(input_df: DataFrame, *key: str) -> DataFrame:
        repartitioned = repartition_by_row_count(input_df, estimated_rows, *key)
        return _compute_over_windows(
            repartitioned.distinct() if drop_copies else repartitioned,
            key,
            order,
            columns,
        )

    if slices is None:
        return apply_window(df, *by)
    if drop_copies and slices.floods:
        # Heavily duplicated rows must be collapsed before the window's shuffle, at the cost of an extra shuffle.
        df = collapse_duplicates(df, slices.floods.matches).drop(COPY_COUNT_COL)
    windowed = apply_window(slices.assign(df), *by, SLICE_COL)
    hot_rows = slices.assign(df.filter(slices.hot.matches))
    if drop_copies and any(isinstance(agg, SumBefore) for agg in columns.values()):
        hot_rows = repartition_by_row_count(
            hot_rows, slices.hot.total_rows, SLICE_COL
        ).distinct()
    carryover = _compute_slice_carryover(hot_rows, order, columns)
    result_cols = [
        agg.combine(col(name), col("_carried")[name]).alias(name)
        for name, agg in columns.items()
    ]
    return windowed.join(broadcast(carryover), SLICE_COL, "left").select(
        *df.columns, *result_cols
    )


def _compute_slice_carryover(
    sliced: DataFrame, order: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice, with each column's contribution from the key's other slices in ``_carried``."""
    summaries = sliced.groupBy(SLICE_COL).agg(
        F.min(FIRST_SLICE_COL).alias(FIRST_SLICE_COL),
        *[agg.summary(order).alias(name) for name, agg in columns.items()],
    )
    summary_aggs = {name: replace(agg, value=name) for name, agg in columns.items()}
    carryover = _compute_over_windows(
        summaries, [FIRST_SLICE_COL], [SLICE_COL], summary_aggs
    )
    return carryover.select(SLICE_COL, struct(*columns).alias("_carried"))
