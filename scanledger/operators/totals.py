"""The summary's three measures: volume, mean turnaround and critical findings.

They are kept as additive sums until the final step, so totals can be rolled up, assigned to overlapping windows
and merged with stored totals exactly, without averaging averages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, first, isnotnull, lit

from scanledger.functions.columns import ColumnOrName
from scanledger.functions.dates import minutes_between, to_hours, timestamp_ntz_literal
from scanledger.operators.joins import TableStats
from scanledger.operators.pairs import with_modality_group

SUMMARY_KEY = ("modality", "location_id", "attending_physician_id")
SUM_COLUMNS = ("total_studies", "total_minutes", "critical_findings")
MEASURES = ("total_studies", "avg_turnaround_hrs", "critical_findings")


def sum_turnarounds(turnarounds: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate ``SUM_COLUMNS`` by ``keys`` from pairs that have a ``turnaround_minutes`` column."""
    return turnarounds.groupBy(*keys).agg(
        count("*").alias("total_studies"),
        F.sum(col("turnaround_minutes").cast("double")).alias("total_minutes"),
        count_if("critical_finding_flag").alias("critical_findings"),
    )


def aggregate_order_totals(
    reports: DataFrame,
    orders: DataFrame,
    *periods: Column,
    extent: TableStats | None = None,
) -> DataFrame:
    """Compute ``SUM_COLUMNS`` over valid pairs, duplicates included, with ``SUMMARY_KEY`` and the report ``periods``.

    The individual pairs are never built. Reports are pre-aggregated per order and duplicate orders are counted, so
    neither side of the join can be skewed, and n copies of a report joined to m copies of an order cost n + m.
    Passing the report statistics as ``extent`` avoids scanning or shuffling the full order history.
    """
    signed_reports = reports.filter(isnotnull("report_datetime")).withColumn(
        "turnaround_minutes", _minutes_since_reference_date("report_datetime")
    )
    report_totals = sum_turnarounds(signed_reports, "order_id", *periods)
    candidate_orders = orders if extent is None else extent.in_range(orders)
    timed_orders = with_modality_group(
        candidate_orders.filter(isnotnull("order_datetime"))
    )
    if extent is not None and extent.fits_broadcast:
        joined = broadcast(report_totals).join(
            timed_orders.withColumn("copies", lit(1)), "order_id"
        )
    else:
        first_values = [
            first(column).alias(column) for column in (*SUMMARY_KEY, "order_datetime")
        ]
        joined = report_totals.join(
            timed_orders.groupBy("order_id").agg(
                *first_values, count("*").alias("copies")
            ),
            "order_id",
        )

    total_turnaround = col("total_minutes") - col(
        "total_studies"
    ) * _minutes_since_reference_date("order_datetime").cast("double")
    weighted_sums = {column: col(column) * col("copies") for column in SUM_COLUMNS}
    return (
        joined.withColumn("total_minutes", total_turnaround)
        .withColumns(weighted_sums)
        .drop("copies")
    )


def sum_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each of ``SUM_COLUMNS``."""
    return [F.sum(column).alias(column) for column in SUM_COLUMNS]


def with_mean_turnaround(totals: DataFrame) -> DataFrame:
    """Replace ``total_minutes`` with ``avg_turnaround_hrs``."""
    mean_hours = to_hours(col("total_minutes") / col("total_studies"))
    return totals.withColumn("total_minutes", mean_hours).withColumnRenamed(
        "total_minutes", "avg_turnaround_hrs"
    )


def _minutes_since_reference_date(timestamp_col: str) -> Column:
    """Return minutes since a recent reference date, which keeps sums within a double's exact integer range."""
    return minutes_between(timestamp_ntz_literal(date(2020, 1, 1)), timestamp_col)
