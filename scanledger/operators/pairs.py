"""Filter, join and validate report-order pairs, and compute their turnaround times.

The summary counts every redelivered row, while the analyses deduplicate by id. A join is provided for each case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from scanledger.functions.dates import minutes_between, to_hours, timestamp_ntz_literal
from scanledger.functions.modality import modality_group
from scanledger.operators.joins import (
    TableStats,
    skew_safe_inner_join,
    lookup_join,
    compute_table_stats,
)
from scanledger.parameters import ReportWindow

# Data quality labels for rejected pairs, and the error message for an empty report window.
MISSING_REPORT_TIME = "Missing Report Time"
MISSING_ORDER_TIME = "Missing Order Time"
NO_RECENT_REPORTS = "No recent reports found for the given period."

PAIR_COLUMNS = (
    "report_id",
    "order_id",
    "report_datetime",
    "critical_finding_flag",
    "report_text",
    "patient_id",
    "modality",
    "order_datetime",
    "location_id",
    "attending_physician_id",
)


class NoRecentReportsError(ValueError):
    """Raised when the window contains no reports, which suggests a stalled feed rather than an idle week."""


def filter_to_window(reports: DataFrame, window: ReportWindow) -> DataFrame:
    """Return the reports signed within the window (bounds inclusive)."""
    bounds = timestamp_ntz_literal(window.start), timestamp_ntz_literal(window.as_of)
    return reports.filter(col("report_datetime").between(*bounds))


def require_reports(report_count: int) -> None:
    """Raise ``NoRecentReportsError`` if a window's report count is 0."""
    if report_count == 0:
        raise NoRecentReportsError(NO_RECENT_REPORTS)


def unique_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders by ``order_id``."""
    return orders.dropDuplicates(["order_id"])


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by ``report_id``."""
    return reports.dropDuplicates(["report_id"])


def join_reports_to_orders(
    reports: DataFrame, orders: DataFrame, report_stats: TableStats | None = None
) -> DataFrame:
    """Inner join reports to orders on ``order_id``. Duplicates fan out and unmatched rows are dropped.

    Passing ``report_stats`` avoids scanning or shuffling the full order history.
    """
    return skew_safe_inner_join(reports, orders, "order_id", report_stats).select(
        *PAIR_COLUMNS
    )


def get_pairs_missing_order_time(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``join_reports_to_orders`` rows with a null order time, labelled with ``data_quality_issue``.

    Such orders are rare, so that side is profiled and broadcast, which avoids shuffling the report text.
    """
    untimed_orders = orders.filter(isnull("order_datetime"))
    return with_quality_issue(
        skew_safe_inner_join(
            untimed_orders,
            reports,
            "order_id",
            compute_table_stats(untimed_orders, "order_id"),
        ).select(*PAIR_COLUMNS)
    )


def get_unique_pairs(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per report that has a matching order, with the columns of both."""
    return lookup_join(reports, unique_orders(orders), "order_id", once_per="report_id")


def with_quality_issue(pairs: DataFrame) -> DataFrame:
    """Add ``data_quality_issue``: the label of the first missing timestamp, or null for a valid pair."""
    label_by_column = {
        "report_datetime": MISSING_REPORT_TIME,
        "order_datetime": MISSING_ORDER_TIME,
    }
    labels = [when(isnull(column), label) for column, label in label_by_column.items()]
    return pairs.withColumn("data_quality_issue", coalesce(*labels))


def keep_clean(pairs: DataFrame) -> DataFrame:
    """Return the pairs that have both timestamps, even if the report precedes its order."""
    return pairs.filter(
        col("report_datetime").isNotNull() & col("order_datetime").isNotNull()
    )


def get_rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs with a missing timestamp, labelled with ``data_quality_issue``."""
    return with_quality_issue(pairs).filter(col("data_quality_issue").isNotNull())


def with_turnaround(pairs: DataFrame) -> DataFrame:
    """Add order-to-report ``turnaround_minutes`` and ``turnaround_hrs``, truncating both timestamps to the minute."""
    minutes = minutes_between("order_datetime", "report_datetime")
    return pairs.withColumns(
        {"turnaround_minutes": minutes, "turnaround_hrs": to_hours(minutes)}
    )


def with_modality_group(rows: DataFrame, name: str = "modality") -> DataFrame:
    """Add the modality group as column ``name``, overwriting ``modality`` by default."""
    return rows.withColumn(name, modality_group())


def get_unique_turnarounds(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per report in a valid pair, with its turnaround and ``modality`` mapped to its group."""
    signed_reports = reports.filter(col("report_datetime").isNotNull())
    timed_orders = with_modality_group(orders.filter(col("order_datetime").isNotNull()))
    return with_turnaround(get_unique_pairs(signed_reports, timed_orders))


def with_first_report(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate orders and add each one's earliest ``report_datetime``, or null if it has no report.

    Both sides are reduced to one row per order, so they are co-partitioned and the join cannot be skewed.
    """
    first_reports = reports.groupBy("order_id").agg(
        F.min("report_datetime").alias("report_datetime")
    )
    return unique_orders(orders).join(first_reports, "order_id", "left")
