"""Summary transformations, with each stage's intermediate results exposed for tracing a metric to its source rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.joins import TableStats, compute_table_stats
from scanledger.operators.pairs import (
    join_reports_to_orders,
    filter_to_window,
    keep_clean,
    get_rejected_pairs,
    require_reports,
    get_unique_pairs,
    with_quality_issue,
    with_modality_group,
    with_turnaround,
)
from scanledger.operators.registries import with_names
from scanledger.operators.totals import (
    MEASURES,
    SUMMARY_KEY,
    sum_aggregates,
    aggregate_order_totals,
    with_mean_turnaround,
)
from scanledger.parameters import LATEST_RUN, ReportWindow
from scanledger.sources import (
    read_orders,
    read_reports,
    read_signed_reports,
    read_timed_orders,
)

SUMMARY_COLUMNS = ("modality", "location_name", "physician_name", *MEASURES)


def aggregate_turnaround(
    reports: DataFrame, orders: DataFrame, stats: TableStats | None = None
) -> DataFrame:
    """Aggregate valid report-order pairs by modality group, location id and physician id; duplicates fan out."""
    totals = aggregate_order_totals(reports, orders, extent=stats)
    return with_mean_turnaround(totals.groupBy(*SUMMARY_KEY).agg(*sum_aggregates()))


def join_dimension_names(
    totals: DataFrame, physicians: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replace ids with names after aggregation, so physicians or locations that share a name are not merged."""
    return with_names(totals, physicians, locations).select(*SUMMARY_COLUMNS)


def recent_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN, days_back: int = 7
) -> DataFrame:
    """Return the reports in a summary run's window; raise ``NoRecentReportsError`` if there are none."""
    reports = filter_to_window(
        read_reports(spark, data_dir), ReportWindow(as_of, days_back)
    )
    require_reports(reports.limit(1).count())
    return reports


def recent_report_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN, days_back: int = 7
) -> DataFrame:
    """Join a summary run's reports to their orders and label data quality issues."""
    reports = filter_to_window(
        read_reports(spark, data_dir), ReportWindow(as_of, days_back)
    )
    return with_quality_issue(
        join_reports_to_orders(
            reports, read_orders(spark, data_dir), _require_extent(reports)
        )
    )


def recent_rejected_pairs(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN, days_back: int = 7
) -> DataFrame:
    """Return a summary run's rejected report-order pairs, with the rejection reason."""
    return get_rejected_pairs(recent_report_orders(spark, data_dir, as_of, days_back))


def recent_clean_pairs(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN, days_back: int = 7
) -> DataFrame:
    """Return a summary run's valid report-order pairs, with their turnaround and modality group."""
    return (
        recent_report_orders(spark, data_dir, as_of, days_back)
        .transform(keep_clean)
        .transform(with_turnaround)
        .transform(with_modality_group, "normalized_modality")
        .drop("data_quality_issue", "turnaround_minutes")
    )


def turnaround_by_ids(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN, days_back: int = 7
) -> DataFrame:
    """Return the summary with location and physician ids, to disambiguate duplicate names and unknown ids."""
    reports = filter_to_window(
        read_reports(spark, data_dir), ReportWindow(as_of, days_back)
    ).drop("report_text")
    return aggregate_turnaround(
        reports, read_orders(spark, data_dir), _require_extent(reports)
    )


def report_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround hours and modality group for every report in a valid pair, over the full history."""
    id_columns = ("report_id", "order_id", "location_id", "attending_physician_id")
    return (
        get_unique_pairs(
            read_signed_reports(spark, data_dir), read_timed_orders(spark, data_dir)
        )
        .transform(with_turnaround)
        .transform(with_modality_group, "normalized_modality")
        .select(*id_columns, "modality", "normalized_modality", "turnaround_hrs")
    )


def _require_extent(reports: DataFrame) -> TableStats:
    stats = compute_table_stats(reports, "order_id")
    require_reports(stats.rows)
    return stats
