"""Summary history: backfill of daily runs, run comparison and the impact of late-arriving reports."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    next_day,
    sequence,
    try_divide,
    unix_date,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.functions.dates import (
    at_time,
    day_of,
    hours_interval,
    to_hours,
    timestamp_ntz_literal,
)
from scanledger.operators.joins import compute_table_stats
from scanledger.operators.pairs import deduplicate_reports
from scanledger.operators.registries import require_unique_ids, with_names
from scanledger.operators.totals import (
    MEASURES,
    SUMMARY_KEY,
    sum_aggregates,
    aggregate_order_totals,
    with_mean_turnaround,
)
from scanledger.parameters import LATEST_RUN, PREVIOUS_RUN, ReportWindow
from scanledger.sources import (
    LOCATIONS,
    PHYSICIANS,
    read_orders,
    read_reports,
    read_signed_reports,
    read_table,
)
from scanledger.storage.tables import publish
from scanledger.storage.workspace import new_work_path

RUN_TIME = time(6)


def _first_run_day() -> Column:
    """Return the date of the first daily run at or after ``report_datetime``."""
    day = day_of("report_datetime")
    return date_add(day, (col("report_datetime") > at_time(day, RUN_TIME)).cast("int"))


def _last_run_day(days_back: int) -> Column:
    """Return the date of the last daily run whose lookback window includes ``report_datetime``."""
    day = day_of("report_datetime")
    return date_add(
        day, days_back - (col("report_datetime") < at_time(day, RUN_TIME)).cast("int")
    )


def with_weekly_run(reports: DataFrame) -> DataFrame:
    """Explode signed ``reports`` to one row per Monday run that covers them, adding that run's ``as_of``."""
    first_monday = next_day(date_sub(_first_run_day(), 1), "Monday")
    next_monday = date_add(first_monday, 7)
    # A report falls in two windows only if it was signed exactly at a run's cutoff.
    is_in_two_runs = next_monday <= _last_run_day(7)
    mondays = when(is_in_two_runs, array(first_monday, next_monday)).otherwise(
        array(first_monday)
    )
    return reports.withColumn("as_of", explode(mondays)).withColumn(
        "as_of", at_time("as_of", RUN_TIME)
    )


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_back: int = 7,
) -> DataFrame:
    """Backfill the summary archive with the output of a daily 06:00 run over the full history.

    Report-order pairs are pre-aggregated by day and then exploded to the runs that cover them, so the
    history is joined once rather than once per run. Rerunning overwrites the archive.
    """
    if days_back < 1:
        raise ValueError(f"days_back must be at least 1, got {days_back}")
    physicians = read_table(spark, data_dir, PHYSICIANS)
    locations = read_table(spark, data_dir, LOCATIONS)
    require_unique_ids({"physician_id": physicians, "location_id": locations})

    run_bounds = _first_run_day().alias("first_run"), _last_run_day(days_back).alias(
        "last_run"
    )
    runs = (
        aggregate_order_totals(
            read_reports(spark, data_dir), read_orders(spark, data_dir), *run_bounds
        )
        .groupBy(*SUMMARY_KEY, "first_run", "last_run")
        .agg(*sum_aggregates())
        .withColumn(
            "run_day", explode(sequence(unix_date("first_run"), unix_date("last_run")))
        )
        .groupBy("run_day", *SUMMARY_KEY)
        .agg(*sum_aggregates())
        .withColumn("as_of", at_time(date_from_unix_date("run_day"), RUN_TIME))
        .transform(with_mean_turnaround)
        .transform(with_names, physicians, locations)
        .select("as_of", *SUMMARY_KEY, "location_name", "physician_name", *MEASURES)
    )
    return publish(
        runs, f"{output_dir or new_work_path(spark, 'summary')}/daily_summary_archive"
    )


def summary_run_comparison(
    spark: SparkSession,
    data_dir: str,
    old_run: datetime = PREVIOUS_RUN,
    new_run: datetime = LATEST_RUN,
    days_back: int = 7,
) -> DataFrame:
    """Compare two summary runs by group, showing added and removed groups and changes in volume and turnaround."""
    run_filters = {
        run: col("report_datetime").between(
            timestamp_ntz_literal(window.start), timestamp_ntz_literal(window.as_of)
        )
        for run, window in (
            ("old", ReportWindow(old_run, days_back)),
            ("new", ReportWindow(new_run, days_back)),
        )
    }
    reports = (
        read_reports(spark, data_dir)
        .filter(run_filters["old"] | run_filters["new"])
        .drop("report_text")
    )
    run_flags = [in_window.alias(run) for run, in_window in run_filters.items()]
    totals = aggregate_order_totals(
        reports,
        read_orders(spark, data_dir),
        *run_flags,
        extent=compute_table_stats(reports, "order_id"),
    )

    def sum_for_run(run: str, measure_name: str) -> Column:
        return F.sum(when(col(run), col(measure_name)).otherwise(0))

    def mean_hours(run: str) -> Column:
        return to_hours(
            try_divide(
                sum_for_run(run, "total_minutes"), sum_for_run(run, "total_studies")
            )
        )

    old_studies = sum_for_run("old", "total_studies")
    new_studies = sum_for_run("new", "total_studies")
    return totals.groupBy(*SUMMARY_KEY).agg(
        when(new_studies == 0, "old")
        .when(old_studies == 0, "new")
        .otherwise("both")
        .alias("presence"),
        old_studies.alias("old_studies"),
        new_studies.alias("new_studies"),
        (new_studies - old_studies).alias("studies_change"),
        *[
            sum_for_run(run, "critical_findings").alias(f"{run}_critical")
            for run in run_filters
        ],
        *[mean_hours(run).alias(f"{run}_avg_hrs") for run in run_filters],
    )


def late_report_impact(
    spark: SparkSession, data_dir: str, grace_hours: int = 24
) -> DataFrame:
    """For each Monday run, count the reports in its window that were missed because they arrived after the run.

    ``missed_after_grace`` counts those that would still be missed with a grace period of ``grace_hours``.
    """
    reports_by_run = with_weekly_run(
        deduplicate_reports(read_signed_reports(spark, data_dir))
    )
    is_missed = col("received_at") > col("as_of")
    return reports_by_run.groupBy("as_of").agg(
        count("*").alias("reports"),
        count_if(is_missed).alias("missed"),
        count_if(is_missed & is_true("critical_finding_flag")).alias("missed_critical"),
        count_if(col("received_at") > col("as_of") + hours_interval(grace_hours)).alias(
            "missed_after_grace"
        ),
        (count_if(is_missed) / count("*")).alias("missed_share"),
        F.max("received_at").alias("last_received_at"),
    )
