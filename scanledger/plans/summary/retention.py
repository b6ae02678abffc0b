"""Retention for the weekly summary archive: expired runs are rolled up into monthly totals to limit its size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from scanledger.functions.dates import day_of, month_start, timestamp_ntz_literal
from scanledger.operators.totals import (
    MEASURES,
    SUMMARY_KEY,
    sum_aggregates,
    aggregate_order_totals,
    with_mean_turnaround,
)
from scanledger.parameters import LATEST_RUN, ReportWindow, parse_naive_datetime
from scanledger.plans.summary.history import RUN_TIME, with_weekly_run
from scanledger.sources import read_orders, read_signed_reports
from scanledger.storage.tables import PartitionedTable
from scanledger.storage.workspace import new_work_path, temporary_copy

RETENTION_DAYS = 91
# Expiry schedule for the standard reporting period. The last time is repeated, which is a no-op.
EXPIRY_TIMES = (datetime(2025, 11, 10, 6), LATEST_RUN, LATEST_RUN)

ARCHIVE, MONTHLY = "archive", "monthly"


class WeeklyArchive:
    """Totals of retained runs and monthly rollups of expired runs, stored as partitions of one ``table``.

    A single commit removes a run and adds it to its monthly rollup, so it is counted exactly once even if a job is
    interrupted or rerun. The commit's batch id is the expiry cutoff.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = PartitionedTable(
            spark, f"{output_dir}/weekly_summary_archive", "period"
        )

    def add_runs(self, totals: DataFrame) -> None:
        """Write or overwrite the partition of each run (``as_of``) in ``totals``, skipping expired runs."""
        if cutoffs := self.table.applied_batches():
            totals = totals.filter(
                col("as_of")
                >= timestamp_ntz_literal(max(map(datetime.fromisoformat, cutoffs)))
            )
        with temporary_copy(
            self.table.spark, _aggregate_by_period(totals, ARCHIVE, day_of("as_of"))
        ) as runs:
            periods = [row.period for row in runs.select("period").distinct().collect()]
            self.table.replace_partitions(runs.hint("rebalance", "period"), *periods)

    def expire(self, keep_days: int, now: datetime) -> None:
        """Roll up runs older than ``keep_days`` as of ``now`` by month, reading only the affected partitions."""
        if keep_days < 0:
            raise ValueError(f"keep_days must not be negative, got {keep_days}")
        cutoff = now - timedelta(days=keep_days)
        affected = set()
        for period in self.table.partitions():
            stored_in, _, date_str = period.partition("_")
            period_date = date.fromisoformat(date_str)
            if (
                stored_in == ARCHIVE
                and datetime.combine(period_date, RUN_TIME) < cutoff
            ):
                affected |= {period, f"{MONTHLY}_{period_date.replace(day=1)}"}
        if affected:
            rollups = _aggregate_by_period(
                self.table.read_partitions(*affected),
                MONTHLY,
                month_start("period_date"),
            )
            self.table.replace_partitions(
                rollups.hint("rebalance", "period"), *affected, batch=cutoff.isoformat()
            )

    def read(self) -> DataFrame:
        """Return the summary measures for every retained run and monthly rollup."""
        return with_mean_turnaround(self.table.read()).select(
            "stored_in", "period_date", *SUMMARY_KEY, *MEASURES
        )


def archive_weekly_runs(
    spark: SparkSession, data_dir: str, output_dir: str, since: datetime | None = None
) -> DataFrame:
    """Archive the summary of every Monday run (at or after ``since``, if given) and return the archive."""
    reports = with_weekly_run(read_signed_reports(spark, data_dir))
    if since is not None:
        report_time_filter = col("report_datetime") >= timestamp_ntz_literal(
            ReportWindow(since).start
        )
        reports = reports.filter(
            report_time_filter & (col("as_of") >= timestamp_ntz_literal(since))
        )
    archive = WeeklyArchive(spark, output_dir)
    archive.add_runs(
        aggregate_order_totals(reports, read_orders(spark, data_dir), col("as_of"))
    )
    return archive.read()


def expire_weekly_runs(
    spark: SparkSession,
    output_dir: str,
    keep_days: int = RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Roll up archived runs older than ``keep_days`` as of ``now`` into monthly totals and return the archive.

    Expired runs are removed from the table immediately, but their files are not deleted here: ``unused_folders``
    lists them for the storage retention policy.
    """
    archive = WeeklyArchive(spark, output_dir)
    archive.expire(keep_days, parse_naive_datetime("now", now))
    return archive.read()


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_days: int = RETENTION_DAYS,
    now: Sequence[datetime] = EXPIRY_TIMES,
) -> DataFrame:
    """Build the weekly archive if missing, apply retention at each time in ``now``, and return runs and rollups."""
    output_dir = output_dir or new_work_path(spark, "summary")
    archive = WeeklyArchive(spark, output_dir)
    if not archive.table.exists():
        archive_weekly_runs(spark, data_dir, output_dir)
    for expiry_time in now:
        archive.expire(keep_days, expiry_time)
    return archive.read()


def _aggregate_by_period(
    totals: DataFrame, stored_in: str, period_date: Column
) -> DataFrame:
    period_totals = totals.groupBy(period_date.alias("period_date"), *SUMMARY_KEY).agg(
        *sum_aggregates()
    )
    period = concat(lit(f"{stored_in}_"), col("period_date").cast("string"))
    return period_totals.withColumns({"stored_in": lit(stored_in), "period": period})
