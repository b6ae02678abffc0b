"""Orchestration of successive summary runs: schedule catch-up, restatement, and simulated failure and recovery."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from scanledger.operators.pairs import NoRecentReportsError
from scanledger.parameters import LATEST_RUN, PREVIOUS_RUN, WEEKLY_RUNS, ReportWindow
from scanledger.plans.summary.job import restart_summary, run_summary
from scanledger.plans.summary.stages import SUMMARY_COLUMNS
from scanledger.plans.summary.store import SummaryStore
from scanledger.storage.workspace import new_work_path

# A Monday years after the reporting period, whose empty window simulates a stalled feed.
RUN_WITHOUT_REPORTS = datetime(2031, 1, 6, 6)

_log = logging.getLogger(__name__)


class PublicationBlockedError(RuntimeError):
    """Raised to deliberately abort a run before it replaces the summary."""


def run_schedule(
    spark: SparkSession, data_dir: str, output_dir: str, run_times: Sequence[datetime]
) -> SummaryStore:
    """Run the summary job for each time in order. A run with an empty window fails without aborting later runs."""
    for as_of in run_times:
        try:
            run_summary(spark, data_dir, output_dir, as_of=as_of)
        except NoRecentReportsError as error:
            _log.warning("summary as of %s was not published: %s", as_of, error)
    return SummaryStore(spark, output_dir)


def summary_archive_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = WEEKLY_RUNS,
) -> DataFrame:
    """Publish successive summaries, each archiving the previous one; return the current table and the archive."""
    store = run_schedule(
        spark, data_dir, output_dir or new_work_path(spark, "summary"), run_times
    )
    summaries = _union_with_labels(
        "stored_in", {"current": store.current.read(), "archive": store.archive.read()}
    )
    return summaries.select("stored_in", "as_of", *SUMMARY_COLUMNS)


def summary_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (PREVIOUS_RUN, LATEST_RUN),
) -> DataFrame:
    """Restate runs to include late-arriving reports, latest run first; return all current and archived revisions.

    A run missing from ``output_dir`` is first published using only the reports received by its original run time.
    """
    output_dir = output_dir or new_work_path(spark, "summary")
    store = SummaryStore(spark, output_dir)
    for as_of in sorted(run_times):
        if not store.revisions(ReportWindow(as_of)):
            run_summary(spark, data_dir, output_dir, as_of=as_of, received_by=as_of)
    for as_of in sorted(run_times, reverse=True):
        run_summary(spark, data_dir, output_dir, as_of=as_of, restate=True)
    summaries = _union_with_labels(
        "stored_in", {"current": store.current.read(), "archive": store.archive.read()}
    )
    return summaries.select("stored_in", "as_of", "revision", *SUMMARY_COLUMNS)


def summary_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (PREVIOUS_RUN, RUN_WITHOUT_REPORTS, LATEST_RUN),
) -> DataFrame:
    """Run the schedule and return its audit trail. By default one run fails, to show what monitoring will see."""
    store = run_schedule(
        spark, data_dir, output_dir or new_work_path(spark, "summary"), run_times
    )
    return store.audit.read().select(
        "as_of",
        "status",
        "job_id",
        "job_name",
        "start_time",
        "end_time",
        "recent_reports",
        "error_message",
    )


def summary_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: datetime = PREVIOUS_RUN,
    second_run: datetime = LATEST_RUN,
) -> DataFrame:
    """Simulate recovery: publish a summary, abort the next run between archiving and replacing, and restart it.

    Returns totals per modality for the current table after the failure and after the restart, and for the archive.
    """

    def inject_failure() -> None:
        raise PublicationBlockedError(
            "Stopped after archiving and before replacing the summary."
        )

    output_dir = output_dir or new_work_path(spark, "summary")
    store = SummaryStore(spark, output_dir)
    run_summary(spark, data_dir, output_dir, as_of=first_run)
    with suppress(PublicationBlockedError):
        run_summary(
            spark, data_dir, output_dir, as_of=second_run, before_replace=inject_failure
        )
    after_stop = store.current.read()
    restart_summary(spark, data_dir, output_dir)

    snapshots = {
        "after_stop": after_stop,
        "after_restart": store.current.read(),
        "archive": store.archive.read(),
    }
    totals = [
        F.sum(column).alias(column) for column in ("total_studies", "critical_findings")
    ]
    by_modality = _union_with_labels("reading", snapshots).groupBy(
        "reading", "modality"
    )
    return by_modality.agg(count("*").alias("summary_rows"), *totals)


def _union_with_labels(label_column: str, tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.withColumn(label_column, lit(label)) for label, df in tables.items()],
    )
