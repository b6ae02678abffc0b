"""Output tables of the summary job and the order in which they are written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from scanledger.functions.dates import timestamp_ntz_literal
from scanledger.parameters import ReportWindow
from scanledger.storage.audit import SUCCESS, AuditTrail
from scanledger.storage.tables import Table

_AUDIT_DETAILS = {
    "as_of": "timestamp_ntz",
    "days_back": "int",
    "received_by": "timestamp_ntz",
    "restate": "boolean",
    "recent_reports": "bigint",
    "action": "string",
}
_SUMMARY_SCHEMA = (
    "as_of timestamp_ntz, days_back int, revision int, job_id string, modality string, location_name string, "
    "physician_name string, total_studies bigint, avg_turnaround_hrs double, critical_findings bigint"
)


@dataclass(frozen=True)
class Revision:
    """One version of a window's summary. ``number`` starts at 1 and increments with each restatement."""

    window: ReportWindow
    number: int

    @property
    def label(self) -> str:
        """The batch label that makes this revision's writes idempotent."""
        return (
            self.window.label
            if self.number == 1
            else f"{self.window.label}#{self.number}"
        )


class SummaryStore:
    """Manages the ``current`` summary, the ``archive`` of earlier ones, the ``quarantine`` and the ``audit`` trail.

    Every stored row is tagged with the window (``as_of``, ``days_back``), ``revision`` and ``job_id`` of its run.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.current = Table(spark, f"{output_dir}/summary", _SUMMARY_SCHEMA)
        self.archive = Table(spark, f"{output_dir}/summary_archive", _SUMMARY_SCHEMA)
        self.quarantine = Table(spark, f"{output_dir}/summary_quarantine")
        self.audit = AuditTrail(spark, f"{output_dir}/summary_audit", _AUDIT_DETAILS)

    def revisions(self, window: ReportWindow) -> int:
        """Return the number of published revisions of this window's summary."""
        labels = {*self.current.applied_batches(), *self.archive.applied_batches()}
        return next(
            number
            for number in count()
            if Revision(window, number + 1).label not in labels
        )

    def add_rejected(self, pairs: DataFrame, revision: Revision, job_id: str) -> None:
        """Idempotently append a revision's rejected pairs to the quarantine table."""
        self.quarantine.append(
            _add_revision_columns(pairs, revision, job_id), batch=revision.label
        )

    def publish(
        self,
        summary: DataFrame,
        revision: Revision,
        job_id: str,
        before_replace: Callable[[], None] | None = None,
    ) -> None:
        """Archive the current summary, if any, then replace it. Restatements of earlier runs go to the archive.

        The new summary is fully staged before either table changes. Archive writes are idempotent per revision, so
        an interrupted publish leaves the old summary current and is safe to retry.
        ``before_replace`` runs just before the new current summary is committed and can raise to abort the commit.
        """
        rows = _add_revision_columns(summary, revision, job_id)
        if revision.number > 1 and not self._is_current(
            Revision(revision.window, revision.number - 1)
        ):
            self.archive.append(rows, batch=revision.label)
            return
        staged = self.current.stage(rows, batch=revision.label)
        previous_batches = self.current.applied_batches()
        if previous_batches:
            self.archive.append(self.current.read(), batch=previous_batches[-1])
        if before_replace is not None:
            before_replace()
        self.current.commit(staged)

    def read_run(self, window: ReportWindow) -> DataFrame:
        """Read the latest revision of a window's summary from the current table or the archive."""
        latest = Revision(window, self.revisions(window))
        if self._is_current(latest):
            return self.current.read()
        in_window = (col("as_of") == timestamp_ntz_literal(window.as_of)) & (
            col("days_back") == window.days_back
        )
        return self.archive.read().filter(
            in_window & (col("revision") == latest.number)
        )

    def unfinished_run(self) -> Row | None:
        """Return an audit row for the latest run, or ``None`` if it succeeded or there are no runs."""
        events = self.audit.read().withColumn("succeeded", col("status") == SUCCESS)
        latest = events.orderBy(desc("start_time"), desc("succeeded")).first()
        return None if latest is None or latest.succeeded else latest

    def _is_current(self, revision: Revision) -> bool:
        return self.current.applied_batches()[-1:] == [revision.label]


def _add_revision_columns(df: DataFrame, revision: Revision, job_id: str) -> DataFrame:
    return df.select(
        timestamp_ntz_literal(revision.window.as_of).alias("as_of"),
        lit(revision.window.days_back).alias("days_back"),
        lit(revision.number).alias("revision"),
        lit(job_id).alias("job_id"),
        "*",
    )
