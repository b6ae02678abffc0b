"""The summary job: validate the input, quarantine invalid records, publish, and write an audit trail."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from scanledger.functions.dates import timestamp_ntz_literal
from scanledger.operators.joins import compute_table_stats
from scanledger.operators.pairs import (
    filter_to_window,
    require_reports,
    get_pairs_missing_order_time,
)
from scanledger.operators.registries import require_unique_ids
from scanledger.parameters import LATEST_RUN, ReportWindow
from scanledger.plans.ingest.loads import reports_by_day_table
from scanledger.plans.summary.stages import (
    SUMMARY_COLUMNS,
    aggregate_turnaround,
    join_dimension_names,
)
from scanledger.plans.summary.store import Revision, SummaryStore
from scanledger.sources import (
    LOCATIONS,
    PHYSICIANS,
    read_orders,
    read_reports,
    read_table,
)
from scanledger.storage.workspace import new_work_path

JOB_NAME = "turnaround_summary"

# Report columns that no aggregate depends on, in addition to report_text.
_UNUSED_REPORT_COLUMNS = ("report_id", "received_at")


def run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    days_back: str | int = "7",
    as_of: str | datetime | None = None,
    loaded_dir: str | None = None,
    *,
    restate: bool = False,
    received_by: datetime | None = None,
    before_replace: Callable[[], None] | None = None,
) -> DataFrame:
    """Publish the summary of the reports signed in the ``days_back`` days up to ``as_of`` (by default, now).

    The run is audited under a new job id. An error in any step, such as an empty window or a duplicate physician
    or location id, is logged as FAILED and re-raised, leaving the published summary unchanged. Rerunning a
    completed run changes no summary unless ``restate`` is set, which publishes a new revision including
    late-arriving reports and keeps the old one in the archive. The ``action`` in the audit trail is
    ``published``, ``skipped`` or ``restated``.

    If ``received_by`` is set, reports that arrived later are excluded, reproducing a run made at that time.
    If ``loaded_dir`` (the output of ``load_reports_by_day``) is set, only the window's partitions are read from it.
    """
    window = ReportWindow.parse(as_of, days_back)
    store = SummaryStore(spark, output_dir)
    options = {
        "as_of": window.as_of,
        "days_back": window.days_back,
        "received_by": received_by,
        "restate": restate,
    }
    with store.audit.run(JOB_NAME, **options) as run, ExitStack() as stack:
        revision = Revision(window, store.revisions(window) + 1)
        if restate and revision.number == 1:
            raise ValueError(
                f"the summary {window.label} cannot be restated, because it was never published"
            )

        reports = _read_window(spark, data_dir, loaded_dir, window)
        if received_by is not None:
            reports = reports.filter(
                col("received_at") <= timestamp_ntz_literal(received_by)
            )
        should_skip = revision.number > 1 and not restate
        projected = reports.drop("report_text", *_UNUSED_REPORT_COLUMNS)
        if not should_skip:
            projected = stack.enter_context(_persisted(projected, run.job_id))
        # Add the dropped columns back as nulls: the totals that may be broadcast are wider than the projected rows.
        stats = compute_table_stats(
            projected.withColumns(dict.fromkeys(_UNUSED_REPORT_COLUMNS, lit(None))),
            "order_id",
        )
        run.details["recent_reports"] = stats.rows
        require_reports(stats.rows)

        if should_skip:
            run.details["action"] = "skipped"
        else:
            orders = read_orders(spark, data_dir)
            physicians = read_table(spark, data_dir, PHYSICIANS)
            locations = read_table(spark, data_dir, LOCATIONS)
            require_unique_ids({"physician_id": physicians, "location_id": locations})

            if stats.fits_broadcast:
                # Persist the matching orders so the quarantine and the summary share one scan of the order history.
                order_ids = broadcast(projected.select("order_id"))
                matched_orders = stats.in_range(orders).join(
                    order_ids, "order_id", "left_semi"
                )
                orders = stack.enter_context(_persisted(matched_orders, run.job_id))

            # Reports in the window always have a timestamp, so only a missing order timestamp can invalidate a pair.
            store.add_rejected(
                get_pairs_missing_order_time(reports, stats.in_range(orders)),
                revision,
                run.job_id,
            )

            summary = join_dimension_names(
                aggregate_turnaround(projected, orders, stats), physicians, locations
            )
            store.publish(summary, revision, run.job_id, before_replace)
            run.details["action"] = "restated" if restate else "published"
    return store.read_run(window).select(*SUMMARY_COLUMNS)


def restart_summary(
    spark: SparkSession, data_dir: str, output_dir: str, loaded_dir: str | None = None
) -> DataFrame:
    """Retry the latest run if it failed or was interrupted, using its options from the audit trail.

    Returns the current summary, whether or not a retry was needed.
    """
    store = SummaryStore(spark, output_dir)
    run = store.unfinished_run()
    if run is not None:
        window = ReportWindow(run.as_of, run.days_back)
        # A restatement that was interrupted after its commit must not create another revision.
        restate = (
            run.restate
            and store.read_run(window).filter(col("job_id") == run.job_id).isEmpty()
        )
        options = {
            "loaded_dir": loaded_dir,
            "restate": restate,
            "received_by": run.received_by,
        }
        run_summary(
            spark, data_dir, output_dir, window.days_back, window.as_of, **options
        )
    return store.current.read().select(*SUMMARY_COLUMNS)


def turnaround_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_back: str | int = "7",
    as_of: str | datetime | None = LATEST_RUN,
) -> DataFrame:
    """Summarize volume, mean turnaround and critical findings of recent reports by modality, location and physician.

    Wraps ``run_summary`` with defaults for a trial run: a new output directory and the latest weekly run of the
    standard reporting period.
    """
    return run_summary(
        spark, data_dir, output_dir or new_work_path(spark, "summary"), days_back, as_of
    )


def _read_window(
    spark: SparkSession, data_dir: str, loaded_dir: str | None, window: ReportWindow
) -> DataFrame:
    if loaded_dir is None:
        return filter_to_window(read_reports(spark, data_dir), window)
    return filter_to_window(
        reports_by_day_table(spark, loaded_dir).read_partitions(*window.days), window
    )


@contextmanager
def _persisted(rows: DataFrame, job_id: str) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk and unpersist them on exit.

    Spark shares cached data between identical plans, so a ``job_id`` column isolates the caches of concurrent runs.
    """
    cached = rows.withColumn("job_id", lit(job_id)).persist(StorageLevel.DISK_ONLY)
    try:
        yield cached.drop("job_id")
    finally:
        cached.unpersist()
