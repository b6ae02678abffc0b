"""Tests for the summary job: expected output, publishing, failure and recovery."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from scanledger.operators.joins import compute_table_stats
from scanledger.operators.pairs import NO_RECENT_REPORTS, NoRecentReportsError
from scanledger.operators.registries import RegistryKeyError
from scanledger.parameters import LATEST_RUN, PREVIOUS_RUN
from scanledger.plans.ingest.loads import load_reports_by_day
from scanledger.plans.summary.daily_totals import (
    merge_report_delivery,
    merge_reports,
    read_totals,
    totals_table,
)
from scanledger.plans.summary.history import summary_backfill
from scanledger.plans.summary.job import restart_summary, run_summary
from scanledger.plans.summary.retention import (
    WeeklyArchive,
    archive_weekly_runs,
    expire_weekly_runs,
)
from scanledger.plans.summary.schedule import RUN_WITHOUT_REPORTS, summary_run_audit
from scanledger.plans.summary.stages import aggregate_turnaround
from scanledger.plans.summary.store import SummaryStore
from scanledger.settings import BROADCAST_BYTES
from scanledger.sources import ORDERS, REPORTS, read_orders, read_reports
from scanledger.storage.tables import Table
from tests.support import (
    to_datetime,
    with_read_counter,
    make_df,
    order,
    report,
    collect_sorted_rows,
    sql_rows,
    write_tables,
)

# Each exam is (report signing time, critical flag, modality, site 1 to 3).
# Its order is placed 30 minutes before signing, by the site's physician.
EXAMS = [
    ("2025-05-20 10:00", True, "CT", 1),
    ("2025-05-21 11:00", False, "MRI", 2),
    ("2025-05-22 12:00", True, "XRAY", 1),
    ("2025-05-15 09:00", False, "XR", 3),
    ("2025-05-23 14:00", False, "CT", 2),
    ("2025-05-23 15:00", True, "US", 1),
    ("2025-05-23 16:00", False, "ULTRASOUND", 3),
    ("2025-05-23 17:00", True, "MRI", 2),
    ("2025-05-23 18:00", False, "MR", 1),
    ("2025-05-23 19:00", True, "CT", 3),
]
# Expected summary for the week ending at LATE: (modality, site, study count, critical finding count).
WEEK_GROUPS = [
    ("CT", 1, 1, 1),
    ("CT", 2, 1, 0),
    ("CT", 3, 1, 1),
    ("MRI", 1, 1, 0),
    ("MRI", 2, 2, 1),
    ("US", 1, 1, 1),
    ("US", 3, 1, 0),
    ("XRAY", 1, 1, 1),
]
EARLY = "2025-05-16 00:00"
LATE = "2025-05-24 00:00"
EARLY_WEEK_GROUPS = [("XRAY", 3, 1, 0)]


class SimulatedCrash(BaseException):
    """Aborts a run without letting it record the failure."""


@pytest.fixture
def exams_dir(data_dir):
    return write_tables(
        data_dir,
        imaging_reports=[
            report(exam_id, exam_id, signed_at, critical)
            for exam_id, (signed_at, critical, *_) in enumerate(EXAMS)
        ],
        imaging_orders=[
            order(
                exam_id,
                to_datetime(signed_at) - timedelta(minutes=30),
                modality=modality,
                location=site,
                physician=site,
            )
            for exam_id, (signed_at, _, modality, site) in enumerate(EXAMS)
        ],
        physicians=[(site, f"Physician {site}") for site in (1, 2, 3, 4)],
        locations=[(site, f"Site {site}") for site in (1, 2, 3, 4)],
    )


def summary_rows(groups):
    return sorted(
        (
            modality,
            f"Site {site}",
            f"Physician {site}",
            study_count,
            0.5,
            critical_count,
        )
        for modality, site, study_count, critical_count in groups
    )


@pytest.mark.parametrize(
    ("as_of", "days_back", "groups"),
    [
        (LATE, "7", WEEK_GROUPS),
        (LATE, "10", WEEK_GROUPS + EARLY_WEEK_GROUPS),
        ("2025-05-23 14:00", "1", [("CT", 2, 1, 0)]),
    ],
)
def test_summary_matches_expected_rows(
    spark, exams_dir, output_dir, as_of, days_back, groups
):
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, days_back, as_of)
    ) == summary_rows(groups)


def test_run_reads_window_from_reports_partitioned_by_day(spark, exams_dir, output_dir):
    load_reports_by_day(spark, exams_dir, output_dir)
    write_tables(exams_dir, imaging_reports=[report(99, 1, LATE)])
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=LATE, loaded_dir=output_dir)
    ) == summary_rows(WEEK_GROUPS)


@pytest.mark.parametrize("measured", [False, True])
def test_duplicates_on_both_sides_are_counted_without_join_explosion(spark, measured):
    def make_duplicates(source, row):
        return make_df(spark, source, [row]).withColumn(
            "copy", explode(sequence(lit(1), lit(200_000)))
        )

    reports = make_duplicates(
        REPORTS, report(1, 1, "2025-05-01 09:10:30", critical=True)
    ).drop("copy")
    orders = make_duplicates(ORDERS, order(1, "2025-05-01 08:40:45")).drop("copy")
    totals = aggregate_turnaround(
        reports, orders, compute_table_stats(reports, "order_id") if measured else None
    )
    assert collect_sorted_rows(totals) == [("CT", 1, 1, 200_000**2, 0.5, 200_000**2)]


def test_pairs_missing_order_time_are_quarantined(spark, exams_dir, output_dir):
    write_tables(
        exams_dir,
        imaging_orders=[order(50, None)] * 2,
        imaging_reports=[report(50, 50, LATE)],
    )
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=LATE)
    ) == summary_rows(WEEK_GROUPS)
    quarantine = SummaryStore(spark, output_dir).quarantine.read()
    assert (
        collect_sorted_rows(quarantine, "as_of", "report_id", "data_quality_issue")
        == [(to_datetime(LATE), 50, "Missing Order Time")] * 2
    )


def test_run_reads_orders_once_and_reports_twice(
    spark, exams_dir, output_dir, monkeypatch
):
    write_tables(
        exams_dir,
        imaging_orders=[order(50, None)],
        imaging_reports=[report(50, 50, LATE)],
    )
    reports, report_reads = with_read_counter(read_reports(spark, exams_dir))
    orders, order_reads = with_read_counter(read_orders(spark, exams_dir))
    monkeypatch.setattr("scanledger.plans.summary.job.read_reports", lambda *_: reports)
    monkeypatch.setattr("scanledger.plans.summary.job.read_orders", lambda *_: orders)

    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=LATE)
    ) == summary_rows(WEEK_GROUPS)
    # The second scan of the reports fetches the report text for quarantined rows.
    row_count = len(EXAMS) + 1
    assert (report_reads.value, order_reads.value) == (2 * row_count, row_count)


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_handles_duplicates_and_nulls_with_and_without_broadcast(
    spark, configure, data_dir, output_dir, broadcast_bytes
):
    configure({BROADCAST_BYTES.key: broadcast_bytes})
    ordered_at = "2025-05-23 23:00"
    orders = [order(1, ordered_at, modality=None), order(2, None)] * 2 + [
        order(3, None),
        order(None, ordered_at),
    ]
    reports = [report(1, 1, LATE, critical=None), report(2, 2, LATE, text=None)] * 2
    reports += [
        report(3, 3, EARLY),
        report(4, None, LATE),
        report(5, 1, None),
        report(6, 99, LATE),
    ]
    write_tables(data_dir, imaging_orders=orders, imaging_reports=reports)

    assert collect_sorted_rows(
        run_summary(spark, data_dir, output_dir, as_of=LATE)
    ) == [("OTHER", None, None, 4, 1.0, 0)]
    store = SummaryStore(spark, output_dir)
    assert (
        collect_sorted_rows(store.quarantine.read(), "report_id", "report_text")
        == [(2, None)] * 4
    )
    assert collect_sorted_rows(store.audit.read(), "recent_reports") == [(None,), (6,)]


def test_overlapping_runs_do_not_share_or_leak_cached_data(
    spark, exams_dir, tmp_path, output_dir
):
    def rerun_and_crash():
        write_tables(exams_dir, imaging_reports=[report(99, 3, "2025-05-15 09:00")])
        assert collect_sorted_rows(
            run_summary(spark, exams_dir, str(tmp_path / "other"), as_of=EARLY),
            "total_studies",
        ) == [(2,)]
        raise SimulatedCrash

    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(SimulatedCrash):
        run_summary(
            spark, exams_dir, output_dir, as_of=EARLY, before_replace=rerun_and_crash
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_failed_runs_are_audited_and_leave_summary_unchanged(
    spark, exams_dir, output_dir
):
    run_summary(spark, exams_dir, output_dir, as_of=EARLY)
    store = SummaryStore(spark, output_dir)
    published_commit = store.current.last_commit()

    with pytest.raises(NoRecentReportsError):
        run_summary(spark, exams_dir, output_dir)
    with pytest.raises(RegistryKeyError):
        run_summary(
            spark,
            write_tables(exams_dir, physicians=[(4, "Twin")]),
            output_dir,
            as_of=LATE,
        )

    assert (
        store.current.last_commit() == published_commit and not store.archive.exists()
    )
    failures = store.audit.read().filter("status = 'FAILED'")
    assert collect_sorted_rows(failures, "error_message") == [
        (NO_RECENT_REPORTS,),
        ("physician_id 4 occurs 2 times",),
    ]


def test_run_start_is_audited_before_reading_input(spark, data_dir, output_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_summary(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        SummaryStore(spark, output_dir).audit.read(), "status"
    ) == [("FAILED",), ("STARTED",)]


@pytest.mark.parametrize(
    "last_table", ["summary_quarantine", "summary_archive", "summary"]
)
def test_restart_completes_run_that_crashed_at_any_commit(
    spark, exams_dir, output_dir, monkeypatch, last_table
):
    run_summary(spark, exams_dir, output_dir, as_of=EARLY)
    original_commit = Table.commit

    def crash_before_commit(table, staged):
        if table.path.endswith(last_table):
            raise SimulatedCrash
        original_commit(table, staged)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "commit", crash_before_commit)
        run_summary(spark, exams_dir, output_dir, as_of=LATE)
    store = SummaryStore(spark, output_dir)
    assert collect_sorted_rows(store.current.read(), "as_of") == [(to_datetime(EARLY),)]
    assert collect_sorted_rows(
        store.audit.read().filter("status = 'SUCCESS'"), "as_of"
    ) == [(to_datetime(EARLY),)]

    assert collect_sorted_rows(
        restart_summary(spark, exams_dir, output_dir)
    ) == summary_rows(WEEK_GROUPS)
    assert collect_sorted_rows(store.archive.read(), "as_of") == [(to_datetime(EARLY),)]
    assert store.unfinished_run() is None


def test_rerunning_completed_runs_leaves_summary_and_archive_unchanged(
    spark, exams_dir, output_dir
):
    store = SummaryStore(spark, output_dir)
    for as_of in (EARLY, LATE):
        run_summary(spark, exams_dir, output_dir, as_of=as_of)
    commits = store.current.last_commit(), store.archive.last_commit()

    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=LATE)
    ) == summary_rows(WEEK_GROUPS)
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=EARLY)
    ) == summary_rows(EARLY_WEEK_GROUPS)
    assert (store.current.last_commit(), store.archive.last_commit()) == commits


def test_late_report_requires_restatement_and_earlier_run_stays_archived(
    spark, exams_dir, output_dir
):
    for as_of in (EARLY, LATE):
        run_summary(spark, exams_dir, output_dir, as_of=as_of)
    write_tables(exams_dir, imaging_reports=[report(99, 3, "2025-05-15 09:00")])
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=EARLY), "total_studies"
    ) == [(1,)]
    assert collect_sorted_rows(
        run_summary(spark, exams_dir, output_dir, as_of=EARLY, restate=True),
        "total_studies",
    ) == [(2,)]

    store = SummaryStore(spark, output_dir)
    assert collect_sorted_rows(store.archive.read(), "as_of", "revision") == [
        (to_datetime(EARLY), 1),
        (to_datetime(EARLY), 2),
    ]
    assert set(collect_sorted_rows(store.current.read(), "as_of", "revision")) == {
        (to_datetime(LATE), 1)
    }
    actions = [
        event.action
        for event in store.audit.read()
        .filter("status = 'SUCCESS'")
        .orderBy("start_time")
        .collect()
    ]
    assert actions == ["published", "published", "skipped", "restated"]


@pytest.mark.parametrize("last_table", ["summary_archive", "summary"])
def test_restart_applies_restatement_once_after_post_commit_crash(
    spark, exams_dir, output_dir, monkeypatch, last_table
):
    run_summary(spark, exams_dir, output_dir, as_of=EARLY)
    original_commit = Table.commit

    def crash_after_commit(table, staged):
        original_commit(table, staged)
        if table.path.endswith(last_table):
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "commit", crash_after_commit)
        run_summary(spark, exams_dir, output_dir, as_of=EARLY, restate=True)
    restart_summary(spark, exams_dir, output_dir)
    store = SummaryStore(spark, output_dir)
    assert (
        collect_sorted_rows(store.archive.read(), "revision"),
        collect_sorted_rows(store.current.read(), "revision"),
    ) == ([(1,)], [(2,)])


def test_unpublished_run_cannot_be_restated(spark, exams_dir, output_dir):
    with pytest.raises(ValueError, match="never published"):
        run_summary(spark, exams_dir, output_dir, as_of=LATE, restate=True)


def test_expired_run_rolls_up_to_month_once_without_rewriting_retained_runs(
    spark, exams_dir, output_dir
):
    def collect_totals(archive):
        return collect_sorted_rows(
            archive.groupBy("stored_in", "period_date").sum("total_studies")
        )

    archive_weekly_runs(spark, exams_dir, output_dir)
    table = WeeklyArchive(spark, output_dir).table
    expired_folder, retained_folder = table.last_commit().folders
    expected = [("archive", date(2025, 5, 26), 9), ("monthly", date(2025, 5, 1), 1)]
    for _ in range(2):
        assert (
            collect_totals(
                expire_weekly_runs(
                    spark, output_dir, 7, to_datetime("2025-06-02 06:00")
                )
            )
            == expected
        )
    assert (
        retained_folder in table.last_commit().folders
        and table.unused_folders() == [f"{table.path}/data/{expired_folder}"]
    )

    assert (
        collect_totals(
            archive_weekly_runs(
                spark, exams_dir, output_dir, since=to_datetime("2025-05-01")
            )
        )
        == expected
    )
    assert collect_totals(
        expire_weekly_runs(spark, output_dir, 7, to_datetime("2025-07-01"))
    ) == [("monthly", date(2025, 5, 1), 10)]


def test_audit_trail_records_start_and_outcome_of_scheduled_runs(spark, awkward_dir):
    events = (
        summary_run_audit(spark, awkward_dir)
        .orderBy("start_time", "end_time")
        .collect()
    )
    assert [event.as_of for event in events[::2]] == [
        PREVIOUS_RUN,
        RUN_WITHOUT_REPORTS,
        LATEST_RUN,
    ]
    assert len({uuid.UUID(event.job_id) for event in events}) == 3
    for start_event, end_event in zip(events[::2], events[1::2], strict=True):
        window_filter = f"BETWEEN '{start_event.as_of - timedelta(days=7)}' AND '{start_event.as_of}'"
        [(report_count,)] = sql_rows(
            awkward_dir,
            f"SELECT count(*) FROM imaging_reports WHERE report_datetime {window_filter}",
        )
        expected_outcome = (
            ("SUCCESS", report_count, None)
            if report_count
            else ("FAILED", 0, NO_RECENT_REPORTS)
        )
        assert (
            start_event.status,
            start_event.end_time,
            start_event.recent_reports,
        ) == ("STARTED", None, None)
        assert (
            end_event.status,
            end_event.recent_reports,
            end_event.error_message,
        ) == expected_outcome
        assert (end_event.job_id, end_event.start_time) == (
            start_event.job_id,
            start_event.start_time,
        )
        assert start_event.start_time <= end_event.end_time <= datetime.now()


def test_backfill_is_idempotent(spark, exams_dir, output_dir):
    first_run_rows = collect_sorted_rows(summary_backfill(spark, exams_dir, output_dir))
    assert (
        collect_sorted_rows(summary_backfill(spark, exams_dir, output_dir))
        == first_run_rows
    )
    assert sum(row[-3] for row in first_run_rows) == 7 * len(EXAMS)


def test_late_report_is_merged_once_and_rewrites_only_its_day(
    spark, data_dir, tmp_path, output_dir
):
    write_tables(data_dir, imaging_orders=[order(1, "2025-05-01 08:00")])
    first_batch_dir = write_tables(
        tmp_path / "1",
        imaging_reports=[
            report(1, 1, "2025-05-01 09:00"),
            report(2, 1, "2025-05-02 08:00"),
        ],
    )
    second_batch_dir = write_tables(
        tmp_path / "2",
        imaging_reports=[report(3, 1, "2025-05-01 12:00", critical=True)] * 2,
    )
    for batch_id, batch_dir in (
        (1, first_batch_dir),
        (2, second_batch_dir),
        (2, second_batch_dir),
    ):
        totals = merge_report_delivery(spark, data_dir, batch_dir, output_dir, batch_id)

    assert collect_sorted_rows(totals) == [
        (date(2025, 5, 1), "CT", 1, 3, 3.0, 2, 2),
        (date(2025, 5, 2), "CT", 1, 1, 24.0, 0, 1),
    ]
    table = totals_table(spark, output_dir)
    last_write = spark.read.parquet(
        f"{table.path}/data/{table.last_commit().folders[-1]}"
    )
    assert collect_sorted_rows(last_write, "report_date") == [(date(2025, 5, 1),)]


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_batch_is_joined_to_orders_once(
    spark, configure, exams_dir, output_dir, broadcast_bytes
):
    configure({BROADCAST_BYTES.key: broadcast_bytes})
    table = totals_table(spark, output_dir)
    merge_reports(
        table, read_reports(spark, exams_dir), read_orders(spark, exams_dir), batch=1
    )

    reports, report_reads = with_read_counter(read_reports(spark, exams_dir))
    orders, order_reads = with_read_counter(read_orders(spark, exams_dir))
    for _ in range(2):
        merge_reports(table, reports, orders, batch=2)

    # The reports are scanned once for table statistics and again for the aggregation.
    assert (report_reads.value, order_reads.value) == (2 * len(EXAMS), len(EXAMS))
    assert collect_sorted_rows(
        read_totals(table), "total_studies", "avg_turnaround_hrs", "batches"
    ) == [(2, 0.5, 2)] * len(EXAMS)


def test_incremental_merge_handles_empty_batches_duplicates_and_nulls(
    spark, output_dir
):
    ordered_at = "2025-05-01 08:00"
    signed_at = "2025-05-01 09:00"
    orders = [order(1, ordered_at, modality=None)] * 2 + [
        order(2, None),
        order(None, ordered_at),
    ]
    orders.append(order(3, ordered_at, location=None))
    excluded_reports = [
        report(2, 2, signed_at),
        report(3, None, signed_at),
        report(4, 1, None),
        report(5, 99, signed_at),
    ]
    matched_reports = [report(1, 1, signed_at, critical=None)] * 2 + [
        report(6, 3, signed_at)
    ]
    table = totals_table(spark, output_dir)
    for batch_id, reports in enumerate(
        [matched_reports[:1], [], excluded_reports, matched_reports]
    ):
        merge_reports(
            table,
            make_df(spark, REPORTS, reports),
            make_df(spark, ORDERS, orders),
            batch_id,
        )

    report_date = date(2025, 5, 1)
    assert collect_sorted_rows(read_totals(table)) == [
        (report_date, "CT", None, 1, 1.0, 0, 1),
        (report_date, "OTHER", 1, 6, 1.0, 0, 2),
    ]
    assert table.applied_batches() == [0, 1, 2, 3]
