"""Tests for the data quality jobs using hand-computed examples. All error messages are synthetic."""

from __future__ import annotations

from collections import Counter

from scanledger.parameters import LATEST_RUN, PLACEHOLDER_IDS, PREVIOUS_RUN
from scanledger.plans.ingest.corrections import order_demographics
from scanledger.plans.journeys.lifecycle import order_lifecycle
from scanledger.plans.quality.attribution import (
    image_quality_by_location,
    study_order_links,
)
from scanledger.plans.quality.duplicates import rekeyed_orders, summary_overcount
from scanledger.plans.runs.failures import audit_failure_causes
from scanledger.plans.summary.restatement import correction_impact
from scanledger.plans.summary.stages import turnaround_by_ids
from scanledger.plans.timeline.identity import patient_merge_audit
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_datetime,
    order,
    report,
    collect_sorted_rows,
    study,
    write_tables,
)

RUN_TIME = to_datetime("2025-01-13 06:00")
PLACEHOLDER_ID = PLACEHOLDER_IDS[0]


def test_study_links_to_latest_matching_order_on_or_before_study_date(spark, data_dir):
    write_tables(
        data_dir,
        imaging_orders=[
            order(2, "2025-01-06 08:00"),
            order(1, "2025-01-06 23:59", location=7),
            order(3, "2025-01-07 08:00", modality="MR"),
        ],
        imaging_studies=[
            study(f"on the {day}th", day=f"2025-01-{day}") for day in (5, 6, 9, 10)
        ],
    )
    assert collect_sorted_rows(
        study_order_links(spark, data_dir),
        "study_id",
        "order_id",
        "location_id",
        "days_waited",
    ) == [
        ("on the 10th", None, None, None),
        ("on the 5th", None, None, None),
        ("on the 6th", 1, 7, 0),
        ("on the 9th", 1, 7, 3),
    ]


def test_rekeyed_orders_ignores_exact_duplicates_and_matches_modality_aliases(
    spark, data_dir
):
    orders = [
        *[order(1, "2025-01-06 08:00", modality="MRI")] * 2,
        order(2, "2025-01-06 08:15", modality="MR"),
        order(3, "2025-01-06 08:30:01", modality="MR"),
        order(4, "2025-01-06 08:31", modality="MR", physician=2),
    ]
    rekeyed = rekeyed_orders(spark, write_tables(data_dir, imaging_orders=orders))
    assert collect_sorted_rows(
        rekeyed, "order_id", "repeats_order_id", "seconds_apart"
    ) == [(2, 1, 900.0)]


def test_summary_overcount_separates_addenda_from_duplicates(spark, data_dir):
    write_tables(
        data_dir,
        imaging_orders=[order(1, "2025-01-06")] * 2,
        imaging_reports=[*[report(1, 1, "2025-01-07")] * 2, report(2, 1, "2025-01-08")],
    )
    count_columns = ("total_studies", "orders_reported", "addenda", "redelivered")
    assert collect_sorted_rows(summary_overcount(spark, data_dir), *count_columns) == [
        (6, 1, 1, 4)
    ]


def test_corrections_move_add_and_remove_reports(spark, data_dir):
    def make_change(order_id, change_type, location):
        return (
            order_id,
            order_id,
            change_type,
            to_datetime("2025-02-01"),
            1,
            "CT",
            to_datetime("2025-01-06 08:00"),
            location,
            1,
        )

    moved, repaired, deleted, unchanged = 1, 2, 3, 4
    write_tables(
        data_dir,
        imaging_orders=[
            order(n, None if n == repaired else "2025-01-06 08:00", location=n)
            for n in range(1, 5)
        ],
        imaging_reports=[
            report(n, n, "2025-01-06 10:00", critical=n == moved) for n in range(1, 5)
        ],
        order_changes=[
            make_change(moved, "UPSERT", location=9),
            make_change(repaired, "UPSERT", location=repaired),
            make_change(deleted, "DELETE", location=deleted),
            make_change(unchanged, "UPSERT", location=unchanged),
        ],
    )
    assert collect_sorted_rows(correction_impact(spark, data_dir)) == [
        (RUN_TIME, "CT", moved, 1, -1, -1, -2.0),
        (RUN_TIME, "CT", repaired, 1, 1, 0, 2.0),
        (RUN_TIME, "CT", deleted, 1, -1, 0, -2.0),
        (RUN_TIME, "CT", 9, 1, 1, 1, 2.0),
    ]


def test_correction_impact_equals_summary_delta(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["imaging_orders"] += [order(1000, "2025-12-10", physician=7)] * 2
    tables["imaging_reports"].append(report(1000, 1000, "2025-12-11"))
    tables["order_changes"].append(
        (1000, 1000, "UPSERT", RUN_TIME, *order(1000, "2025-12-10", physician=8)[1:])
    )
    latest_changes = {
        change[1]: change
        for change in sorted(tables["order_changes"], key=lambda row: (row[3], row[0]))
    }
    corrected = [
        row for row in tables["imaging_orders"] if row[0] not in latest_changes
    ]
    corrected += [
        (order_id, *change[4:])
        for order_id, change in latest_changes.items()
        if change[2] != "DELETE"
    ]
    before_dir = write_tables(tmp_path / "before", **tables)
    after_dir = write_tables(
        tmp_path / "after", **(tables | {"imaging_orders": corrected})
    )

    residuals = Counter()
    for sign, input_dir in ((-1, before_dir), (1, after_dir)):
        for *group_key, study_count, mean_hours, critical_count in turnaround_by_ids(
            spark, input_dir
        ).collect():
            for metric_index, value in enumerate(
                (study_count, critical_count, study_count * mean_hours)
            ):
                residuals[*group_key, metric_index] += sign * value
    impact = [
        row[1:]
        for row in collect_sorted_rows(correction_impact(spark, before_dir))
        if row[0] == LATEST_RUN
    ]
    for row in impact:
        for metric_index, value in enumerate(row[3:]):
            residuals[*row[:3], metric_index] -= value
    assert max(map(abs, residuals.values())) < 1e-6
    assert {("CT", 1, 7, -2, 0, -48.0), ("CT", 1, 8, 1, 0, 24.0)} <= set(impact)


def test_overcount_totals_match_summary_for_each_run(spark, awkward_dir):
    overcounts = collect_sorted_rows(
        summary_overcount(spark, awkward_dir), "as_of", "location_id", "total_studies"
    )
    for as_of in (PREVIOUS_RUN, LATEST_RUN):
        summary_totals = (
            turnaround_by_ids(spark, awkward_dir, as_of)
            .groupBy("location_id")
            .sum("total_studies")
        )
        assert [
            row[1:] for row in overcounts if row[0] == as_of
        ] == collect_sorted_rows(summary_totals)


def test_placeholder_studies_are_retained_without_location_attribution(spark, data_dir):
    write_tables(
        data_dir,
        imaging_orders=[
            order(1, "2025-01-01"),
            order(2, "2025-01-01", patient=PLACEHOLDER_ID),
        ],
        imaging_studies=[
            study("known"),
            *[study("unknown", patient=PLACEHOLDER_ID, score=10)] * 2,
        ],
    )
    links = collect_sorted_rows(
        study_order_links(spark, data_dir), "study_id", "link", "order_id"
    )
    assert links == [("known", "linked", 1), ("unknown", "untraceable", None)]
    quality = collect_sorted_rows(
        image_quality_by_location(spark, data_dir),
        "location_id",
        "studies",
        "poor_studies",
    )
    assert quality == [(None, 1, 1), (1, 1, 0)]


def test_rekeyed_orders_excludes_different_exams_and_placeholder_patients(
    spark, data_dir
):
    exams = ("PET", "MAMMO", "mg ", None, None)
    orders = [
        order(order_id, f"2025-01-06 08:0{order_id}", modality=exam)
        for order_id, exam in enumerate(exams)
    ]
    orders += [
        order(order_id, f"2025-01-06 08:0{order_id}", patient=PLACEHOLDER_ID)
        for order_id in (8, 9)
    ]
    rekeyed = rekeyed_orders(spark, write_tables(data_dir, imaging_orders=orders))
    assert collect_sorted_rows(rekeyed, "order_id", "exam", "repeats_order_id") == [
        (2, "MAMMO", 1)
    ]


def test_order_lifecycle_assigns_each_stage(spark, data_dir):
    write_tables(
        data_dir,
        imaging_orders=[
            order(1, "2025-01-01 08:00"),
            order(2, "2025-01-01 08:05"),
            order(3, "2025-01-01 08:00", patient=2),
            order(4, "2025-01-01 12:00", patient=2),
            order(5, "2025-01-01 08:00", patient=PLACEHOLDER_ID),
            order(6, "2025-01-01 08:00", patient=3),
        ],
        order_changes=[(1, 4, "DELETE", RUN_TIME, None, None, None, None, None)],
        imaging_studies=[
            study("a"),
            study("retake", day="2025-01-02"),
            study("b", 2),
            study("c", PLACEHOLDER_ID),
        ],
        imaging_reports=[report(1, 1, None, critical=None)] * 2,
    )
    assert collect_sorted_rows(
        order_lifecycle(spark, data_dir),
        "order_id",
        "study_id",
        "reports",
        "ever_critical",
        "stage",
    ) == [
        (1, "a", 1, False, "reported"),
        (2, None, 0, False, "rekeyed"),
        (3, "b", 0, False, "unread"),
        (5, None, 0, False, "untraceable"),
        (6, None, 0, False, "not_scanned"),
    ]


def test_patient_change_applies_to_orders_at_or_after_change_time(spark, data_dir):
    write_tables(
        data_dir,
        patients=[(1, "Old Name", "1980", "F")],
        patient_changes=[
            (n, n, to_datetime("2025-01-06 08:00"), "New Name", "1980", None)
            for n in (1, 2)
        ],
        imaging_orders=[
            order(1, "2025-01-06 07:59"),
            order(2, "2025-01-06 08:00"),
            order(3, "2025-01-01", patient=2),
        ],
    )
    assert collect_sorted_rows(
        order_demographics(spark, data_dir),
        "order_id",
        "patient_name",
        "gender",
        "changed_since",
    ) == [
        (1, "Old Name", "F", True),
        (2, "New Name", None, False),
        (3, None, None, False),
    ]


def test_patient_merge_audit_assigns_each_status(spark, data_dir):
    merge_pairs = [(1, 9), (1, 2), (2, 3), (1, 1), (5, 4), (4, 5)]
    write_tables(
        data_dir,
        patients=[(3, "Patient 3", "1980", "F")],
        patient_merges=[
            (merge_id, *ids, to_datetime("2025-01-06"))
            for merge_id, ids in enumerate(merge_pairs)
        ],
    )
    assert collect_sorted_rows(
        patient_merge_audit(spark, data_dir),
        "merge_id",
        "standing",
        "survivor_id",
        "is_registered",
    ) == [
        (0, "superseded", 3, True),
        (1, "chained", 3, True),
        (2, "final", 3, True),
        (3, "self_merge", 3, True),
        (4, "circular", 4, False),
        (5, "circular", 4, False),
    ]


def test_failures_differing_only_in_numbers_are_grouped_as_one_cause(spark, data_dir):
    events = [
        ("a", "08:00", "FAILED", "Disk 1 is full.\nat step 1\nat step 2"),
        ("b", "09:30", "SUCCESS", None),
        ("c", "10:00", "FAILED", "Disk 22 is full.\nat step 7"),
    ]
    log = [
        (
            job_id,
            "load",
            to_datetime("2025-01-06"),
            to_datetime(f"2025-01-06 {end}"),
            *outcome,
        )
        for job_id, end, *outcome in events
    ]
    causes = audit_failure_causes(spark, write_tables(data_dir, audit_log=log))
    assert collect_sorted_rows(
        causes, "cause", "failures", "unresolved", "max_outage_hrs"
    ) == [("Disk # is full. | at step #", 2, 1, 1.5)]
