"""Tests for the timeline job: expected output on sample data and incremental merges."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from scanledger.plans.timeline.incremental import (
    merge_studies,
    merge_study_delivery,
    timeline_table,
)
from scanledger.plans.timeline.job import (
    patient_timeline,
    patient_timeline_normalized,
    study_gap,
    study_history,
)
from scanledger.sources import read_patients, read_studies
from scanledger.storage.tables import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_spec, collect_sorted_rows, study, write_tables

PATIENTS = [
    (patient_id, f"Patient {patient_id}", f"198{patient_id}-05-10", "F")
    for patient_id in (1, 2, 3, 4)
]
STUDIES = [
    study("study1", 1, "CT", "2025-01-01", 90),
    study("study2", 1, "MRI", "2025-01-15", 95),
    study("study3", 2, "XRAY", "2024-12-20", 85),
    study("study4", 1, "CT", "2025-02-10", 92),
    study("study5", 3, "MRI", "2025-03-01", 88),
    study("study6", 2, "CT", "2025-03-15", 91),
    study("study7", 1, "XRAY", "2025-03-20", 78),
    study("study8", 3, "CT", "2025-04-01", 96),
]
# Expected rows by min_quality: (patient ID, last CT, last MRI, last X-ray, study count).
EXPECTED_TIMELINES = {
    "0": [
        (1, "2025-02-10", "2025-01-15", "2025-03-20", 4),
        (2, "2025-03-15", None, "2024-12-20", 2),
        (3, "2025-04-01", "2025-03-01", None, 2),
    ],
    "80": [
        (1, "2025-02-10", "2025-01-15", None, 3),
        (2, "2025-03-15", None, "2024-12-20", 2),
        (3, "2025-04-01", "2025-03-01", None, 2),
    ],
    "90": [
        (1, "2025-02-10", "2025-01-15", None, 3),
        (2, "2025-03-15", None, None, 1),
        (3, "2025-04-01", None, None, 1),
    ],
    "97": [],
}


@pytest.mark.parametrize("min_quality", EXPECTED_TIMELINES)
def test_timeline_matches_expected_rows(spark, data_dir, output_dir, min_quality):
    patient_timeline(
        spark,
        write_tables(data_dir, imaging_studies=STUDIES, patients=PATIENTS),
        output_dir,
        min_quality,
    )
    stored_timeline = Table(spark, f"{output_dir}/patient_timeline").read()
    date_columns = [
        col(column).cast("string") for column in ("last_ct", "last_mri", "last_xray")
    ]
    assert (
        collect_sorted_rows(
            stored_timeline, "patient_id", *date_columns, "total_studies"
        )
        == EXPECTED_TIMELINES[min_quality]
    )


@pytest.mark.parametrize(
    ("min_quality", "gaps"),
    [(0, [None, 14, None, 26, None, 85, 38, 31]), (90, [None, 14, 26, None, None])],
)
def test_study_history_computes_days_since_previous_study(
    spark, data_dir, min_quality, gaps
):
    history = study_history(
        spark, write_tables(data_dir, imaging_studies=STUDIES), min_quality=min_quality
    )
    assert [
        gap for _, gap in collect_sorted_rows(history, "study_id", "time_since_last")
    ] == gaps


def test_rejects_non_integer_min_quality(spark, data_dir):
    with pytest.raises(ValueError, match="min_quality must be an integer"):
        patient_timeline(spark, data_dir, min_quality="79.5")


def test_modality_aliases_populate_dates_only_in_normalized_timeline(spark, data_dir):
    write_tables(
        data_dir,
        imaging_studies=[study("a", 1, "MR"), study("b", 1, "NM"), study("c", 99)],
        patients=PATIENTS,
    )
    columns = ("patient_id", "last_mri", "total_studies")
    assert collect_sorted_rows(patient_timeline(spark, data_dir), *columns) == [
        (1, None, 2)
    ]
    assert collect_sorted_rows(
        patient_timeline_normalized(spark, data_dir), *columns
    ) == [(1, date(2025, 1, 1), 2)]


def test_same_day_tie_assigns_gap_to_one_row_with_lowest_study_id(spark, data_dir):
    study_dates = [
        ("z", None),
        ("a", "2025-01-01"),
        ("s9", "2025-01-11"),
        ("s10", "2025-01-11"),
        ("s10", "2025-01-11"),
    ]
    gaps = study_gap(
        spark,
        write_tables(
            data_dir,
            imaging_studies=[study(study_id, day=day) for study_id, day in study_dates],
        ),
    )
    assert collect_sorted_rows(gaps, "study_id", "time_since_last") == [
        ("a", None),
        ("s10", 0),
        ("s10", 10),
        ("s9", 0),
        ("z", None),
    ]


def test_out_of_order_and_replayed_batches_match_full_timeline(
    spark, awkward_dir, tmp_path, output_dir
):
    studies = generate_edge_case_tables(seed=1)["imaging_studies"]
    batch_dirs = [
        write_tables(tmp_path / str(batch_id), imaging_studies=studies[batch_id::3])
        for batch_id in range(3)
    ]
    for batch_id in (2, 0, 2, 1, 0):
        timeline = merge_study_delivery(
            spark, awkward_dir, batch_dirs[batch_id], output_dir, batch_id
        )
    assert_matches_spec(timeline.drop("last_batch"), patient_timeline, awkward_dir)
    assert timeline_table(spark, output_dir).applied_batches() == [2, 0, 1]


def test_failed_merge_leaves_timeline_readable_and_can_be_retried(
    spark, data_dir, output_dir
):
    write_tables(data_dir, imaging_studies=STUDIES, patients=PATIENTS)
    studies = read_studies(spark, data_dir)
    patients = read_patients(spark, data_dir)
    table = timeline_table(spark, output_dir)
    merge_studies(table, studies, patients, batch=2)
    with pytest.raises(PySparkException):
        merge_studies(
            table,
            studies.filter(assert_true(col("study_id") != "study8").isNull()),
            patients,
            batch=1,
        )
    assert collect_sorted_rows(table.read(), "total_studies", "last_batch") == [
        (2, 2),
        (2, 2),
        (4, 2),
    ]
    merge_studies(table, studies, patients, batch=1)
    assert collect_sorted_rows(table.read(), "total_studies", "last_batch") == [
        (4, 2),
        (4, 2),
        (8, 2),
    ]
