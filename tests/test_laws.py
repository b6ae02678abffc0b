"""Tests for invariants that must hold across job results for any input."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from scanledger.plans.summary.stages import (
    recent_clean_pairs,
    recent_rejected_pairs,
    recent_report_orders,
    turnaround_by_ids,
)
from scanledger.plans.timeline.job import modality_pivot, study_gap
from tests.support import collect_sorted_rows


def test_every_recent_pair_is_either_counted_or_rejected(spark, awkward_dir):
    [(total_studies,)] = collect_sorted_rows(
        turnaround_by_ids(spark, awkward_dir), F.sum("total_studies")
    )
    rejected_count = recent_rejected_pairs(spark, awkward_dir).count()
    assert total_studies == recent_clean_pairs(spark, awkward_dir).count()
    assert (
        rejected_count > 0
        and total_studies + rejected_count
        == recent_report_orders(spark, awkward_dir).count()
    )


def test_higher_min_quality_never_increases_study_counts(spark, awkward_dir):
    pivots = [
        modality_pivot(spark, awkward_dir, min_quality)
        for min_quality in (0, 60, 80, 101)
    ]
    for lenient, strict in pairwise(
        dict(collect_sorted_rows(pivot, "patient_id", "total_studies"))
        for pivot in pivots
    ):
        assert strict != lenient and all(
            count <= lenient[patient] for patient, count in strict.items()
        )


def test_study_gaps_sum_to_date_span_per_patient(spark, awkward_dir):
    span = datediff(F.max("study_date"), F.min("study_date"))
    patients_df = (
        study_gap(spark, awkward_dir)
        .groupBy("patient_id")
        .agg(F.sum("time_since_last"), span)
    )
    assert all(
        (gap_sum or 0) == (span_days or 0)
        for _, gap_sum, span_days in collect_sorted_rows(patients_df)
    )
