"""The timeline job and its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.pairs import with_modality_group
from scanledger.operators.report_xml import with_report_fields
from scanledger.operators.studies import (
    TIMELINE_MODALITIES,
    build_timeline,
    keep_quality,
    pivot_modalities,
    with_study_gap,
)
from scanledger.parameters import parse_int
from scanledger.sources import read_patients, read_studies
from scanledger.storage.tables import publish
from scanledger.storage.workspace import new_work_path

STUDY_COLUMNS = ("study_id", "patient_id", "modality", "study_date", "quality_score")


def patient_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_quality: str | int = "0",
) -> DataFrame:
    """Publish each patient's latest CT, MRI and X-ray dates, study count and demographics.

    Studies below ``min_quality`` are ignored. Only the exact values CT, MRI and XRAY populate a date, while
    ``total_studies`` counts every row, including other modalities, undated studies and redelivered duplicates.
    """
    threshold = parse_int("min_quality", min_quality)
    timeline = build_timeline(
        read_studies(spark, data_dir), read_patients(spark, data_dir), threshold
    )
    return publish(
        timeline, f"{output_dir or new_work_path(spark, 'timeline')}/patient_timeline"
    )


def patient_timeline_normalized(
    spark: SparkSession, data_dir: str, min_quality: int = 0
) -> DataFrame:
    """Build the timeline by modality group, so aliases, ultrasound and other exams also populate a latest date."""
    studies = with_modality_group(read_studies(spark, data_dir))
    return build_timeline(
        studies,
        read_patients(spark, data_dir),
        min_quality,
        (*TIMELINE_MODALITIES, "US", "OTHER"),
    )


def build_study_history(studies: DataFrame, min_quality: int) -> DataFrame:
    """Build the ``study_history`` rows. Reports are parsed first to avoid shuffling the raw XML."""
    return (
        studies.transform(keep_quality, min_quality)
        .transform(with_report_fields)
        .select(*STUDY_COLUMNS, "report_title", "impression")
        .transform(with_study_gap)
        .drop("previous_date")
    )


def study_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_quality: str | int = "80",
) -> DataFrame:
    """Publish studies that meet ``min_quality`` with title, impression and days since the patient's previous study.

    Gaps are computed after the quality filter, and the raw XML is not stored.
    """
    threshold = parse_int("min_quality", min_quality)
    history = build_study_history(read_studies(spark, data_dir), threshold)
    return publish(
        history, f"{output_dir or new_work_path(spark, 'timeline')}/study_history"
    )


def study_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the patient's previous study for every study row, regardless of quality."""
    return with_study_gap(
        read_studies(spark, data_dir).select("study_id", "patient_id", "study_date")
    )


def quality_filter(
    spark: SparkSession, data_dir: str, min_quality: int = 80
) -> DataFrame:
    """Return the typed study rows that meet the minimum quality score."""
    return keep_quality(read_studies(spark, data_dir), min_quality).select(
        *STUDY_COLUMNS
    )


def modality_pivot(
    spark: SparkSession, data_dir: str, min_quality: int = 0
) -> DataFrame:
    """Return the timeline before the registry join, so unregistered patient ids are included."""
    return pivot_modalities(keep_quality(read_studies(spark, data_dir), min_quality))
