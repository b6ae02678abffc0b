"""Transformations that build the patient timeline. ``study_date`` and ``dob`` must be date columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from scanledger.operators.ordered import with_lag

# The modalities whose latest date the timeline shows, in column order.
TIMELINE_MODALITIES = ("CT", "MRI", "XRAY")


def keep_quality(studies: DataFrame, min_quality: int) -> DataFrame:
    """Return the studies that score at least ``min_quality``, dropping those with a null score."""
    return studies.filter(col("quality_score") >= min_quality)


def with_study_gap(studies: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``time_since_last`` (days) from the patient's previous row.

    Rows are ordered by date (nulls first), then by ``study_id``. When several studies share a date, the lowest id
    gets the gap and the others, including duplicates, get 0.
    """
    lagged = with_lag(
        studies,
        ["patient_id"],
        ["study_date", "study_id"],
        {"previous_date": "study_date"},
    )
    return lagged.withColumn("time_since_last", datediff("study_date", "previous_date"))


def last_date_column(modality: str) -> str:
    """Return the timeline column name for a modality."""
    return f"last_{modality.lower()}"


def pivot_modalities(
    studies: DataFrame, modalities: Sequence[str] = TIMELINE_MODALITIES
) -> DataFrame:
    """Pivot to one row per patient: the latest date per listed modality (exact match) and overall ``total_studies``."""
    last_dates = [
        F.max(when(col("modality") == modality, col("study_date"))).alias(
            last_date_column(modality)
        )
        for modality in modalities
    ]
    return studies.groupBy("patient_id").agg(
        *last_dates, count("*").alias("total_studies")
    )


def timeline_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge pivoted rows, equivalent to pivoting all their studies together."""
    last_dates = [
        F.max(column).alias(column)
        for column in map(last_date_column, TIMELINE_MODALITIES)
    ]
    return [*last_dates, F.sum("total_studies").alias("total_studies")]


def join_patients(per_patient: DataFrame, patients: DataFrame) -> DataFrame:
    """Prepend the demographic columns to per-patient rows, dropping ids that are not in the registry."""
    return patients.select("patient_id", "patient_name", "dob", "gender").join(
        per_patient, "patient_id"
    )


def build_timeline(
    studies: DataFrame,
    patients: DataFrame,
    min_quality: int = 0,
    modalities: Sequence[str] = TIMELINE_MODALITIES,
) -> DataFrame:
    """Build the timeline of every registered patient with a study that scores at least ``min_quality``.

    Studies are aggregated to one row per patient first, so a patient with very many studies cannot skew the join.
    """
    return join_patients(
        pivot_modalities(keep_quality(studies, min_quality), modalities), patients
    )
