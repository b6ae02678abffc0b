"""Analyses for choosing the timeline's minimum quality score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    map_from_arrays,
    when,
)

from scanledger.operators.ordered import FirstAfter, with_ordered_columns
from scanledger.operators.pairs import with_modality_group
from scanledger.operators.studies import TIMELINE_MODALITIES
from scanledger.sources import read_dated_studies, read_patients, read_studies

THRESHOLDS = range(0, 101, 10)


def quality_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies and patients the timeline would retain at each quality threshold from 0 to 100.

    A patient is retained if their highest score passes, so one aggregated row per patient covers every threshold.
    """
    score = col("quality_score")
    metric_scores = {"patients": score} | {
        f"{modality.lower()}_patients": when(col("modality") == modality, score)
        for modality in TIMELINE_MODALITIES
    }
    study_counts = array(*[count_if(score >= threshold) for threshold in THRESHOLDS])
    per_patient = (
        read_studies(spark, data_dir)
        .groupBy("patient_id")
        .agg(
            study_counts.alias("kept"),
            *[F.max(scores).alias(name) for name, scores in metric_scores.items()],
        )
        .join(read_patients(spark, data_dir), "patient_id", "left_semi")
    )

    def count_retained_patients(name: str) -> Column:
        return count_if(col(name) >= col("min_quality")).alias(name)

    by_threshold = explode(map_from_arrays(lit(list(THRESHOLDS)), "kept")).alias(
        "min_quality", "studies"
    )
    all_thresholds = spark.range(
        THRESHOLDS.start, THRESHOLDS.stop, THRESHOLDS.step, 1
    ).select(col("id").cast("int").alias("min_quality"), lit(0).alias("studies"))
    return (
        per_patient.select(by_threshold, *metric_scores)
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("min_quality")
        .agg(
            F.sum("studies").alias("total_studies"),
            *map(count_retained_patients, metric_scores),
        )
    )


def quality_retake_rates(
    spark: SparkSession, data_dir: str, within_days: int = 2
) -> DataFrame:
    """Compute the share of studies repeated within ``within_days``, per modality group and ten-point score band.

    A retake counts regardless of its own score. Scores outside 0 to 100 are scanner codes and are not banded.
    """
    studies = with_modality_group(read_dated_studies(spark, data_dir))
    sequenced = with_ordered_columns(
        studies.select(
            "patient_id", "modality", "study_date", "study_id", "quality_score"
        ),
        by=["patient_id", "modality"],
        order=["study_date", "study_id"],
        columns={"next_date": FirstAfter("study_date")},
        drop_copies=True,
    )
    is_retaken = datediff("next_date", "study_date") <= within_days
    return (
        sequenced.filter(col("quality_score").between(0, 100))
        .groupBy(
            "modality", floor("quality_score", lit(-1)).cast("int").alias("score_band")
        )
        .agg(count("*").alias("studies"), count_if(is_retaken).alias("retaken"))
        .withColumn("retake_rate", col("retaken") / col("studies"))
    )
