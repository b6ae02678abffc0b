"""Imaging utilization metrics: CT exposure, usage by age and gender, and cohort return rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    left,
    lit,
    month,
    unix_date,
    when,
    year,
)

from scanledger.functions.dates import age_in_years, month_start
from scanledger.operators.joins import lookup_join
from scanledger.operators.pairs import with_modality_group
from scanledger.operators.skew import apply_per_key
from scanledger.sources import read_dated_studies, read_patients

OLDEST_AGE_BAND = 90
UNKNOWN_AGE_BAND = -1


def ct_rolling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 90-day, 365-day and cumulative CT counts for each patient and day with a CT study."""
    patient_window = Window.partitionBy("patient_id").orderBy("day_no")

    def sum_from(start_offset: int) -> Column:
        return F.sum("ct_that_day").over(
            patient_window.rangeBetween(start_offset, Window.currentRow)
        )

    def compute_exposure(studies: DataFrame) -> DataFrame:
        daily_counts = studies.groupBy("patient_id", "study_date").agg(
            count_distinct("study_id").alias("ct_that_day")
        )
        totals = {
            "ct_90_days": sum_from(-89),
            "ct_365_days": sum_from(-364),
            "ct_to_date": sum_from(Window.unboundedPreceding),
        }
        return (
            daily_counts.withColumn("day_no", unix_date("study_date"))
            .withColumns(totals)
            .drop("day_no")
        )

    return apply_per_key(
        read_dated_studies(spark, data_dir).filter(col("modality") == "CT"),
        "patient_id",
        compute_exposure,
    )


def utilization_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies and distinct patients by modality group, ten-year age band on the study date, and gender.

    The age band is -1 if the birth date is unparseable or after the study date. Unregistered patients are excluded.
    """
    studies = with_modality_group(read_dated_studies(spark, data_dir))
    age = col("age")
    age_band = when(age >= 0, least(age - age % 10, lit(OLDEST_AGE_BAND))).otherwise(
        UNKNOWN_AGE_BAND
    )
    gender_initial = left("gender", lit(1))
    gender = (
        when(gender_initial.isin("F", "f"), "F")
        .when(gender_initial.isin("M", "m"), "M")
        .otherwise("OTHER")
    )
    patients = read_patients(spark, data_dir).withColumn("gender", gender)
    return (
        lookup_join(studies, patients, "patient_id", once_per="study_id")
        .withColumn("age", age_in_years("dob", "study_date"))
        .groupBy("modality", age_band.alias("age_band"), "gender")
        .agg(
            count("*").alias("studies"), count_distinct("patient_id").alias("patients")
        )
    )


def cohort_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into cohorts by first study month and compute the share with a study in each later month."""
    visits = read_dated_studies(spark, data_dir).select(
        "patient_id", month_start("study_date").alias("month")
    )
    # The set is bounded to one entry per calendar month, regardless of the patient's study count.
    active_months = visits.groupBy("patient_id").agg(
        collect_set("month").alias("months")
    )
    months_later = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    return (
        active_months.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_patients"))
        .withColumn(
            "cohort_patients",
            F.max("active_patients").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("return_rate", col("active_patients") / col("cohort_patients"))
    )
