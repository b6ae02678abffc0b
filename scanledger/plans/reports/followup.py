"""Longitudinal tracking of findings: follow-up compliance and lesion size changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lower,
    regexp_extract,
    unix_date,
    when,
)

from scanledger.operators.joins import lookup_join
from scanledger.operators.report_xml import explode_lesions, with_report_fields
from scanledger.parameters import PERIOD_END
from scanledger.sources import read_dated_studies
from scanledger.storage.workspace import materialize

# Regex for a follow-up recommendation, and the number of days in each interval unit.
_FOLLOWUP_PATTERN = r"(?i)recheck in (\d\d?) (week|month)"
_DAYS_PER_WEEK, _DAYS_PER_MONTH = 7, 30


def followup_compliance(
    spark: SparkSession,
    data_dir: str,
    tolerance_days: int = 14,
    known_until: date = PERIOD_END,
) -> DataFrame:
    """Check whether follow-ups recommended in impressions ("Recheck in 6 weeks") took place on time.

    A recommendation is ``met`` by any later study within ``tolerance_days`` of its due date. Otherwise it is
    ``pending`` if the tolerance window ends after ``known_until``, and ``missed`` if not.
    """
    studies = read_dated_studies(spark, data_dir)
    amount, unit = (
        regexp_extract("impression", _FOLLOWUP_PATTERN, group) for group in (1, 2)
    )
    wait_days = amount.try_cast("int") * when(
        lower(unit) == "week", _DAYS_PER_WEEK
    ).otherwise(_DAYS_PER_MONTH)
    recommendations = materialize(
        with_report_fields(studies, "impression")
        .filter(col("impression").rlike(_FOLLOWUP_PATTERN))
        .select(
            "study_id",
            "patient_id",
            "study_date",
            date_add("study_date", wait_days).alias("due_date"),
        )
    )

    start_date = greatest(
        date_add("study_date", 1), date_sub("due_date", tolerance_days)
    )
    end_date = date_add("due_date", tolerance_days)

    # Bin dates by the length of the tolerance window, so each recommendation joins to at most two bins.
    def date_bin(day: Column) -> Column:
        return floor(unix_date(day) / (2 * tolerance_days + 1))

    visits = studies.groupBy("patient_id", date_bin(col("study_date")).alias("block"))
    binned = recommendations.withColumn(
        "block", explode(array(date_bin(start_date), date_bin(end_date)))
    )
    earliest_match = array_min(
        F.filter("days", lambda day: day.between(start_date, end_date))
    )
    outcome = (
        when(isnotnull("followup_date"), "met")
        .when(end_date > known_until, "pending")
        .otherwise("missed")
    )
    return (
        lookup_join(
            binned,
            visits.agg(collect_set("study_date").alias("days")),
            "patient_id",
            "block",
            how="left",
        )
        .groupBy(*recommendations.columns)
        .agg(F.min(earliest_match).alias("followup_date"))
        .withColumn("outcome", outcome)
    )


def lesion_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily maximum lesion size per patient and site, and its change since the previous measurement."""
    daily_sizes = (
        explode_lesions(read_dated_studies(spark, data_dir))
        .filter(isnotnull("site") & col("mm").rlike(r"^\d{1,4}\z"))
        .groupBy("patient_id", "site", "study_date")
        .agg(F.max(col("mm").cast("int")).alias("size_mm"))
    )
    site_window = Window.partitionBy("patient_id", "site").orderBy("study_date")
    return daily_sizes.withColumns(
        {
            "previous_date": lag("study_date").over(site_window),
            "change_mm": col("size_mm") - lag("size_mm").over(site_window),
        }
    )
