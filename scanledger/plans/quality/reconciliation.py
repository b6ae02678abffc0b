"""Reconcile related tables to find unmatched records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from scanledger.functions.dates import day_of
from scanledger.functions.modality import modality_group
from scanledger.operators.ordered import FirstAfter, LastBefore, with_ordered_columns
from scanledger.sources import (
    LOCATIONS,
    PHYSICIANS,
    read_dated_studies,
    read_orders,
    read_patients,
    read_reports,
    read_studies,
    read_table,
    read_timed_orders,
)


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for unmatched join keys that the timeline and the summary drop or cannot resolve to a name."""
    orders = read_orders(spark, data_dir)
    unmatched_dfs = [
        _find_unmatched_ids(
            study_without_patient=read_studies(spark, data_dir).select("patient_id"),
            patient_without_study=read_patients(spark, data_dir).select("patient_id"),
        ),
        _find_unmatched_ids(
            report_without_order=read_reports(spark, data_dir).select("order_id"),
            order_without_report=orders.select("order_id"),
        ),
        _find_unmatched_ids(
            unknown_physician=orders.select("attending_physician_id"),
            idle_physician=read_table(spark, data_dir, PHYSICIANS).select(
                "physician_id"
            ),
        ),
        _find_unmatched_ids(
            unknown_location=orders.select("location_id"),
            idle_location=read_table(spark, data_dir, LOCATIONS).select("location_id"),
        ),
    ]
    return reduce(DataFrame.union, unmatched_dfs)


def _find_unmatched_ids(**sides: DataFrame) -> DataFrame:
    """Return the IDs present in only one of two single-column DataFrames.

    Each keyword name becomes the ``problem`` label for that side's unmatched IDs. Counting both sides in one
    aggregation finds mismatches in both directions with a single shuffle and no join.
    """
    (left_problem, left), (right_problem, right) = sides.items()
    ids = (
        left.select("*", lit(True))
        .union(right.select("*", lit(False)))
        .toDF("unmatched_id", "is_left")
    )
    counts = ids.groupBy("unmatched_id").agg(
        count_if("is_left").alias("left_rows"), count("*").alias("row_count")
    )
    left_count = col("left_rows")
    problem = when(left_count == col("row_count"), left_problem).when(
        left_count == 0, right_problem
    )
    return counts.select(problem.alias("problem"), "unmatched_id", "row_count").filter(
        col("problem").isNotNull()
    )


def order_study_reconciliation(
    spark: SparkSession, data_dir: str, within_days: int = 3
) -> DataFrame:
    """Find orders with no subsequent study and studies with no preceding order.

    No foreign key links the tables, so records match on patient and modality group, with the study dated 0 to
    ``within_days`` days after the order. The tables are unioned and sorted by date, with orders before same-day
    studies, so each record only needs to be compared with the nearest record of the other type.
    """
    modality = modality_group().alias("modality")
    orders = read_timed_orders(spark, data_dir).select(
        lit(False),
        col("order_id").cast("string"),
        "patient_id",
        modality,
        day_of("order_datetime"),
    )
    studies = read_dated_studies(spark, data_dir).select(
        lit(True), "study_id", "patient_id", modality, "study_date"
    )
    record_columns = ["record_id", "patient_id", "modality", "record_date"]

    is_study = col("is_study")
    record_date = col("record_date")
    date_columns = {
        "order_day": when(~is_study, record_date),
        "study_day": when(is_study, record_date),
    }
    records = with_ordered_columns(
        orders.union(studies)
        .toDF("is_study", *record_columns)
        .withColumns(date_columns),
        by=["patient_id", "modality"],
        order=["record_date", "is_study", "record_id"],
        columns={
            "last_order": LastBefore("order_day"),
            "next_study": FirstAfter("study_day"),
        },
        drop_copies=True,
    )
    gap_days = when(is_study, datediff(record_date, "last_order")).otherwise(
        datediff("next_study", record_date)
    )
    problem = (
        when(is_study, "study_without_order")
        .otherwise("order_without_study")
        .alias("problem")
    )
    return records.filter(gap_days.isNull() | (gap_days > within_days)).select(
        problem, *record_columns
    )
