"""Analyze event sequences in patient histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
)

from scanledger.functions.dates import day_of
from scanledger.functions.modality import group_names, modality_bit
from scanledger.operators import quantiles
from scanledger.operators.joins import lookup_join
from scanledger.operators.ordered import (
    LastBefore,
    SumBefore,
    with_ordered_columns,
    with_lag,
)
from scanledger.operators.pairs import unique_orders, with_modality_group
from scanledger.operators.sequences import frequent_pathways
from scanledger.operators.skew import apply_per_key
from scanledger.sources import read_dated_studies, read_orders, read_signed_reports
from scanledger.storage.workspace import materialize

# Event types, in the sort order used for same-day events.
EVENT_TYPES = ("order", "study", "report")


def modality_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and gap in days of modality group transitions between a patient's consecutive studies."""
    studies = with_modality_group(read_dated_studies(spark, data_dir), "to_modality")
    lagged = with_lag(
        studies.select("patient_id", "study_date", "study_id", "to_modality"),
        by=["patient_id"],
        order=["study_date", "study_id"],
        columns={"from_modality": "to_modality", "previous_date": "study_date"},
        drop_copies=True,
    )
    gaps = lagged.filter(col("from_modality").isNotNull()).withColumn(
        "gap", datediff("study_date", "previous_date")
    )
    return quantiles.grouped_histograms(
        gaps, ["from_modality", "to_modality"], "gap"
    ).agg(
        quantiles.size().alias("transitions"),
        (
            quantiles.size()
            / F.sum(quantiles.size()).over(Window.partitionBy("from_modality"))
        ).alias("share"),
        quantiles.mean().alias("avg_gap_days"),
        quantiles.interpolated_quantile(0.5).alias("median_gap_days"),
    )


def care_episodes(
    spark: SparkSession, data_dir: str, max_pause_days: int = 30
) -> DataFrame:
    """Sessionize each patient's studies into episodes, splitting on gaps longer than ``max_pause_days``."""
    patient_window = Window.partitionBy("patient_id").orderBy("study_date")

    def sessionize(studies: DataFrame) -> DataFrame:
        return (
            studies.groupBy("patient_id", "study_date")
            .agg(
                count_distinct("study_id").alias("studies"),
                bit_or("group").alias("groups"),
            )
            .withColumn(
                "pause", datediff("study_date", lag("study_date").over(patient_window))
            )
            .withColumn(
                "episode_no",
                (count_if(col("pause") > max_pause_days).over(patient_window) + 1).cast(
                    "int"
                ),
            )
            .groupBy("patient_id", "episode_no")
            .agg(
                F.min("study_date").alias("first_date"),
                F.max("study_date").alias("last_date"),
                F.sum("studies").alias("studies"),
                group_names(bit_or("groups")).alias("modalities"),
            )
        )

    return apply_per_key(
        read_dated_studies(spark, data_dir).withColumn("group", modality_bit()),
        "patient_id",
        sessionize,
    )


def imaging_pathways(
    spark: SparkSession, data_dir: str, max_length: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Find frequent sequences of modality groups across patients, such as ``XRAY>CT>MRI``."""
    return frequent_pathways(
        read_dated_studies(spark, data_dir), max_length, min_support
    )


def patient_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered timeline of each patient's orders, studies and reports, with the days between events."""

    def to_events(
        df: DataFrame, event_type: str, id_column: str, event_date: Column
    ) -> DataFrame:
        return df.filter(event_date.isNotNull()).select(
            "patient_id",
            event_date.alias("event_date"),
            lit(EVENT_TYPES.index(event_type)).alias("type_no"),
            col(id_column).cast("string").alias("record_id"),
        )

    orders = read_orders(spark, data_dir)
    reports = lookup_join(
        read_signed_reports(spark, data_dir),
        apply_per_key(orders, "order_id", unique_orders),
        "order_id",
    )
    timeline = with_ordered_columns(
        to_events(orders, "order", "order_id", day_of("order_datetime"))
        .union(
            to_events(
                read_dated_studies(spark, data_dir),
                "study",
                "study_id",
                col("study_date"),
            )
        )
        .union(
            materialize(
                to_events(reports, "report", "report_id", day_of("report_datetime"))
            )
        ),
        by=["patient_id"],
        order=["event_date", "type_no", "record_id"],
        columns={
            "earlier": SumBefore(lit(1)),
            "previous_date": LastBefore("event_date"),
        },
        drop_copies=True,
    )
    return timeline.select(
        "patient_id",
        (col("earlier") + 1).alias("event_no"),
        lit(list(EVENT_TYPES))[col("type_no")].alias("event_type"),
        "record_id",
        "event_date",
        datediff("event_date", "previous_date").alias("days_since_previous"),
    )
