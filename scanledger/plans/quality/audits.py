"""Audit data quality issues that the timeline and the summary silently ignore."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from scanledger.functions.columns import is_true
from scanledger.functions.dates import hours_between, week_start
from scanledger.functions.modality import modality_group, normalize_modality
from scanledger.operators.pairs import (
    MISSING_ORDER_TIME,
    MISSING_REPORT_TIME,
    get_unique_pairs,
    with_quality_issue,
)
from scanledger.operators.skew import apply_per_key
from scanledger.sources import (
    ORDERS,
    PHYSICIANS,
    STUDIES,
    read_orders,
    read_reports,
    read_table,
)


def modality_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw modality value in the studies and orders with its modality group and row count.

    ``relaxed_modality`` is the group the value would map to if case and extraneous characters were ignored.
    """
    raw_modalities = [
        read_table(spark, data_dir, source).select(
            lit(source.name).alias("source_table"), "modality"
        )
        for source in (STUDIES, ORDERS)
    ]
    return (
        reduce(DataFrame.union, raw_modalities)
        .groupBy("source_table", "modality")
        .agg(
            modality_group().alias("normalized_modality"),
            modality_group(normalize_modality()).alias("relaxed_modality"),
            count("*").alias("row_count"),
        )
    )


def data_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue counts and the share of pairs rejected for a missing timestamp, per location and arrival week."""
    physician_ids = read_table(spark, data_dir, PHYSICIANS).select("physician_id")
    issue = col("data_quality_issue")
    return (
        with_quality_issue(
            get_unique_pairs(
                read_reports(spark, data_dir), read_orders(spark, data_dir)
            )
        )
        .join(
            physician_ids, col("attending_physician_id") == col("physician_id"), "left"
        )
        .groupBy("location_id", week_start("received_at").alias("week_start"))
        .agg(
            count("*").alias("reports"),
            count_if(issue == MISSING_REPORT_TIME).alias("missing_report_time"),
            count_if(issue == MISSING_ORDER_TIME).alias("missing_order_time"),
            (count(issue) / count("*")).alias("reject_rate"),
            count_if(col("report_datetime") < col("order_datetime")).alias(
                "report_before_order"
            ),
            count_if(isnull("critical_finding_flag")).alias("missing_flag"),
            count_if(isnull("physician_id")).alias("unknown_physician"),
        )
    )


def report_addenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple reports, which the summary overcounts, and how their critical flag changed.

    Reports are sorted by timestamp (nulls last), then by ID. A null flag is treated as not critical.
    """
    report_struct = struct(
        isnull("report_datetime").alias("untimed"),
        "report_datetime",
        "report_id",
        is_true("critical_finding_flag").alias("critical"),
    )

    def get_first_and_last(reports: DataFrame) -> DataFrame:
        per_order = reports.dropDuplicates(["order_id", "report_id"]).groupBy(
            "order_id"
        )
        return per_order.agg(
            count("*").alias("reports"),
            F.min(report_struct).alias("first"),
            F.max(report_struct).alias("last"),
        )

    orders_with_addenda = apply_per_key(
        read_reports(spark, data_dir), "order_id", get_first_and_last
    ).filter(col("reports") > 1)
    was_critical = col("first.critical")
    is_critical = col("last.critical")
    return orders_with_addenda.select(
        "order_id",
        "reports",
        col("first.report_id").alias("first_report_id"),
        col("last.report_id").alias("last_report_id"),
        hours_between("first.report_datetime", "last.report_datetime").alias(
            "hours_between"
        ),
        when(was_critical == is_critical, "none")
        .when(is_critical, "raised")
        .otherwise("cleared")
        .alias("flag_change"),
    )
