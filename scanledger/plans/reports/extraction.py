"""Extract fields from XML reports and monitor extraction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lit, when

from scanledger.functions.dates import month_start
from scanledger.operators.report_xml import (
    explode_element_paths,
    report_outline,
    with_report_fields,
    with_salvaged_fields,
)
from scanledger.sources import read_studies

FIELD_COLUMNS = ("study_id", "report_title", "impression")


def report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and impression for each study row; both are null if the report is missing or malformed."""
    return with_report_fields(read_studies(spark, data_dir)).select(*FIELD_COLUMNS)


def report_fields_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each study's title and impression, using lenient parsing to recover malformed or nonstandard reports."""
    return (
        with_salvaged_fields(read_studies(spark, data_dir))
        .select(*FIELD_COLUMNS)
        .distinct()
    )


def report_xml_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, incomplete, malformed and missing reports per arrival month."""
    has_title = isnotnull("report_title")
    has_impression = isnotnull("impression")
    parse_status = (
        when(coalesce("report_xml", lit("")) == "", "missing")
        .when(~col("well_formed"), "malformed")
        .when(has_title & has_impression, "complete")
        .when(has_title, "title_only")
        .when(has_impression, "impression_only")
        .otherwise("no_fields")
    )
    return (
        with_report_fields(read_studies(spark, data_dir))
        .groupBy(
            month_start("received_at").alias("month_start"),
            parse_status.alias("verdict"),
        )
        .agg(count_distinct("study_id").alias("studies"))
        .withColumn(
            "share",
            col("studies") / F.sum("studies").over(Window.partitionBy("month_start")),
        )
    )


def report_xml_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each element path in the well-formed reports with its first and last arrival time to detect schema drift.

    Reports are aggregated by XML structure first to avoid parsing a shared structure once per report.
    """
    outlines = (
        read_studies(spark, data_dir)
        .groupBy(report_outline().alias("report_xml"))
        .agg(
            count_distinct("study_id").alias("studies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return (
        explode_element_paths(outlines)
        .groupBy("element_path")
        .agg(
            F.sum("studies").alias("documents"),
            F.sum(col("studies") * col("elements")).alias("occurrences"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
