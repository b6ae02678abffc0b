"""Load raw tables into typed tables. Invalid rows are quarantined instead of failing the load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from scanledger.functions.dates import day_of
from scanledger.operators.registries import require_unique_ids
from scanledger.operators.skew import find_hot_keys
from scanledger.parameters import LATEST_WEEK, date_range
from scanledger.sources import (
    PATIENTS,
    STUDIES,
    SourceTable,
    read_reports,
    read_table,
    with_parsed_dates,
)
from scanledger.storage.quarantine import ValidatedTable
from scanledger.storage.tables import PartitionedTable
from scanledger.storage.workspace import new_work_path


def validate_rows(raw_df: DataFrame, source: SourceTable) -> DataFrame:
    """Parse dates and add ``failed_column``, the first required column that is null or has an unparseable date.

    Invalid rows also keep their original date strings in ``raw_<column>``.
    """
    raw_dates = {f"raw_{column}": col(column) for column in source.date_texts}
    failed_column = coalesce(
        *[when(isnull(column), column) for column in source.required]
    )
    validated = with_parsed_dates(raw_df.withColumns(raw_dates), source).withColumn(
        "failed_column", failed_column
    )
    return validated.withColumns(
        {name: when(isnotnull("failed_column"), col(name)) for name in raw_dates}
    )


def load_studies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load studies, quarantining rows with a missing required value or an unparseable date.

    Empty modalities, out-of-range scores and malformed XML are accepted. Records the accepted and quarantined row
    counts and returns both sets of rows in one DataFrame.
    """
    table = ValidatedTable(
        spark,
        f"{output_dir or new_work_path(spark, 'load')}/studies",
        reason="failed_column",
    )
    table.replace(validate_rows(read_table(spark, data_dir, STUDIES), STUDIES))
    table.record_counts()
    return table.read().select(
        "study_id",
        "patient_id",
        "modality",
        "study_date",
        "quality_score",
        "failed_column",
    )


def load_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the patient registry, quarantining rows with a missing required value or an unparseable birth date.

    Null or duplicate IDs fail the load. Empty names and future birth dates are accepted. Returns the accepted and
    quarantined rows in one DataFrame.
    """
    raw_df = read_table(spark, data_dir, PATIENTS)
    require_unique_ids({PATIENTS.key: raw_df})
    table = ValidatedTable(
        spark,
        f"{output_dir or new_work_path(spark, 'load')}/patients",
        reason="failed_column",
    )
    table.replace(validate_rows(raw_df, PATIENTS))
    return table.read().select(*PATIENTS.columns, "failed_column")


def reports_by_day_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the reports table partitioned by ``report_date``, with a separate partition for null timestamps."""
    return PartitionedTable(spark, f"{output_dir}/reports_by_day", "report_date")


def reload_report_days(
    spark: SparkSession, data_dir: str, output_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Reload and return the partitions from ``first_day`` through ``last_day``, leaving all others unchanged."""
    table = reports_by_day_table(spark, output_dir)
    days = date_range(first_day, last_day)
    reports = read_reports(spark, data_dir).filter(
        day_of("report_datetime").between(first_day, last_day)
    )
    table.replace_partitions(_partition_by_day(reports), *days)
    return table.read_partitions(*days)


def load_reports_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports partitioned by day, reload the latest summary window, and return per-partition statistics.

    Daily partitions let a summary run read only its window, and allow reloading a day when late reports arrive.
    """
    output_dir = output_dir or new_work_path(spark, "load")
    table = reports_by_day_table(spark, output_dir)
    table.replace(_partition_by_day(read_reports(spark, data_dir)))
    reload_report_days(
        spark, data_dir, output_dir, LATEST_WEEK.start.date(), LATEST_WEEK.as_of.date()
    )
    return (
        table.read()
        .groupBy("report_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("report_id").alias("distinct_reports"),
            count_if("critical_finding_flag").alias("critical_rows"),
            F.sum(coalesce(length("report_text"), lit(0))).alias("text_chars"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _partition_by_day(reports: DataFrame) -> DataFrame:
    """Add ``report_date`` and rebalance to one file per day, leaving skewed days unshuffled.

    Rebalancing uses compressed size, so it would send a day with many duplicate rows to a single task.
    """
    dated_reports = reports.withColumn("report_date", day_of("report_datetime"))
    hot_keys = find_hot_keys(dated_reports, ["report_date"])
    rebalanced = dated_reports.filter(~hot_keys.matches).hint(
        "rebalance", "report_date"
    )
    return (
        rebalanced.unionByName(dated_reports.filter(hot_keys.matches))
        if hot_keys
        else rebalanced
    )
