"""Validate the input tables against their declared schemas before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct

from scanledger.functions.dates import parse_date
from scanledger.sources import (
    LOCATIONS,
    ORDERS,
    PATIENTS,
    PHYSICIANS,
    REPORTS,
    STUDIES,
    SourceTable,
    read_table,
)
from scanledger.storage.tables import publish
from scanledger.storage.workspace import new_work_path

VALIDATED_TABLES = (STUDIES, PATIENTS, REPORTS, ORDERS, PHYSICIANS, LOCATIONS)


def validate_table(raw_df: DataFrame, source: SourceTable) -> DataFrame:
    """Run not-null, key uniqueness and date format checks in a single scan and return one row per check."""
    row_count = F.count("*")
    violations = {
        (column, "not_null"): row_count - F.count(column) for column in source.required
    }
    violations[source.key, "unique"] = row_count - count_distinct(source.key)
    violations |= {
        (column, "date"): F.count(column) - F.count(parse_date(column))
        for column in source.date_texts
    }
    checks = [
        struct(
            lit(column).alias("column_name"),
            lit(check).alias("check_name"),
            count.alias("violations"),
        )
        for (column, check), count in violations.items()
    ]
    check_results = raw_df.agg(
        row_count.alias("rows_checked"), array(*checks).alias("checks")
    )
    return check_results.select("rows_checked", inline("checks")).select(
        lit(source.name).alias("table_name"),
        "column_name",
        "check_name",
        "rows_checked",
        "violations",
        (col("violations") == 0).alias("passed"),
    )


def source_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a validation report for the six source tables used by the timeline and the summary.

    Invalid values are counted in the report; a missing column or a type mismatch raises ``SchemaError``.
    """
    results = [
        validate_table(read_table(spark, data_dir, source), source)
        for source in VALIDATED_TABLES
    ]
    return publish(
        reduce(DataFrame.union, results),
        f"{output_dir or new_work_path(spark, 'load')}/source_validation",
    )
