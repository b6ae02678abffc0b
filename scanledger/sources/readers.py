"""Batch and streaming readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanledger.functions.dates import parse_date
from scanledger.settings import BATCH_BYTES
from scanledger.sources.schemas import ORDERS, PATIENTS, REPORTS, STUDIES, SourceTable


def _get_validated_path(spark: SparkSession, data_dir: str, table: SourceTable) -> str:
    """Return the table path after validating its schema, since Spark silently reads missing columns as null."""
    path = f"{data_dir}/{table.name}.parquet"
    try:
        table.check(dict(spark.read.parquet(path).dtypes))
    except AnalysisException as error:
        is_empty_dir = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty_dir:
            raise
    return path


def read_table(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read a raw table with its declared schema; raise ``SchemaError`` on a missing column or wrong type."""
    return spark.read.schema(table.ddl).parquet(
        _get_validated_path(spark, data_dir, table)
    )


def read_stream(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Stream a raw table with its declared schema, picking up new files as they arrive."""
    _get_validated_path(spark, data_dir, table)
    # The file source rejects a single-file path but accepts a glob, which matches either a file or a directory.
    pattern = f"{data_dir}/{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
        .parquet(pattern)
    )


def with_parsed_dates(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Parse the table's date string columns; unparseable values become null."""
    return rows.withColumns({column: parse_date(column) for column in table.date_texts})


def read_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all studies, parsing ``study_date`` as a date."""
    return with_parsed_dates(read_table(spark, data_dir, STUDIES), STUDIES)


def read_dated_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read studies with a parseable ``study_date``."""
    return read_studies(spark, data_dir).filter(col("study_date").isNotNull())


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient registry, parsing ``dob`` as a date."""
    return with_parsed_dates(read_table(spark, data_dir, PATIENTS), PATIENTS)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders."""
    return read_table(spark, data_dir, ORDERS)


def read_timed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders with a non-null ``order_datetime``."""
    return read_orders(spark, data_dir).filter(col("order_datetime").isNotNull())


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reports."""
    return read_table(spark, data_dir, REPORTS)


def read_signed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports with a non-null ``report_datetime``."""
    return read_reports(spark, data_dir).filter(col("report_datetime").isNotNull())
