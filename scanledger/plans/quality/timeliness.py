"""Measure the ingestion latency of the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from scanledger.functions.dates import day_of, month_start
from scanledger.operators import quantiles
from scanledger.sources import (
    REPORTS,
    STUDIES,
    SourceTable,
    read_dated_studies,
    read_signed_reports,
)

QUANTILES = {"p50_days": 0.5, "p95_days": 0.95, "p99_days": 0.99}


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of study and report arrival delays in calendar days, per feed and arrival month.

    Use these to decide when a day's metrics are final and how long a reload's lookback window must be.
    """

    def compute_delays(
        df: DataFrame, source: SourceTable, event_time_column: str
    ) -> DataFrame:
        return df.dropDuplicates([source.key]).select(
            lit(source.name).alias("source_table"),
            month_start("received_at").alias("month_start"),
            datediff(day_of("received_at"), day_of(event_time_column)).alias("days"),
        )

    studies = compute_delays(read_dated_studies(spark, data_dir), STUDIES, "study_date")
    reports = compute_delays(
        read_signed_reports(spark, data_dir), REPORTS, "report_datetime"
    )
    return quantiles.grouped_histograms(
        studies.union(reports), ["source_table", "month_start"], "days"
    ).agg(
        quantiles.size().alias("arrivals"),
        *[
            quantiles.nearest_rank_quantile(probability).alias(name)
            for name, probability in QUANTILES.items()
        ],
        quantiles.maximum().alias("max_days"),
    )
