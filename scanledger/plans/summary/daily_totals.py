"""Daily turnaround totals, updated incrementally from report batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scanledger.functions.dates import day_of
from scanledger.operators.joins import compute_table_stats
from scanledger.operators.totals import (
    sum_aggregates,
    aggregate_order_totals,
    with_mean_turnaround,
)
from scanledger.sources import read_orders, read_reports
from scanledger.storage.tables import KeyedTable
from scanledger.storage.workspace import temporary_copy


def totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the totals table, keyed by report date, modality group and location. Merges skip unaffected dates."""
    key = ["report_date", "modality", "location_id"]
    return KeyedTable(spark, f"{output_dir}/daily_totals", key, fan_in=None)


def merge_reports(
    table: KeyedTable, reports: DataFrame, orders: DataFrame, batch: int
) -> None:
    """Merge a batch of reports into the totals, restating past dates for late-arriving reports.

    Idempotent: an already applied batch is skipped, so the totals always match a full recompute over all batches.
    """
    if batch in table.applied_batches():
        return
    stats = compute_table_stats(reports.drop("report_text"), "order_id")
    per_order = aggregate_order_totals(
        reports, orders, day_of("report_datetime").alias("report_date"), extent=stats
    )
    totals = per_order.groupBy(*table.key).agg(
        *sum_aggregates(), lit(1).alias("batches")
    )
    if not table.exists():
        table.add(totals, batch)
        return
    # The totals also determine which stored dates to update, so materialize them to avoid recomputing the join.
    with temporary_copy(table.spark, totals) as materialized_totals:
        table.add(materialized_totals, batch)


def read_totals(table: KeyedTable) -> DataFrame:
    """Read the totals and add mean turnaround; ``batches`` counts the batches that contributed to each row."""
    return with_mean_turnaround(table.read())


def merge_report_delivery(
    spark: SparkSession, data_dir: str, delivery_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Merge the reports in ``delivery_dir`` into the stored daily totals, using ``batch`` as the batch id."""
    table = totals_table(spark, output_dir)
    merge_reports(
        table, read_reports(spark, delivery_dir), read_orders(spark, data_dir), batch
    )
    return read_totals(table)
