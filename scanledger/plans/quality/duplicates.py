"""Detect double counting caused by duplicate order entry and redelivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from scanledger.operators.tracing import (
    REPEAT_ORDER_WINDOW_MINUTES,
    build_traceable_orders,
)
from scanledger.parameters import PLACEHOLDER_IDS
from scanledger.plans.summary.history import with_weekly_run
from scanledger.sources import read_orders, read_signed_reports, read_timed_orders


def rekeyed_orders(
    spark: SparkSession,
    data_dir: str,
    within_minutes: int = REPEAT_ORDER_WINDOW_MINUTES,
    placeholder_ids: Sequence[int] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Return likely duplicate orders, each with the ID of the order it repeats.

    An order is flagged if the same physician ordered the same normalized exam for the same patient and location at
    most ``within_minutes`` earlier. Unless one of the two is cancelled, the duplicate stays unreported indefinitely.
    Orders with a patient ID in ``placeholder_ids`` may belong to different people, so they are never flagged.
    """
    orders = build_traceable_orders(
        read_orders(spark, data_dir), placeholder_ids, within_minutes
    )
    return orders.filter(isnotnull("repeats_order_id"))


def summary_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the summary's ``total_studies`` overcounts reported orders, per location and weekly run.

    The summary counts every row of the report-order join. That total breaks down exactly into ``orders_reported``,
    additional reports on those orders in the same week (``addenda``), and duplicate rows (``redelivered``).
    """
    report_counts = (
        with_weekly_run(read_signed_reports(spark, data_dir))
        .groupBy("order_id", "as_of")
        .agg(
            count("*").alias("report_rows"),
            count_distinct("report_id").alias("reports"),
        )
    )
    order_counts = (
        read_timed_orders(spark, data_dir)
        .groupBy("order_id")
        .agg(count("*").alias("order_rows"), F.min("location_id").alias("location_id"))
    )
    pair_count = F.sum(col("report_rows") * col("order_rows"))
    distinct_reports = F.sum("reports")
    return (
        report_counts.join(order_counts, "order_id")
        .groupBy("location_id", "as_of")
        .agg(
            pair_count.alias("total_studies"),
            count("*").alias("orders_reported"),
            (distinct_reports - count("*")).alias("addenda"),
            (pair_count - distinct_reports).alias("redelivered"),
            (pair_count / count("*") - 1).alias("overcount"),
        )
    )
