"""Survival analysis of time to report, treating open orders as right-censored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    product,
    when,
)

from scanledger.functions.dates import minutes_between, timestamp_ntz_literal
from scanledger.operators.pairs import with_first_report, with_modality_group
from scanledger.parameters import LATEST_RUN
from scanledger.sources import read_orders, read_reports

HORIZONS_HRS = (1, 2, 4, 8, 24, 48, 72, 168)


def time_to_report_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders unreported after each horizon, per modality group.

    Orders without a report by ``as_of`` are right-censored at that time. Excluding them, as mean turnaround
    does, would underestimate the time to report.
    """
    cutoff = timestamp_ntz_literal(as_of)
    orders = with_modality_group(
        read_orders(spark, data_dir).filter(col("order_datetime") <= cutoff)
    )
    reports = read_reports(spark, data_dir).filter(col("report_datetime") <= cutoff)
    wait_minutes = minutes_between(
        "order_datetime", coalesce("report_datetime", cutoff)
    )
    # Waits beyond the last horizon are equivalent, so cap them to bound the size of the life table.
    max_minutes = lit(max(HORIZONS_HRS) * 60 + 1)
    life_table = (
        with_first_report(orders, reports)
        .withColumn("minutes", least(wait_minutes, max_minutes))
        .filter(col("minutes") >= 0)
        .groupBy("modality", "minutes")
        .agg(count("*").alias("orders"), count("report_datetime").alias("reported"))
        .withColumn(
            "waiting",
            F.sum("orders").over(
                Window.partitionBy("modality").orderBy(desc("minutes"))
            ),
        )
    )
    within_horizon = col("minutes") <= col("horizon_hrs") * 60
    conditional_survival = 1 - col("reported") / col("waiting")
    return (
        life_table.withColumn("horizon_hrs", explode(lit(list(HORIZONS_HRS))))
        .groupBy("modality", "horizon_hrs")
        .agg(
            F.sum(when(within_horizon, col("reported")).otherwise(0)).alias("reported"),
            F.sum(when(within_horizon, 0).otherwise(col("orders"))).alias("at_risk"),
            product(when(within_horizon, conditional_survival).otherwise(1.0)).alias(
                "share_unreported"
            ),
        )
    )
