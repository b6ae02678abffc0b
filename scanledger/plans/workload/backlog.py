"""Backlog metrics for orders awaiting a report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
)

from scanledger.functions.dates import day_of, hours_between, timestamp_ntz_literal
from scanledger.operators.ordered import with_row_number
from scanledger.operators.pairs import with_first_report, with_modality_group
from scanledger.operators.registries import with_location_name
from scanledger.parameters import LATEST_RUN
from scanledger.sources import (
    LOCATIONS,
    read_orders,
    read_reports,
    read_table,
    read_timed_orders,
)
from scanledger.storage.workspace import materialize


def unreported_order_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = LATEST_RUN
) -> DataFrame:
    """Return orders unreported at ``as_of``, ranked oldest first per location. The summary excludes these orders."""
    cutoff = timestamp_ntz_literal(as_of)
    orders = with_modality_group(
        read_orders(spark, data_dir).filter(col("order_datetime") <= cutoff)
    )
    reports = read_reports(spark, data_dir).filter(col("report_datetime") <= cutoff)
    open_orders = materialize(
        with_first_report(orders, reports)
        .filter(isnull("report_datetime"))
        .select("order_id", "patient_id", "modality", "location_id", "order_datetime")
    )
    ranked = with_row_number(
        open_orders, ["location_id"], ["order_datetime", "order_id"], "queue_position"
    )
    return with_location_name(ranked, read_table(spark, data_dir, LOCATIONS)).select(
        "order_id",
        "patient_id",
        "modality",
        "location_id",
        "location_name",
        hours_between("order_datetime", cutoff).alias("age_hrs"),
        "queue_position",
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders opened and closed, end-of-day backlog and peak backlog per location and day with activity.

    An order closes at its first report. Orders reported at or before their order time are excluded.
    The running total is computed per hour first, so each window partition sorts at most an hour of a location's events.
    """
    backlog_orders = with_first_report(
        read_timed_orders(spark, data_dir), read_reports(spark, data_dir)
    ).filter(
        isnull("report_datetime") | (col("report_datetime") > col("order_datetime"))
    )
    events = posexplode(array("order_datetime", "report_datetime")).alias(
        "closes", "instant"
    )
    hour_key = ["location_id", "backlog_date", "hour"]
    counts = F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    net_change = col("opened") - col("closed")
    hourly_counts = (
        backlog_orders.select("location_id", events)
        .filter(isnotnull("instant"))
        .groupBy("location_id", "instant")
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
        .withColumns({"backlog_date": day_of("instant"), "hour": hour("instant")})
        .withColumn(
            "rise",
            F.sum(net_change).over(Window.partitionBy(*hour_key).orderBy("instant")),
        )
        .groupBy(*hour_key)
        .agg(*counts, F.max("rise").alias("rise"))
    )
    location_window = Window.partitionBy("location_id").orderBy("backlog_date", "hour")
    return (
        hourly_counts.withColumn("open_after", F.sum(net_change).over(location_window))
        .groupBy("location_id", "backlog_date")
        .agg(
            *counts,
            max_by("open_after", "hour").alias("open_at_end"),
            F.max(col("open_after") - net_change + greatest("rise", lit(0))).alias(
                "peak_open"
            ),
        )
    )
