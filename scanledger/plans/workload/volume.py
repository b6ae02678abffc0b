"""Hourly order volume profiles and daily volume anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    hour,
    lit,
    sequence,
    sqrt,
    when,
)

from scanledger.functions.dates import day_of, to_hours
from scanledger.operators.pairs import (
    with_first_report,
    with_modality_group,
    with_turnaround,
)
from scanledger.sources import read_reports, read_timed_orders


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count distinct timestamped orders per location and ``order_date``. Days without orders are omitted."""
    by_day = orders.groupBy("location_id", day_of("order_datetime").alias("order_date"))
    return by_day.agg(count_distinct("order_id").alias("order_count"))


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and mean time to first report by modality group, weekday (1 is Monday) and hour.

    Intended for planning staffing levels.
    """
    orders = with_modality_group(read_timed_orders(spark, data_dir))
    weekday = F.weekday(day_of("order_datetime")) + 1
    return (
        with_turnaround(with_first_report(orders, read_reports(spark, data_dir)))
        .groupBy(
            "modality",
            weekday.alias("order_weekday"),
            hour("order_datetime").alias("order_hour"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count("report_datetime").alias("reported"),
            to_hours(avg("turnaround_minutes")).alias("avg_turnaround_hrs"),
        )
    )


def order_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 8,
    min_weeks: int = 4,
    deviations: float = 2.5,
) -> DataFrame:
    """Find days with unusually high or low order volume at each location, including days with no orders.

    The baseline is the mean for the same weekday over the preceding ``weeks``, using only days with orders, and needs
    at least ``min_weeks`` such days. Counts are assumed to be Poisson, so the standard deviation is ``sqrt(baseline)``.
    """
    orders = read_timed_orders(spark, data_dir)
    latest_day = orders.agg(day_of(F.max("order_datetime"))).scalar()
    weeks_ago = col("weeks_ago")
    count = col("order_count")
    # Explode each daily count to the later dates whose baseline includes it. This also adds rows for zero-order days.
    daily_stats = (
        count_daily_orders(orders)
        .withColumn("weeks_ago", explode(sequence(lit(0), lit(weeks))))
        .groupBy(
            "location_id", date_add("order_date", 7 * weeks_ago).alias("order_date")
        )
        .agg(
            F.sum(when(weeks_ago == 0, count).otherwise(0)).alias("order_count"),
            avg(when(weeks_ago > 0, count)).alias("baseline"),
            count_if(weeks_ago > 0).alias("baseline_days"),
        )
    )
    residual = count - col("baseline")
    return (
        daily_stats.filter(
            (col("baseline_days") >= min_weeks) & (col("order_date") <= latest_day)
        )
        .filter(F.abs(residual) >= deviations * sqrt("baseline"))
        .withColumn("direction", when(residual > 0, "high").otherwise("low"))
        .drop("baseline_days")
    )
