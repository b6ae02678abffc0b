"""Turnaround distribution: quantiles, outliers and rankings by median."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    left,
    lit,
    percentile_approx,
    rank,
    when,
)

from scanledger.functions.dates import month_start, to_hours
from scanledger.operators import quantiles
from scanledger.operators.pairs import get_unique_turnarounds
from scanledger.operators.registries import with_physician_name
from scanledger.sources import PHYSICIANS, read_orders, read_reports, read_table
from scanledger.storage.workspace import materialize

QUANTILES = {"p50_hrs": 0.5, "p90_hrs": 0.9, "p99_hrs": 0.99}


def _read_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_unique_turnarounds(
        read_reports(spark, data_dir), read_orders(spark, data_dir)
    )


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum turnaround per modality group and location."""
    turnarounds = _read_turnarounds(spark, data_dir)
    return quantiles.grouped_histograms(
        turnarounds, ["modality", "location_id"], "turnaround_minutes"
    ).agg(
        quantiles.size().alias("total_studies"),
        *[
            to_hours(quantiles.interpolated_quantile(q)).alias(name)
            for name, q in QUANTILES.items()
        ],
        to_hours(quantiles.maximum()).alias("max_hrs"),
    )


def approx_turnaround_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and tail turnaround per modality group, by month (``yyyy-mm``) and for ``all`` months.

    The relative rank error of each estimate is at most about ``1 / accuracy``.
    """
    periods = array(
        left(month_start("report_datetime").cast("string"), lit(7)), lit("all")
    )
    estimates = percentile_approx("turnaround_hrs", list(QUANTILES.values()), accuracy)
    return (
        _read_turnarounds(spark, data_dir)
        .withColumn("period", explode(periods))
        .groupBy("modality", "period")
        .agg(
            count("*").alias("total_studies"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def turnaround_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose turnaround is ``negative`` or ``slow`` (above the upper fence).

    The fence is Tukey's outer fence, Q3 + 3 * IQR, computed per modality group and location.
    """
    group_keys = ["modality", "location_id"]
    minutes = col("turnaround_minutes")
    reports = materialize(
        _read_turnarounds(spark, data_dir).select(
            "report_id", "order_id", *group_keys, minutes
        )
    )
    q1 = quantiles.nearest_rank_quantile(0.25)
    q3 = quantiles.nearest_rank_quantile(0.75)
    fence = q3 + 3 * (q3 - q1)
    fences = quantiles.grouped_histograms(
        reports, group_keys, "turnaround_minutes"
    ).agg(fence.alias("fence"))
    # Materialize the fences so Spark knows their size and broadcasts them instead of shuffling the reports.
    outliers = reports.join(materialize(fences), group_keys).filter(
        (minutes < 0) | (minutes > col("fence"))
    )
    return outliers.select(
        "report_id",
        "order_id",
        *group_keys,
        to_hours(minutes).alias("turnaround_hrs"),
        to_hours("fence").alias("fence_hrs"),
        when(minutes < 0, "negative").otherwise("slow").alias("reason"),
    )


def physician_ranking(
    spark: SparkSession, data_dir: str, min_studies: int = 5
) -> DataFrame:
    """Rank attending physicians by median turnaround within each modality group, and include the group's median.

    Physicians with fewer than ``min_studies`` pairs are not ranked, but their pairs count toward the group's median.
    """
    physician = col("attending_physician_id")
    # Emit each pair again with a null physician id, which serves as the rollup key for the whole modality group.
    rollup_key = explode(array(physician, lit(None)))
    exploded = _read_turnarounds(spark, data_dir).withColumn(
        "attending_physician_id", rollup_key
    )
    medians = quantiles.grouped_histograms(
        exploded, ["modality", "attending_physician_id"], "turnaround_minutes"
    ).agg(
        quantiles.size().alias("total_studies"),
        quantiles.interpolated_quantile(0.5).alias("median"),
    )
    modality_window = Window.partitionBy("modality")
    ranked = (
        medians.withColumn(
            "group_median",
            F.max(when(physician.isNull(), col("median"))).over(modality_window),
        )
        .filter(physician.isNotNull() & (col("total_studies") >= min_studies))
        .withColumn("speed_rank", rank().over(modality_window.orderBy("median")))
    )
    return with_physician_name(ranked, read_table(spark, data_dir, PHYSICIANS)).select(
        "modality",
        "attending_physician_id",
        "physician_name",
        "total_studies",
        to_hours("median").alias("median_hrs"),
        "speed_rank",
        to_hours("group_median").alias("modality_median_hrs"),
    )
