"""Summary subtotals, turnaround target breach rates, and observed versus expected critical findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.functions.dates import week_start
from scanledger.operators.pairs import (
    get_unique_pairs,
    get_unique_turnarounds,
    with_modality_group,
)
from scanledger.operators.registries import with_location_name
from scanledger.operators.totals import (
    SUMMARY_KEY,
    sum_aggregates,
    sum_turnarounds,
    with_mean_turnaround,
)
from scanledger.settings import SHUFFLE_PARTITIONS
from scanledger.sources import LOCATIONS, read_orders, read_reports, read_table


def turnaround_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time summary measures and distinct patient counts for every subset of the three summary keys.

    ``subtotal_level`` is a bitmask of the rolled-up keys: 4 for modality, 2 for location and 1 for physician.

    A cube with a distinct count would shuffle every row eight times. Instead, rows are pre-aggregated per patient
    and key combination, repartitioned once by patient, and rolled up within each partition.
    """
    rollup_flags = {
        key: col("subtotal_level").bitwiseAND(bit) > 0
        for key, bit in zip(SUMMARY_KEY, (4, 2, 1))
    }
    turnarounds = get_unique_turnarounds(
        read_reports(spark, data_dir), read_orders(spark, data_dir)
    )
    return (
        sum_turnarounds(turnarounds, *SUMMARY_KEY, "patient_id")
        .repartition(SHUFFLE_PARTITIONS.of(spark), "patient_id")
        .withColumn("subtotal_level", explode(lit(list(range(8)))))
        .withColumns(
            {
                key: when(~is_rolled_up, col(key))
                for key, is_rolled_up in rollup_flags.items()
            }
        )
        .groupBy("patient_id", "subtotal_level", *SUMMARY_KEY)
        .agg(*sum_aggregates())
        .groupBy("subtotal_level", *SUMMARY_KEY)
        .agg(count("*").alias("patients"), *sum_aggregates())
        .transform(with_mean_turnaround)
        .select(
            "subtotal_level",
            *SUMMARY_KEY,
            "total_studies",
            "patients",
            "avg_turnaround_hrs",
            "critical_findings",
        )
    )


def turnaround_target_breaches(
    spark: SparkSession,
    data_dir: str,
    critical_target_hrs: float = 4,
    routine_target_hrs: float = 24,
) -> DataFrame:
    """Compute weekly turnaround target breach rates per location, separately for critical and routine reports.

    ``breach_rate_4w`` is the pooled rate over the current week and the three preceding calendar weeks.
    """
    is_critical = is_true("critical_finding_flag")
    is_breach = col("turnaround_hrs") > when(
        is_critical, critical_target_hrs
    ).otherwise(routine_target_hrs)
    weekly_counts = (
        get_unique_turnarounds(
            read_reports(spark, data_dir), read_orders(spark, data_dir)
        )
        .groupBy(
            "location_id",
            is_critical.alias("is_critical"),
            week_start("report_datetime").alias("week_start"),
        )
        .agg(count("*").alias("total_studies"), count_if(is_breach).alias("breaches"))
    )
    weekly_window = Window.partitionBy("location_id", "is_critical").orderBy(
        unix_date("week_start")
    )
    four_week_window = weekly_window.rangeBetween(-21, 0)
    return weekly_counts.withColumns(
        {
            "breach_rate": col("breaches") / col("total_studies"),
            "breach_rate_4w": F.sum("breaches").over(four_week_window)
            / F.sum("total_studies").over(four_week_window),
        }
    )


def critical_rate_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's observed critical findings with the number expected from its modality mix.

    This is indirect standardization: a ``ratio`` above 1 means more findings than the modality mix explains.
    """
    reports = read_reports(spark, data_dir).filter(isnotnull("critical_finding_flag"))
    stratum_counts = (
        get_unique_pairs(reports, with_modality_group(read_orders(spark, data_dir)))
        .groupBy("modality", "location_id")
        .agg(
            count("*").alias("reports"),
            count_if("critical_finding_flag").alias("observed"),
        )
    )
    window = Window.partitionBy("modality")
    measures = ("reports", "observed", "expected")
    return (
        stratum_counts.withColumn(
            "expected",
            col("reports")
            * (F.sum("observed").over(window) / F.sum("reports").over(window)),
        )
        .groupBy("location_id")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .transform(with_location_name, read_table(spark, data_dir, LOCATIONS))
        .select(
            "location_id",
            "location_name",
            *measures,
            try_divide("observed", "expected").alias("ratio"),
        )
    )
