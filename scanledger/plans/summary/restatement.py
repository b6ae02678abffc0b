"""Impact of pending order corrections on the published summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scanledger.functions.dates import to_hours
from scanledger.operators.joins import lookup_join, prefilter_by_keys
from scanledger.operators.totals import SUMMARY_KEY, aggregate_order_totals
from scanledger.plans.ingest.corrections import DELETE, get_latest_order_changes
from scanledger.plans.summary.history import with_weekly_run
from scanledger.sources import (
    ORDER_CHANGES,
    read_orders,
    read_signed_reports,
    read_table,
)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly summary rows affected by order corrections, with their deltas.

    These rows need restating once each corrected order's rows are replaced by its latest change. Runs, groups and
    join fan-out from duplicates match the summary. Only reports on corrected orders are joined: each is
    subtracted under the old version of its order and added under the new version.
    """
    changes = read_table(spark, data_dir, ORDER_CHANGES)
    orders = prefilter_by_keys(read_orders(spark, data_dir), changes, "order_id")
    reports = with_weekly_run(
        prefilter_by_keys(read_signed_reports(spark, data_dir), changes, "order_id")
    )

    def aggregate_with_sign(order_versions: DataFrame, sign: int) -> DataFrame:
        return aggregate_order_totals(reports, order_versions, col("as_of")).withColumn(
            "sign", lit(sign)
        )

    def sum_deltas(measure_name: str) -> Column:
        return F.sum(col("sign") * col(measure_name))

    latest_changes = get_latest_order_changes(changes)
    return (
        aggregate_with_sign(
            lookup_join(
                orders, latest_changes.select("order_id"), "order_id", how="left_semi"
            ),
            -1,
        )
        .unionByName(
            aggregate_with_sign(latest_changes.filter(col("change_type") != DELETE), 1)
        )
        .groupBy("as_of", *SUMMARY_KEY)
        .agg(
            sum_deltas("total_studies").alias("studies_change"),
            sum_deltas("critical_findings").alias("critical_change"),
            to_hours(sum_deltas("total_minutes")).alias("total_hours_change"),
        )
        .filter(
            (col("studies_change") != 0)
            | (col("critical_change") != 0)
            | (col("total_hours_change") != 0)
        )
    )
