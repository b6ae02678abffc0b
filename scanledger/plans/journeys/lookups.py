"""As-of lookups for the study preceding an order and the order following a critical report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from scanledger.functions.dates import day_of, hours_between
from scanledger.operators.asof import asof_join
from scanledger.operators.joins import prefilter_by_keys
from scanledger.operators.pairs import get_unique_pairs, with_modality_group
from scanledger.operators.registries import with_physician_name
from scanledger.operators.studies import keep_quality
from scanledger.sources import (
    PHYSICIANS,
    read_dated_studies,
    read_orders,
    read_signed_reports,
    read_table,
)
from scanledger.storage.workspace import materialize

_MAX_ORDER_ID = 2**63 - 1


def prior_study_lookup(
    spark: SparkSession, data_dir: str, min_quality: int = 60
) -> DataFrame:
    """Return the prior study to fetch for comparison with each order.

    This is the patient's latest study from an earlier day that has the same modality group and meets ``min_quality``.
    Same-day ties are broken by the highest ``study_id``.
    """
    orders = with_modality_group(read_orders(spark, data_dir))
    studies = with_modality_group(
        keep_quality(read_dated_studies(spark, data_dir), min_quality)
    )
    matched = asof_join(
        orders.select(
            "order_id", "patient_id", "modality", day_of("order_datetime").alias("day")
        ),
        studies.select(
            "patient_id", "modality", col("study_date").alias("day"), "study_id"
        ),
        by=["patient_id", "modality"],
        on=["day"],
        name="prior",
    )
    return matched.select(
        "order_id",
        "patient_id",
        "modality",
        col("prior.study_id").alias("prior_study_id"),
        col("prior.day").alias("prior_date"),
        datediff("day", "prior.day").alias("days_since_prior"),
    )


def critical_finding_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical report with its attending physician and the hours until the patient's next order.

    The report's own order does not count as a follow-up.
    """
    orders = read_orders(spark, data_dir)
    critical_reports = read_signed_reports(spark, data_dir).filter(
        "critical_finding_flag"
    )
    pairs = get_unique_pairs(
        critical_reports, prefilter_by_keys(orders, critical_reports, "order_id")
    )

    # The as-of join can match a report's own order if it postdates the report, so also search after that order.
    report_key = struct(
        col("report_datetime").alias("time"), lit(_MAX_ORDER_ID).alias("id")
    )
    order_key = struct(col("order_datetime").alias("time"), col("order_id").alias("id"))
    is_postdated = col("order_datetime") > col("report_datetime")
    asof_keys = when(is_postdated, array(report_key, order_key)).otherwise(
        array(report_key)
    )

    report_columns = [
        "report_id",
        "report_datetime",
        "patient_id",
        "attending_physician_id",
    ]
    candidates = asof_join(
        materialize(pairs.select(*report_columns, "order_id", inline(asof_keys))),
        orders.filter(isnotnull("order_datetime")).select(
            "patient_id", inline(array(order_key))
        ),
        by=["patient_id"],
        on=["time", "id"],
        name="next",
        forward=True,
    )
    followup_order = when(col("next.id") != col("order_id"), col("next"))
    followups = candidates.groupBy(*report_columns).agg(
        F.min(followup_order).alias("next")
    )
    return with_physician_name(
        followups, read_table(spark, data_dir, PHYSICIANS)
    ).select(
        "report_id",
        "report_datetime",
        "patient_id",
        "physician_name",
        col("next.id").alias("next_order_id"),
        hours_between("report_datetime", "next.time").alias("hours_to_next_order"),
    )
