"""Track each order's lifecycle through its study and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from scanledger.functions.columns import is_true
from scanledger.operators.tracing import (
    is_identified,
    link_studies_to_orders,
    build_traceable_orders,
)
from scanledger.parameters import PLACEHOLDER_IDS
from scanledger.plans.ingest.corrections import apply_order_changes
from scanledger.sources import (
    ORDER_CHANGES,
    ORDERS,
    read_dated_studies,
    read_orders,
    read_reports,
    read_table,
)
from scanledger.storage.tables import publish
from scanledger.storage.workspace import materialize, new_work_path


def order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    placeholder_ids: Sequence[int] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Apply order corrections and publish each order with its study, report metrics and lifecycle ``stage``.

    Studies are matched as in ``study_order_links``. Only the earliest is kept, so each order appears once.
    The stage is the first that applies: ``reported``; ``unread`` (has a study); ``untraceable`` (lacks an identified
    patient, timestamp or modality); ``rekeyed`` (see ``rekeyed_orders``); or ``not_scanned``.
    """
    orders = materialize(
        apply_order_changes(
            read_orders(spark, data_dir), read_table(spark, data_dir, ORDER_CHANGES)
        )
    )
    traceable_orders = materialize(build_traceable_orders(orders, placeholder_ids))
    earliest_studies = (
        link_studies_to_orders(
            read_dated_studies(spark, data_dir), traceable_orders, placeholder_ids
        )
        .filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.min(struct("study_date", "study_id")).alias("study"))
    )
    report_metrics = (
        read_reports(spark, data_dir)
        .groupBy("order_id")
        .agg(
            count_distinct("report_id").alias("reports"),
            F.min("report_datetime").alias("first_report_at"),
            bool_or("critical_finding_flag").alias("ever_critical"),
        )
    )
    is_traceable = (
        is_identified(placeholder_ids)
        & isnotnull("order_datetime")
        & is_true(col("modality") != "")
    )
    stage = (
        when(isnotnull("reports"), "reported")
        .when(isnotnull("study"), "unread")
        .when(~is_traceable, "untraceable")
        .when(isnotnull("repeats_order_id"), "rekeyed")
        .otherwise("not_scanned")
    )
    # Each input has at most one row per order_id, so the joins share one partitioning and cannot be skewed.
    lifecycle = (
        orders.join(earliest_studies, "order_id", "left")
        .join(report_metrics, "order_id", "left")
        .join(
            traceable_orders.select("order_id", "repeats_order_id").dropna(),
            "order_id",
            "left",
        )
        .select(
            *ORDERS.columns,
            "study.study_id",
            "study.study_date",
            coalesce("reports", lit(0)).alias("reports"),
            "first_report_at",
            is_true("ever_critical").alias("ever_critical"),
            stage.alias("stage"),
        )
    )
    return publish(
        lifecycle, f"{output_dir or new_work_path(spark, 'journeys')}/order_lifecycle"
    )
