"""Quarantine report-order pairs with missing timestamps and release them once the order is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from scanledger.functions.dates import hours_between
from scanledger.operators.joins import lookup_join
from scanledger.operators.pairs import (
    MISSING_ORDER_TIME,
    join_reports_to_orders,
    get_unique_pairs,
    with_quality_issue,
)
from scanledger.plans.ingest.corrections import DELETE, get_latest_order_changes
from scanledger.sources import (
    ORDER_CHANGES,
    read_orders,
    read_reports,
    read_signed_reports,
    read_table,
)
from scanledger.storage.quarantine import ValidatedTable
from scanledger.storage.workspace import materialize, new_work_path

STORED_COLUMNS = (
    "report_id",
    "order_id",
    "report_datetime",
    "order_datetime",
    "critical_finding_flag",
    "modality",
    "location_id",
    "attending_physician_id",
)


def pairs_table(spark: SparkSession, output_dir: str) -> ValidatedTable:
    """Return the table of valid and quarantined report-order pairs."""
    return ValidatedTable(
        spark, f"{output_dir}/report_pairs", reason="data_quality_issue"
    )


def report_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and store all report-order pairs, record counts per issue, and return the quarantined pairs."""
    table = pairs_table(spark, output_dir or new_work_path(spark, "quarantine"))
    pairs = join_reports_to_orders(
        read_reports(spark, data_dir), read_orders(spark, data_dir)
    )
    table.replace(with_quality_issue(pairs.select(*STORED_COLUMNS)))
    table.record_counts()
    return table.quarantined()


def replay_quarantine(table: ValidatedTable, changes: DataFrame) -> DataFrame:
    """Retry reports missing an order timestamp against the latest order changes and return each ``outcome``.

    A report is ``dropped`` if its order was deleted, ``released`` to the valid pairs with the corrected order if that
    has a timestamp, and ``held`` otherwise. Retried reports are deduplicated by ``report_id``. A single commit releases
    a report and removes it from quarantine, so it cannot be released twice. Pairs quarantined for other reasons are
    unchanged.
    """
    quarantined = table.quarantined()
    is_retryable = col("data_quality_issue") == MISSING_ORDER_TIME
    latest_changes = get_latest_order_changes(changes).select(
        "order_id", struct("*").alias("change")
    )
    is_repaired = col("change.order_datetime").isNotNull()
    outcome = (
        when(col("change.change_type") == DELETE, "dropped")
        .when(is_repaired, "released")
        .otherwise("held")
    )
    corrected_columns = {
        column: when(col("outcome") == "released", col(f"change.{column}")).otherwise(
            col(column)
        )
        for column in (
            "order_datetime",
            "modality",
            "location_id",
            "attending_physician_id",
        )
    }
    retried = materialize(
        lookup_join(
            quarantined.filter(is_retryable),
            latest_changes,
            "order_id",
            how="left",
            once_per="report_id",
        )
        .withColumn("outcome", outcome)
        .withColumns(corrected_columns)
        .select(*STORED_COLUMNS, "change.change_id", "outcome")
    )
    remaining = with_quality_issue(
        retried.filter(col("outcome") != "dropped").select(*STORED_COLUMNS)
    )
    table.rescreen(remaining.unionByName(quarantined.filter(~is_retryable)))
    turnaround = hours_between("order_datetime", "report_datetime").alias(
        "turnaround_hrs"
    )
    return retried.select(
        "report_id", "order_id", "change_id", "outcome", "order_datetime", turnaround
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry the reports quarantined for a missing order timestamp against the order corrections.

    If ``output_dir`` has no pairs table yet, it is first initialized from the deduplicated signed reports.
    """
    table = pairs_table(spark, output_dir or new_work_path(spark, "quarantine"))
    if not table.exists():
        pairs = get_unique_pairs(
            read_signed_reports(spark, data_dir), read_orders(spark, data_dir)
        )
        table.replace(with_quality_issue(pairs.select(*STORED_COLUMNS)))
    return replay_quarantine(table, read_table(spark, data_dir, ORDER_CHANGES))
