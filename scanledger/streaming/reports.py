"""Tables maintained from the report stream. Orders and registries are reloaded as static tables per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, window

from scanledger.functions.dates import hours_interval
from scanledger.operators.joins import lookup_join, prefilter_by_id_list
from scanledger.operators.pairs import (
    unique_orders,
    with_modality_group,
    with_turnaround,
)
from scanledger.operators.registries import with_location_name, with_names
from scanledger.operators.totals import (
    MEASURES,
    sum_aggregates,
    sum_turnarounds,
    with_mean_turnaround,
)
from scanledger.sources import (
    LOCATIONS,
    PHYSICIANS,
    REPORTS,
    read_orders,
    read_patients,
    read_stream,
    read_table,
)
from scanledger.storage.tables import KeyedTable, Table
from scanledger.storage.workspace import new_work_path, temporary_copy
from scanledger.streaming.runtime import deduplicate_stream, run_stream

WINDOW_HOURS, SLIDE_HOURS = 24, 6

WINDOW_SCHEMA = (
    "window_start timestamp_ntz, modality string, location_id bigint, "
    "total_studies bigint, total_minutes double, critical_findings bigint"
)
ALERT_SCHEMA = (
    "report_id bigint, order_id bigint, report_datetime timestamp_ntz, report_text string, "
    "patient_id bigint, patient_name string, physician_name string, location_name string"
)


def stream_turnaround_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate turnaround by modality group and location over 24-hour windows that slide every six hours.

    Each report is counted once in each of the four windows containing its event time, however late it arrives.
    A report whose order has not arrived yet is permanently dropped.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/live_summary"
    table = KeyedTable(
        spark, path, ["window_start", "modality", "location_id"], WINDOW_SCHEMA
    )

    def update_window_totals(reports: DataFrame, batch_id: int) -> None:
        joined_df = _join_orders(reports, read_orders(spark, data_dir), "inner").filter(
            isnotnull("order_datetime")
        )
        turnarounds = with_turnaround(with_modality_group(joined_df))
        # Pre-aggregate per slide interval so that only the totals are exploded into the overlapping windows.
        slide_totals = sum_turnarounds(
            turnarounds,
            window("report_datetime", f"{SLIDE_HOURS} hours"),
            *table.key[1:],
        )
        window_starts = [
            col("window.start") - hours_interval(hours)
            for hours in range(0, WINDOW_HOURS, SLIDE_HOURS)
        ]
        windows = slide_totals.withColumn(
            "window_start", explode(array(*window_starts))
        )
        with temporary_copy(
            spark, windows.groupBy(*table.key).agg(*sum_aggregates())
        ) as totals:
            table.add(totals, batch_id)

    signed_reports = read_stream(spark, data_dir, REPORTS).filter(
        isnotnull("report_datetime")
    )
    reports = signed_reports.select(
        "report_id", "order_id", "report_datetime", "critical_finding_flag"
    )
    run_stream(
        deduplicate_stream(reports, "report_id"),
        f"{path}/checkpoint",
        update_window_totals,
        interval,
    )
    summary = with_location_name(
        with_mean_turnaround(table.read()), read_table(spark, data_dir, LOCATIONS)
    )
    return summary.select(*table.key, "location_name", *MEASURES)


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append exactly one alert for each critical report, enriched with its patient, physician and location.

    A missing timestamp, order or name leaves the corresponding columns null but never blocks the alert.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/critical_alerts"
    table = Table(spark, path, ALERT_SCHEMA)

    def append_alerts(reports: DataFrame, batch_id: int) -> None:
        with temporary_copy(
            spark, _join_orders(reports, read_orders(spark, data_dir), "left")
        ) as joined_df:
            patients = prefilter_by_id_list(
                read_patients(spark, data_dir), joined_df, "patient_id"
            )
            alerts = with_names(
                lookup_join(joined_df, patients, "patient_id", how="left"),
                read_table(spark, data_dir, PHYSICIANS),
                read_table(spark, data_dir, LOCATIONS),
            )
            name_columns = ("patient_name", "physician_name", "location_name")
            table.append(
                alerts.select(*reports.columns, "patient_id", *name_columns), batch_id
            )
        table.fold()

    critical_reports = read_stream(spark, data_dir, REPORTS).filter(
        "critical_finding_flag"
    )
    reports = critical_reports.select(
        "report_id", "order_id", "report_datetime", "report_text"
    )
    run_stream(
        deduplicate_stream(reports, "report_id"),
        f"{path}/checkpoint",
        append_alerts,
        interval,
    )
    return table.read()


def _join_orders(reports: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Join reports to orders. A typical micro-batch is small enough to prefilter orders by ID and avoid a full scan."""
    return lookup_join(
        reports,
        unique_orders(prefilter_by_id_list(orders, reports, "order_id")),
        "order_id",
        how=how,
    )
