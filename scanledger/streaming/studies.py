"""Streaming jobs that incrementally maintain tables from imaging studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from scanledger.operators.joins import prefilter_by_id_list
from scanledger.operators.ordered import with_lag
from scanledger.operators.report_xml import with_report_fields
from scanledger.operators.studies import join_patients, keep_quality, pivot_modalities
from scanledger.sources import STUDIES, read_patients, read_stream, with_parsed_dates
from scanledger.storage.quarantine import with_destination
from scanledger.storage.tables import KeyedTable
from scanledger.storage.workspace import new_work_path, temporary_copy
from scanledger.streaming.runtime import deduplicate_stream, run_stream, run_writer

TIMELINE_SCHEMA = (
    "patient_id bigint, patient_name string, dob date, gender string, "
    "last_ct date, last_mri date, last_xray date, total_studies bigint"
)
GAP_SCHEMA = "study_id string, patient_id bigint, study_date date, previous_study_id string, time_since_last int"


def stream_patient_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    min_quality: int = 0,
) -> DataFrame:
    """Incrementally update the patient timeline. Each batch looks up and upserts only the affected patients."""
    path = f"{output_dir or new_work_path(spark, 'stream')}/live_timeline"
    table = KeyedTable(spark, path, ["patient_id"], TIMELINE_SCHEMA)

    def upsert_patients(updates_df: DataFrame, batch_id: int) -> None:
        patients_df = prefilter_by_id_list(
            read_patients(spark, data_dir), updates_df, "patient_id"
        )
        table.upsert(join_patients(updates_df, patients_df), batch_id)

    studies_df = with_parsed_dates(read_stream(spark, data_dir, STUDIES), STUDIES)
    run_stream(
        pivot_modalities(keep_quality(studies_df, min_quality)),
        f"{path}/checkpoint",
        upsert_patients,
        interval,
    )
    return table.read()


def stream_study_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate raw studies and parse them into typed rows with the report title and impression.

    Studies with an unparseable date are quarantined with their raw values; malformed XML and missing scores are
    accepted. Valid and quarantined rows are the ``stored_in`` partitions of one Parquet sink, and both are returned.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/ingested_studies"
    typed_cols = (
        "study_id",
        "patient_id",
        "modality",
        "study_date",
        "quality_score",
        "report_title",
        "impression",
    )
    quarantine_fields = {
        "failed_column": lit("study_date"),
        "raw_study_date": col("date_text"),
        "raw_report_xml": col("report_xml"),
    }
    quarantine_cols = [
        when(isnull("study_date"), value).alias(name)
        for name, value in quarantine_fields.items()
    ]
    studies_df = (
        deduplicate_stream(read_stream(spark, data_dir, STUDIES), "study_id")
        .withColumn("date_text", col("study_date"))
        .transform(with_parsed_dates, STUDIES)
        .transform(with_report_fields)
        .select(*typed_cols, "received_at", *quarantine_cols)
        .transform(with_destination, "failed_column")
    )
    writer = (
        studies_df.writeStream.format("parquet")
        .partitionBy("stored_in")
        .option("path", f"{path}/data")
    )
    run_writer(spark, writer, f"{path}/checkpoint", interval)
    return (
        spark.read.schema(studies_df.schema)
        .parquet(f"{path}/data")
        .select(*typed_cols, "stored_in")
    )


def stream_study_gap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """For each dated study, maintain the patient's previous study and the gap in days.

    A late-arriving study is inserted into the patient's history and its successor is updated. The output table holds
    the state: each batch is sorted with its adjacent stored rows, and only new rows and their successors are upserted.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/live_study_gaps"
    table = KeyedTable(
        spark, path, ["patient_id", "study_date", "study_id"], GAP_SCHEMA
    )

    def upsert_gaps(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.withColumn("is_new", lit(True))
        if not table.exists():
            table.upsert(_compute_changed_gaps(new_df), batch_id)
            return
        union_df = new_df.unionByName(
            _read_adjacent_studies(table, batch_df).withColumn("is_new", lit(False))
        )
        with temporary_copy(
            spark,
            union_df.groupBy(*batch_df.columns).agg(F.min("is_new").alias("is_new")),
        ) as deduped_df:
            table.upsert(_compute_changed_gaps(deduped_df), batch_id)

    studies_df = with_parsed_dates(read_stream(spark, data_dir, STUDIES), STUDIES)
    dated_df = studies_df.filter(isnotnull("study_date")).select(
        "study_id", "patient_id", "study_date"
    )
    run_stream(dated_df, f"{path}/checkpoint", upsert_gaps, interval)
    return table.read()


def _read_adjacent_studies(table: KeyedTable, new_studies_df: DataFrame) -> DataFrame:
    """Read stored studies that may be adjacent to a new one: all on its day, and the patient's first and last on other days.

    Rows are aggregated before the shuffle, so a patient with a long history yields two rows per calendar day.
    """
    day_keys = ["patient_id", "study_date"]
    affected_days_df = new_studies_df.select(
        *day_keys, lit(True).alias("touched")
    ).distinct()
    return (
        table.versions(new_studies_df.select("patient_id"))
        .join(affected_days_df, day_keys, "left")
        .groupBy(*day_keys, when(col("touched"), col("study_id")))
        .agg(array_distinct(array(F.min("study_id"), F.max("study_id"))).alias("ids"))
        .select(*day_keys, explode("ids").alias("study_id"))
    )


def _compute_changed_gaps(studies_df: DataFrame) -> DataFrame:
    lag_cols = {
        "previous_study_id": "study_id",
        "previous_date": "study_date",
        "follows_new": "is_new",
    }
    lagged_df = with_lag(
        studies_df,
        ["patient_id"],
        ["study_date", "study_id"],
        lag_cols,
        drop_copies=True,
    )
    gap_days = datediff("study_date", "previous_date").alias("time_since_last")
    changed_df = lagged_df.filter(col("is_new") | col("follows_new"))
    return changed_df.select(
        "study_id", "patient_id", "study_date", "previous_study_id", gap_days
    )
