"""Incremental timeline updates: upsert each batch of studies instead of recomputing the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from scanledger.operators.studies import (
    TIMELINE_MODALITIES,
    build_timeline,
    last_date_column,
)
from scanledger.sources import read_patients, read_studies
from scanledger.storage.tables import KeyedTable


def timeline_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the timeline table. ``last_batch`` is the highest batch number with a study for the patient."""
    return KeyedTable(spark, f"{output_dir}/incremental_timeline", key=["patient_id"])


def merge_studies(
    table: KeyedTable,
    studies: DataFrame,
    patients: DataFrame,
    batch: int,
    min_quality: int = 0,
) -> None:
    """Upsert one batch of typed studies into the timeline, keyed by patient.

    Earlier batches are not reread. Batches may arrive out of order, already applied batches are skipped,
    and an interrupted merge leaves the previous timeline in place.
    """
    if batch in table.applied_batches():
        return
    updates = build_timeline(studies, patients, min_quality).withColumn(
        "last_batch", lit(batch)
    )
    if table.exists():
        max_columns = [*map(last_date_column, TIMELINE_MODALITIES), "last_batch"]
        existing = table.read(matching=studies.select("patient_id"))
        stored = existing.select(
            "patient_id", struct(*max_columns, "total_studies").alias("stored")
        )
        merge_exprs = {
            column: greatest(column, f"stored.{column}") for column in max_columns
        }
        merge_exprs["total_studies"] = col("total_studies") + coalesce(
            "stored.total_studies", lit(0)
        )
        updates = (
            updates.join(stored, "patient_id", "left")
            .withColumns(merge_exprs)
            .drop("stored")
        )
    table.upsert(updates, batch)


def merge_study_delivery(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str,
    output_dir: str,
    batch: int,
    min_quality: int = 0,
) -> DataFrame:
    """Merge the studies in ``delivery_dir`` as batch number ``batch`` and return the updated timeline."""
    table = timeline_table(spark, output_dir)
    merge_studies(
        table,
        read_studies(spark, delivery_dir),
        read_patients(spark, data_dir),
        batch,
        min_quality,
    )
    return table.read()
