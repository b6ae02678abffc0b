"""Apply change data capture (CDC) feeds to orders and patients. Changes may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from scanledger.operators.asof import asof_join
from scanledger.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    with_ordered_columns,
)
from scanledger.operators.pairs import unique_orders
from scanledger.sources import (
    ORDER_CHANGES,
    ORDERS,
    PATIENT_CHANGES,
    PATIENTS,
    read_orders,
    read_table,
    read_timed_orders,
)
from scanledger.storage.tables import KeyedTable, Table, publish
from scanledger.storage.workspace import materialize, new_work_path

DELETE = "DELETE"
DEMOGRAPHICS = ("patient_name", "dob", "gender")


def get_latest_order_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order by ``changed_at``, breaking ties by the highest ``change_id``."""
    latest_change = max_by(struct(*changes.columns), struct("changed_at", "change_id"))
    return (
        changes.groupBy("order_id")
        .agg(latest_change.alias("latest"))
        .select("latest.*")
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate orders and apply their latest changes, like ``orders_upsert`` but without writing a table."""
    latest_changes = get_latest_order_changes(changes)
    unchanged = unique_orders(orders).join(latest_changes, "order_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(col("change_type") != DELETE).select(*ORDERS.columns)
    )


def orders_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the orders table, which tracks the last change applied to each order.

    A deleted order is kept as a tombstone marked ``cancelled``, so a late-arriving older change cannot restore it.
    """
    return KeyedTable(spark, f"{output_dir}/orders", key=["order_id"])


def store_orders(table: KeyedTable, orders: DataFrame) -> None:
    """Initialize the table from a snapshot of the orders. Any change takes precedence over the snapshot."""
    initial_metadata = {
        "last_change_id": lit(None).cast("bigint"),
        "changed_at": lit(None).cast("timestamp_ntz"),
        "cancelled": lit(False),
    }
    table.upsert(orders.distinct().withColumns(initial_metadata))


def merge_order_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert and soft-delete orders, ignoring changes that are no newer than the stored version."""
    updates = get_latest_order_changes(changes).select(
        *ORDERS.columns,
        col("change_id").alias("last_change_id"),
        "changed_at",
        (col("change_type") == DELETE).alias("cancelled"),
    )
    version = struct("changed_at", "last_change_id")
    stored_versions = table.read(matching=changes.select("order_id")).select(
        "order_id", version.alias("stored_version")
    )
    is_newer = col("stored_version").isNull() | (version > col("stored_version"))
    table.upsert(
        updates.join(stored_versions, "order_id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the orders table, initializing it if needed, and return the non-cancelled orders."""
    table = orders_table(spark, output_dir or new_work_path(spark, "corrections"))
    if not table.exists():
        store_orders(table, read_orders(spark, data_dir))
    merge_order_changes(table, read_table(spark, data_dir, ORDER_CHANGES))
    return (
        table.read().filter(~col("cancelled")).select(*ORDERS.columns, "last_change_id")
    )


def build_patient_versions(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each patient's demographics, with a validity interval per version.

    The registry row is the first version. Among changes with the same timestamp, the highest ``change_id`` takes
    precedence. No-op changes do not create a version.
    """
    record = struct(*DEMOGRAPHICS)
    updates = changes.groupBy("patient_id", col("changed_at").alias("valid_from")).agg(
        max_by(record, "change_id").alias("record")
    )
    states = updates.unionByName(
        patients.select("patient_id", record.alias("record")), allowMissingColumns=True
    )
    lagged = with_ordered_columns(
        states,
        ["patient_id"],
        ["valid_from"],
        {"previous": LastBefore("record")},
        keys_from=changes,
    )
    versions = with_ordered_columns(
        lagged.filter(~col("record").eqNullSafe(col("previous"))).drop("previous"),
        by=["patient_id"],
        order=["valid_from"],
        columns={"earlier": SumBefore(lit(1)), "valid_to": FirstAfter("valid_from")},
        keys_from=changes,
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    return versions.select(
        "patient_id", version_no, "record.*", "valid_from", "valid_to"
    )


def patient_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the history of every patient's demographics, and its open-ended versions as the current registry."""
    output_dir = output_dir or new_work_path(spark, "corrections")
    patients = read_table(spark, data_dir, PATIENTS)
    changes = read_table(spark, data_dir, PATIENT_CHANGES)
    history = publish(
        build_patient_versions(patients, changes), f"{output_dir}/patient_history"
    )
    current_patients = history.filter(col("valid_to").isNull()).select(
        *PATIENTS.columns
    )
    Table(spark, f"{output_dir}/current_patients").replace(current_patients)
    return history


def order_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each timestamped order to the patient's demographics as of the order time.

    Images and reports are labelled with those values, so ``changed_since`` flags the orders whose labels no longer
    match the registry. The demographics are null for a patient who was not registered at the time.
    """
    patients = read_table(spark, data_dir, PATIENTS)
    changes = read_table(spark, data_dir, PATIENT_CHANGES)
    record = struct("version_no", *DEMOGRAPHICS, "valid_to").alias("record")
    versions = build_patient_versions(patients, changes).select(
        "patient_id", "valid_from", record
    )
    joined = asof_join(
        read_timed_orders(spark, data_dir).select(
            "order_id", "patient_id", "order_datetime"
        ),
        materialize(versions).withColumnRenamed("valid_from", "order_datetime"),
        by=["patient_id"],
        on=["order_datetime"],
        name="version",
        inclusive=True,
    )
    enriched_orders = joined.select(
        "order_id", "patient_id", "order_datetime", "version.record.*"
    )
    return enriched_orders.withColumn("changed_since", isnotnull("valid_to")).drop(
        "valid_to"
    )
