"""Sessionization of orders into visits by patient and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
)

from scanledger.functions.dates import hours_interval, to_minute_index
from scanledger.functions.modality import modality_bit
from scanledger.sources import ORDERS, read_stream
from scanledger.storage.tables import DELETED, KeyedTable
from scanledger.storage.workspace import new_work_path
from scanledger.streaming.runtime import deduplicate_stream, run_stream

SESSION_GAP_HOURS = 2

VISIT_KEY = ("patient_id", "location_id")
VISIT_SCHEMA = (
    "patient_id bigint, location_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "order_count bigint, modality_bits int"
)


def stream_order_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize orders at most two hours apart into visits, and count each visit's orders that repeat a modality group.

    A late-arriving order can extend a visit or merge two, which Spark's session windows only allow within a watermark.
    """
    path = f"{output_dir or new_work_path(spark, 'stream')}/order_visits"
    table = KeyedTable(spark, path, [*VISIT_KEY, "visit_start"], VISIT_SCHEMA)

    def upsert_visits(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_visit_changes(
                batch_df, table.read(matching=batch_df.select(*VISIT_KEY))
            ),
            batch_id,
        )

    orders_df = (
        read_stream(spark, data_dir, ORDERS)
        .filter(isnotnull("order_datetime"))
        .drop("attending_physician_id")
    )
    run_stream(
        deduplicate_stream(orders_df, "order_id"),
        f"{path}/checkpoint",
        upsert_visits,
        interval,
    )
    repeat_count = col("order_count") - bit_count("modality_bits")
    return table.read().withColumn("repeat_orders", repeat_count).drop("modality_bits")


def compute_visit_changes(new_orders_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return the visits that new orders create or update, plus tombstones for superseded rows of ``visits_df``."""
    start = col("visit_start")
    end = col("visit_end")
    order_intervals_df = new_orders_df.select(
        *VISIT_KEY,
        col("order_datetime").alias("visit_start"),
        col("order_datetime").alias("visit_end"),
        lit(1).alias("order_count"),
        modality_bit().alias("modality_bits"),
        lit(True).alias("changed"),
    )
    intervals_df = order_intervals_df.unionByName(
        visits_df.withColumn("stored_start", start), allowMissingColumns=True
    )
    visit_aggs = [
        F.min(start).alias("visit_start"),
        F.max(end).alias("visit_end"),
        F.sum("order_count").alias("order_count"),
        bit_or("modality_bits").alias("modality_bits"),
        bool_or("changed").alias("changed"),
    ]
    # Time slots are one session gap wide, so intervals starting in the same slot belong to the same visit.
    # Pre-aggregating limits the window below to one row per slot, however many orders a patient has.
    slot = floor(to_minute_index(start) / (SESSION_GAP_HOURS * 60)).alias("slot")
    slots_df = intervals_df.groupBy(*VISIT_KEY, slot).agg(
        *visit_aggs, F.max("stored_start").alias("stored_start")
    )

    window = Window.partitionBy(*VISIT_KEY).orderBy("slot")
    expiry = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + hours_interval(SESSION_GAP_HOURS)
    merged_df = (
        slots_df.withColumn("after_pause", start > expiry)
        .withColumn("visit_no", count_if("after_pause").over(window))
        .groupBy(*VISIT_KEY, "visit_no")
        .agg(*visit_aggs, collect_list("stored_start").alias("stored_starts"))
        .filter("changed")
        .withColumn("key_start", explode(array_union(array(start), "stored_starts")))
    )
    changes_df = merged_df.withColumns(
        {"visit_start": col("key_start"), DELETED: col("key_start") != start}
    )
    return changes_df.select(*visits_df.columns, DELETED)
