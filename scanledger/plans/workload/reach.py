"""Distinct patients per location, estimated with HyperLogLog sketches.

Sketches have a fixed size and merge without double counting, so patient ids are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    when,
)

from scanledger.functions.dates import month_start
from scanledger.sources import read_orders, read_timed_orders
from scanledger.storage.workspace import materialize

# 2**15 registers: about 16 kB per sketch, for a standard error of 0.6%.
_SKETCH_PRECISION = 15


def _patient_sketch() -> Column:
    return hll_sketch_agg("patient_id", _SKETCH_PRECISION).alias("sketch")


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and count order rows per location and month, per location, per month and overall."""
    by_location = grouping("location_id") == 0
    by_month = grouping("month_start") == 0
    grain = (
        when(by_location & by_month, "location_month")
        .when(by_location, "location")
        .when(by_month, "month")
    )
    return (
        read_timed_orders(spark, data_dir)
        .groupBy("location_id", month_start("order_datetime").alias("month_start"))
        .agg(count("*").alias("row_count"), _patient_sketch())
        .cube("location_id", "month_start")
        .agg(
            grain.otherwise("all").alias("grain"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_estimate"),
        )
        .select("grain", "location_id", "month_start", "row_count", "patients_estimate")
    )


def approx_location_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate patient intersection and union sizes per location pair, to show where images must be exchanged.

    The result has one row per pair of locations, but the self-join is on sketches only, never on orders.
    """
    sketches = materialize(
        read_orders(spark, data_dir).groupBy("location_id").agg(_patient_sketch())
    )
    higher_location_ids = F.filter(
        "locations", lambda location: location > col("location_a")
    )
    pairs = (
        sketches.toDF("location_a", "sketch_a")
        .withColumn("locations", sketches.agg(collect_list("location_id")).scalar())
        .withColumn("location_b", explode(higher_location_ids))
        .join(sketches.toDF("location_b", "sketch_b"), "location_b")
    )

    size_a = hll_sketch_estimate("sketch_a")
    size_b = hll_sketch_estimate("sketch_b")
    union_size = col("either_estimate")
    intersection_size = greatest(
        lit(0), least(size_a + size_b - union_size, size_a, size_b, union_size)
    )
    return pairs.withColumn(
        "either_estimate", hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    ).select(
        "location_a",
        "location_b",
        intersection_size.alias("shared_estimate"),
        "either_estimate",
    )
