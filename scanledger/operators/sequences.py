"""Frequent sequence mining over the modality groups in patient histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    position,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from scanledger.functions.modality import GROUPS, has_group, modality_bit
from scanledger.operators.skew import apply_per_key
from scanledger.settings import SHUFFLE_PARTITIONS
from scanledger.storage.workspace import materialize


def frequent_pathways(
    studies: DataFrame, max_length: int, min_support: float
) -> DataFrame:
    """Return the sequences of 2 to ``max_length`` modality groups followed by at least ``min_support`` of patients.

    A patient follows a pathway if they had studies of its groups on strictly increasing dates, ignoring any
    studies in between. Greedily matching each step to the earliest possible day finds every pathway exactly once,
    so the work per history is bounded by the number of pathways, not by the number of study combinations.
    """
    # Repartition explicitly: a history is only a few bytes but can explode into thousands of pathways.
    histories = _distinct_histories(studies).repartition(
        SHUFFLE_PARTITIONS.of(studies.sparkSession), "marks"
    )
    empty_pathway = {
        "pathway": lit(None).cast("string"),
        "pathway_length": lit(0),
        "day": lit(0),
    }
    pathways = histories.withColumns(empty_pathway)
    for length in range(max_length):
        pathways = _extend_pathways(pathways, length)
    counts = materialize(
        pathways.groupBy("pathway", "pathway_length").agg(
            F.sum("patients").alias("patients")
        )
    )
    total_patients = (
        counts.filter(col("pathway_length") == 0).select("patients").scalar()
    )
    with_support = counts.withColumn("support", col("patients") / total_patients)
    return with_support.filter(
        (col("pathway_length") >= 2) & (col("support") >= min_support)
    )


def _distinct_histories(studies: DataFrame) -> DataFrame:
    """Count ``patients`` per history. ``marks`` holds a bit string per group, with a 1 for each imaging day with it."""

    def to_bit_string(group: str) -> Column:
        return array_join(
            transform(
                "days", lambda mask: has_group(mask, group).cast("int").cast("string")
            ),
            "",
        )

    history_counts = (
        apply_per_key(studies, "patient_id", _imaging_days)
        .groupBy("days")
        .agg(count("*").alias("patients"))
    )
    return history_counts.select(
        array(*map(to_bit_string, GROUPS)).alias("marks"), "patients"
    )


def _imaging_days(studies: DataFrame) -> DataFrame:
    """Collect each patient's modality group bitmasks in date order, one per calendar day regardless of study count."""
    daily_masks = studies.groupBy("patient_id", "study_date").agg(
        bit_or(modality_bit()).alias("groups")
    )
    sorted_masks = sort_array(collect_list(struct("study_date", "groups")))["groups"]
    return daily_masks.groupBy("patient_id").agg(sorted_masks.alias("days"))


def _extend_pathways(pathways: DataFrame, length: int) -> DataFrame:
    """Keep every pathway (step 0) and add the matching one-group extensions of those with the given length."""
    steps = sequence(
        lit(0), when(col("pathway_length") == length, len(GROUPS)).otherwise(0)
    )
    step = col("step")
    next_state = {
        "pathway": concat_ws(">", "pathway", element_at(lit(list(GROUPS)), step)),
        "pathway_length": lit(length + 1),
        "day": position(lit("1"), element_at("marks", step), col("day") + 1),
    }
    updates = {
        name: when(step > 0, value).otherwise(col(name))
        for name, value in next_state.items()
    }
    extended = pathways.withColumn("step", explode(steps)).withColumns(updates)
    return extended.filter((step == 0) | (col("day") > 0)).drop("step")
