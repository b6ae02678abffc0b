"""Link studies to their orders, which are the only source of a study's location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from scanledger.operators.registries import with_location_name
from scanledger.operators.tracing import (
    STUDY_MATCH_WINDOW_DAYS,
    link_studies_to_orders,
    build_traceable_orders,
)
from scanledger.parameters import PLACEHOLDER_IDS
from scanledger.sources import LOCATIONS, read_dated_studies, read_orders, read_table
from scanledger.storage.workspace import materialize


def study_order_links(
    spark: SparkSession,
    data_dir: str,
    within_days: int = STUDY_MATCH_WINDOW_DAYS,
    placeholder_ids: Sequence[int] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Return each dated study with its most likely order, that order's location, and the wait in days.

    The match is the patient's latest order for the same exam placed 0 to ``within_days`` days before the study date,
    excluding rekeyed orders. For unmatched studies the three columns are null and ``link`` gives the reason:
    ``no_order``, or ``untraceable`` if the study has no exam or its patient ID is in ``placeholder_ids``.
    """
    orders = materialize(
        build_traceable_orders(read_orders(spark, data_dir), placeholder_ids)
    )
    return link_studies_to_orders(
        read_dated_studies(spark, data_dir), orders, placeholder_ids, within_days
    )


def image_quality_by_location(
    spark: SparkSession,
    data_dir: str,
    min_quality: int = 60,
    placeholder_ids: Sequence[int] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Compute mean image quality and the share of low-quality studies per location and exam to find failing scanners.

    Only dated studies with a score from 0 to 100 are included. Studies with no matching order, including all those
    with a patient ID in ``placeholder_ids``, are reported under a null location.
    """
    is_low_quality = col("quality_score") < min_quality
    quality_metrics = (
        study_order_links(spark, data_dir, placeholder_ids=placeholder_ids)
        .filter(col("quality_score").between(0, 100))
        .groupBy("location_id", "exam")
        .agg(
            count("*").alias("studies"),
            avg("quality_score").alias("avg_quality"),
            count_if(is_low_quality).alias("poor_studies"),
            (count_if(is_low_quality) / count("*")).alias("poor_share"),
        )
    )
    enriched = with_location_name(
        quality_metrics, read_table(spark, data_dir, LOCATIONS)
    )
    return enriched.select("location_id", "location_name", *quality_metrics.columns[1:])
