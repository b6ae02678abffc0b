"""Sample reports for peer review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.pairs import get_unique_pairs, with_modality_group
from scanledger.operators.sampling import stratified_sample
from scanledger.sources import read_orders, read_reports
from scanledger.storage.workspace import materialize


def peer_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 20
) -> DataFrame:
    """Randomly sample one in every ``one_in`` reports, stratified by physician and modality group.

    Each stratum contributes at least one report. The sample is deterministic for a given ``seed``, regardless of row
    order or partitioning.
    """
    strata = ["attending_physician_id", "modality"]
    pairs = get_unique_pairs(
        read_reports(spark, data_dir), with_modality_group(read_orders(spark, data_dir))
    )
    population = materialize(pairs.select("report_id", "order_id", *strata))
    return stratified_sample(population, strata, "report_id", one_in, seed)
