"""Patient identity resolution: apply the registry's merges and detect unmerged duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from scanledger.functions.columns import normalize_text, is_true
from scanledger.operators.joins import lookup_join
from scanledger.operators.linking import connected_components, resolve_pointers
from scanledger.operators.similar_names import link_similar_names
from scanledger.operators.studies import (
    timeline_merge_aggregates,
    keep_quality,
    pivot_modalities,
)
from scanledger.sources import PATIENT_MERGES, read_patients, read_studies, read_table
from scanledger.storage.workspace import materialize


def get_effective_merges(merges: DataFrame) -> DataFrame:
    """Return the latest merge for each ``retired_patient_id``, ignoring self-merges."""
    latest = F.max(struct("merged_at", "merge_id", "surviving_patient_id"))
    return (
        merges.filter(col("retired_patient_id") != col("surviving_patient_id"))
        .groupBy("retired_patient_id")
        .agg(latest.alias("latest"))
        .select("retired_patient_id", "latest.*")
    )


def resolve_survivor_ids(merges: DataFrame) -> DataFrame:
    """Map each retired ``patient_id`` to the ``survivor_id`` at the end of its merge chain.

    A cycle of merges resolves to the smallest id in the cycle.
    """
    pointers = (
        get_effective_merges(merges)
        .select("retired_patient_id", "surviving_patient_id")
        .toDF("id", "target")
    )
    return resolve_pointers(pointers).toDF("patient_id", "survivor_id")


def patient_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merge with its status (``standing``) and the resolved survivor id of its retired patient.

    A merge is a ``self_merge``, ``superseded`` by a later one, ``circular`` if it leads into a cycle of merges,
    ``chained`` if its surviving id was also retired, and otherwise ``final``. The registry should review
    circular merges and those whose survivor is not registered.
    """
    merges = read_table(spark, data_dir, PATIENT_MERGES)
    survivors = resolve_survivor_ids(merges).withColumnRenamed(
        "patient_id", "retired_patient_id"
    )
    retired = col("retired_patient_id")
    target = col("surviving_patient_id")
    survivor = col("survivor_id")

    def with_flag(ids: DataFrame, key: str, flag_column: str) -> DataFrame:
        return ids.toDF(key).withColumn(flag_column, lit(True))

    # Only the smallest id in a cycle is both retired and its own survivor.
    cycles = with_flag(
        survivors.filter(retired == survivor).select(survivor),
        "survivor_id",
        "in_circle",
    )
    registered = with_flag(
        read_patients(spark, data_dir).select("patient_id"),
        "survivor_id",
        "in_registry",
    )
    resolved = materialize(
        lookup_join(
            merges, survivors, "retired_patient_id", how="left", once_per="merge_id"
        )
        .withColumn("survivor_id", coalesce(survivor, retired))
        .join(
            with_flag(
                get_effective_merges(merges).select("merge_id"), "merge_id", "counts"
            ),
            "merge_id",
            "left",
        )
    )
    status = (
        when(retired == target, "self_merge")
        .when(isnull("counts"), "superseded")
        .when(col("in_circle"), "circular")
        .when(survivor != target, "chained")
        .otherwise("final")
    )
    return lookup_join(
        resolved,
        registered.join(cycles, "survivor_id", "full"),
        "survivor_id",
        how="left",
    ).select(
        "merge_id",
        retired,
        target,
        status.alias("standing"),
        survivor,
        is_true("in_registry").alias("is_registered"),
    )


def merged_patient_timeline(
    spark: SparkSession, data_dir: str, min_quality: int = 0
) -> DataFrame:
    """Build one timeline row per person, keyed by the surviving id after the registry's merges.

    ``source_ids`` counts the ids that had studies. Survivors missing from the registry are kept with a null name.
    """
    per_id = pivot_modalities(keep_quality(read_studies(spark, data_dir), min_quality))
    per_person = (
        per_id.join(
            resolve_survivor_ids(read_table(spark, data_dir, PATIENT_MERGES)),
            "patient_id",
            "left",
        )
        .groupBy(coalesce("survivor_id", "patient_id").alias("patient_id"))
        .agg(count("*").alias("source_ids"), *timeline_merge_aggregates())
    )
    enriched = per_person.join(read_patients(spark, data_dir), "patient_id", "left")
    return enriched.select("patient_id", "patient_name", *per_person.columns[1:])


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate registry records, using the smallest ``patient_id`` as the cluster id.

    Two records are linked if they have the same birth date and their names, ignoring case and extra spaces,
    have a Levenshtein distance of at most 1. Clustering follows links transitively, with no depth limit.
    """
    records = (
        read_patients(spark, data_dir)
        .filter(isnotnull("dob") & (trim("patient_name") != ""))
        .withColumn("name", regexp_replace(normalize_text("patient_name"), "  +", " "))
    )
    links = link_similar_names(records, key="patient_id", block="dob", name="name")
    clusters = connected_components(links).toDF("patient_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(clusters, sizes, "cluster_id").select(
        "patient_id", "cluster_id", "cluster_size"
    )
