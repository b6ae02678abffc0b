"""Patient-level models: return prediction and segmentation by imaging usage."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from scanledger.functions.dates import age_in_years, day_of
from scanledger.functions.modality import GROUPS
from scanledger.models.fitting import fit_clusters, fit_to_convergence
from scanledger.operators.pairs import with_modality_group
from scanledger.operators.skew import apply_per_key
from scanledger.parameters import TRAINING_CUTOFF
from scanledger.sources import read_dated_studies, read_patients, read_studies
from scanledger.storage.workspace import materialize

_LOOKBACK_DAYS = (30, 90, 180)


def patient_return_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each patient known at ``cutoff`` has another study within ``horizon_days``.

    Fits a logistic regression on study frequency, recency and patient age. The training snapshot is taken
    one horizon before the cutoff, so its labels are known by the cutoff.
    """
    earlier_cutoff = cutoff - timedelta(days=horizon_days)
    build_snapshots = partial(
        _build_patient_snapshots,
        earlier_cutoff=earlier_cutoff,
        cutoff=cutoff,
        horizon_days=horizon_days,
    )
    histories = apply_per_key(
        read_dated_studies(spark, data_dir), "patient_id", build_snapshots
    )
    age = age_in_years("dob", "asked_on")
    plausible_age = when(age.between(0, 110), age)
    feature_cols = [
        *map(
            log1p,
            [
                "past_studies",
                "days_since_last",
                "span_days",
                *[f"last_{days}" for days in _LOOKBACK_DAYS],
            ],
        ),
        coalesce(plausible_age, lit(0)),
        plausible_age.isNull().cast("int"),
    ]
    patients = read_patients(spark, data_dir).select("patient_id", "dob")
    snapshots = materialize(
        histories.join(patients, "patient_id", "left").withColumn(
            "inputs", array(*feature_cols)
        )
    )

    # Add one all-zero example per class as a prior, so the model can be fitted even if a class is missing.
    prior = spark.range(2, numPartitions=1).select(lit([0.0] * len(feature_cols)), "id")
    examples = snapshots.filter(col("asked_on") == earlier_cutoff).select(
        "inputs", col("seen_again").cast("int")
    )
    training = examples.union(prior).select(
        array_to_vector("inputs").alias("features"), "seen_again"
    )
    model = fit_to_convergence(
        LogisticRegression(labelCol="seen_again", regParam=0.01, tol=1e-5), training
    )

    current = snapshots.filter(col("asked_on") == cutoff).withColumn(
        "features", array_to_vector("inputs")
    )
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(current).select(
        "patient_id", "past_studies", "days_since_last", "returned", score
    )


def _build_patient_snapshots(
    studies: DataFrame, earlier_cutoff: date, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and labels for each patient as of both cutoff dates (``asked_on``).

    ``returned`` is the ground truth, for evaluation only. ``seen_again`` uses only data known before ``cutoff``.
    """
    known_on = greatest("study_date", day_of("received_at")).alias("known_on")
    days_ago = datediff("asked_on", "study_date")
    past_days_ago = when(col("known_on") < col("asked_on"), days_ago)
    is_return = (-days_ago).between(0, horizon_days - 1)
    return (
        studies.select("study_id", "patient_id", "study_date", known_on)
        .distinct()
        .withColumn("asked_on", explode(lit([earlier_cutoff, cutoff])))
        .groupBy("patient_id", "asked_on")
        .agg(
            count(past_days_ago).alias("past_studies"),
            F.min(past_days_ago).alias("days_since_last"),
            (F.max(past_days_ago) - F.min(past_days_ago)).alias("span_days"),
            *[
                count_if(past_days_ago <= days).alias(f"last_{days}")
                for days in _LOOKBACK_DAYS
            ],
            bool_or(is_return).alias("returned"),
            bool_or(is_return & (col("known_on") < cutoff)).alias("seen_again"),
        )
        .filter(col("past_studies") > 0)
    )


def patient_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster patients by their study counts per modality group. Segment 1 is the largest.

    The features are ``ln(1 + studies)`` for each modality group. Most patients share a feature vector with many
    others, so k-means runs on the distinct vectors, weighted by patient count.
    """
    count_exprs = {
        f"{group.lower()}_studies": count_if(col("modality") == group)
        for group in GROUPS
    }

    def count_studies(studies: DataFrame) -> DataFrame:
        per_patient = (
            studies.select("study_id", "patient_id", "modality")
            .distinct()
            .groupBy("patient_id")
        )
        return per_patient.agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )

    usage = materialize(
        apply_per_key(
            with_modality_group(read_studies(spark, data_dir)),
            "patient_id",
            count_studies,
        )
    )
    if usage.isEmpty():
        return usage.withColumn("segment", lit(1))

    features = array_to_vector(array(*map(log1p, count_exprs)))
    points = usage.groupBy(*count_exprs).agg(
        count("*").alias("weight"), F.min("patient_id").alias("tiebreak")
    )
    # Spark's default initialization ignores weights and tends to give the placeholder patient its own cluster.
    init_modes = ("k-means||", "random", "random")
    clusters = fit_clusters(
        materialize(points).withColumn("features", features), segments, seed, init_modes
    )
    return clusters.assign(usage.withColumn("features", features), "segment").drop(
        "features"
    )
