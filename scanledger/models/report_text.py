"""Report text classifiers. They use feature hashing, so there is no vocabulary to build or store."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    when,
)

from scanledger.functions.columns import tokenize
from scanledger.functions.dates import timestamp_ntz_literal
from scanledger.functions.modality import GROUPS, modality_group, normalize_modality
from scanledger.models.fitting import fit_to_convergence
from scanledger.parameters import TRAINING_CUTOFF
from scanledger.sources import read_reports, read_studies
from scanledger.storage.files import Folder
from scanledger.storage.workspace import materialize, new_work_path

NUM_HASHED_FEATURES = 2**16


def train_critical_model(reports: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``critical_finding_flag`` on the unigrams and bigrams of labelled reports.

    Bigrams let the model distinguish "there is free gas" from "without free gas".
    """
    label = col("critical_finding_flag").cast("int")
    examples = _weighted_examples(reports, "report_id", "report_text", label, classes=2)
    # Persist because the solver scans its input twice before the first iteration.
    training = (
        _with_features(examples, col("text"), word_pairs=True)
        .select("features", "label", "weight")
        .persist()
    )
    try:
        return fit_to_convergence(
            LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4), training
        )
    finally:
        training.unpersist()


def save_critical_model(
    spark: SparkSession, model: LogisticRegressionModel, output_dir: str
) -> None:
    """Save the model as a new version, which becomes current only once it is fully written."""
    version = f"{datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    model.save(f"{output_dir}/critical_text_model/versions/{version}")
    Folder(spark, f"{output_dir}/critical_text_model/complete").create_text(version, "")


def load_critical_model(
    spark: SparkSession, output_dir: str
) -> LogisticRegressionModel:
    """Load the latest complete model version."""
    versions = Folder(spark, f"{output_dir}/critical_text_model/complete").names()
    if not versions:
        raise FileNotFoundError(f"no critical text model is stored in {output_dir}")
    return LogisticRegressionModel.load(
        f"{output_dir}/critical_text_model/versions/{versions[-1]}"
    )


def score_reports(reports: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the probability that ``report_text`` describes a critical finding."""
    scored = model.transform(
        _with_features(reports, col("report_text"), word_pairs=True)
    )
    return scored.select(
        *reports.columns, vector_to_array("probability")[1].alias("score")
    )


def critical_text_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a critical-finding model on labelled reports received before ``cutoff``, save it and score the rest."""
    reports = read_reports(spark, data_dir)
    is_training = isnotnull("critical_finding_flag") & (
        col("received_at") < timestamp_ntz_literal(cutoff)
    )
    model = train_critical_model(reports.filter(is_training))
    save_critical_model(spark, model, output_dir or new_work_path(spark, "models"))
    return _scores_by_id(reports.filter(~is_training), model)


def score_new_reports(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every report with the model that ``critical_text_classifier`` last saved to ``model_dir``."""
    return _scores_by_id(
        read_reports(spark, data_dir), load_critical_model(spark, model_dir)
    )


def modality_from_report(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the modality group from the report for studies without a code and those received since ``cutoff``.

    Uses a naive Bayes classifier. XML tags are stripped rather than parsed, so malformed XML is handled too.
    """
    modality_code = normalize_modality()
    studies = read_studies(spark, data_dir).withColumn(
        "known_modality", when(modality_code != "", modality_group(modality_code))
    )
    is_training = isnotnull("known_modality") & (
        col("received_at") < timestamp_ntz_literal(cutoff)
    )
    groups = lit(list(GROUPS))

    def strip_tags(xml_col: str) -> Column:
        return regexp_replace(xml_col, "</?[A-Za-z][^<>]*+>", " ")

    label = array_position(groups, col("known_modality")) - 1
    examples = _weighted_examples(
        studies.filter(is_training),
        "study_id",
        "report_xml",
        label,
        classes=len(GROUPS),
    )
    model = NaiveBayes(weightCol="weight", smoothing=0.01).fit(
        _with_features(examples, strip_tags("text"))
    )

    unseen = studies.filter(~is_training).select(
        "study_id", "known_modality", "report_xml"
    )
    predictions = model.transform(_with_features(unseen, strip_tags("report_xml")))
    modality = groups[col("prediction").cast("int")].alias("predicted_modality")
    return predictions.select("study_id", "known_modality", modality).distinct()


def _scores_by_id(reports: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score reports, then deduplicate. Deduplicating last avoids shuffling the report text."""
    return (
        score_reports(reports, model)
        .select("report_id", "critical_finding_flag", "score")
        .distinct()
    )


def _weighted_examples(
    df: DataFrame, key: str, text_col: str, label: Column, classes: int
) -> DataFrame:
    """Return one example per (``text``, ``label``), weighted by its distinct key count.

    Boilerplate text is common, so this greatly reduces the row count. One empty text per class is added as a
    prior, so a model can be fitted even if a class, or the whole table, has no examples.
    """
    lowercase_text = lower(coalesce(text_col, lit("")))
    examples = df.groupBy(lowercase_text.alias("text"), label.alias("label")).agg(
        count_distinct(key).alias("weight")
    )
    prior = df.sparkSession.range(classes, numPartitions=1).select(
        lit(""), "id", lit(1)
    )
    return materialize(examples).union(prior)


def _with_features(df: DataFrame, text: Column, word_pairs: bool = False) -> DataFrame:
    tokenized = df.withColumn("terms", tokenize(text))
    if word_pairs:
        with_bigrams = NGram(n=2, inputCol="terms", outputCol="pairs").transform(
            tokenized
        )
        tokenized = with_bigrams.withColumn("terms", concat("terms", "pairs"))
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(tokenized)
