"""Multiplicative turnaround models: log turnaround is modelled as a sum of one effect per order feature."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, hour, ln, weekday, when

from scanledger.functions.dates import day_of, timestamp_ntz_literal
from scanledger.functions.modality import (
    OTHER,
    OTHER_EXAM_ALIASES,
    MODALITY_ALIASES,
    exam_type,
)
from scanledger.models.fitting import fit_additive_effects, with_fitted_value
from scanledger.operators.pairs import (
    unique_orders,
    get_unique_turnarounds,
    with_first_report,
    with_turnaround,
)
from scanledger.parameters import TRAINING_CUTOFF
from scanledger.sources import read_orders, read_reports
from scanledger.storage.tables import Table
from scanledger.storage.workspace import new_work_path

# Regularization strength: shrinks each effect towards zero as much as this many average reports would.
PENALTY = 10.0


def adjusted_turnaround_effects(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Estimate the turnaround effect of each modality group, location and physician, controlling for the other two.

    A ``multiplier`` of 1.2 means 20% longer than baseline. The adjustment avoids penalizing a physician for
    ordering many MRIs.
    """
    turnarounds = get_unique_turnarounds(
        read_reports(spark, data_dir), read_orders(spark, data_dir)
    )
    factors = {
        "modality": col("modality"),
        "location": col("location_id"),
        "physician": col("attending_physician_id"),
    }
    effects = fit_additive_effects(
        turnarounds.filter(col("turnaround_hrs") > 0),
        factors,
        ln("turnaround_hrs"),
        penalty,
    )
    multiplier = exp("effect").alias("multiplier")
    return effects.select(
        "factor", "factor_value", col("rows").alias("total_studies"), multiplier
    )


def turnaround_model_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the human-readable table that stores the model, with one effect per order feature value."""
    return Table(spark, f"{output_dir}/turnaround_model")


def predict_turnaround(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_hrs``, the typical time to first report, to ``orders``."""
    fitted = with_fitted_value(orders, model, _order_features(), "predicted_hrs")
    return fitted.withColumn("predicted_hrs", exp("predicted_hrs"))


def turnaround_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders reported before ``cutoff``, save the model and predict turnaround for orders placed since."""
    orders = read_orders(spark, data_dir)
    reports = read_reports(spark, data_dir)
    cutoff_ts = timestamp_ntz_literal(cutoff)
    is_before_cutoff = col("order_datetime") < cutoff_ts

    training_orders = with_first_report(
        orders.filter(is_before_cutoff),
        reports.filter(col("report_datetime") < cutoff_ts),
    )
    training = with_turnaround(training_orders).filter(col("turnaround_hrs") > 0)
    model_table = turnaround_model_table(
        spark, output_dir or new_work_path(spark, "models")
    )
    model_table.replace(
        fit_additive_effects(
            training, _order_features(), ln("turnaround_hrs"), PENALTY
        ).coalesce(1)
    )

    holdout = with_turnaround(
        with_first_report(orders.filter(~is_before_cutoff), reports)
    )
    predictions = predict_turnaround(holdout, model_table.read())
    return predictions.select(
        "order_id", col("turnaround_hrs").alias("actual_hrs"), "predicted_hrs"
    )


def predict_new_orders(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict every order's turnaround with the model that ``turnaround_prediction`` last saved to ``model_dir``."""
    orders = unique_orders(read_orders(spark, data_dir))
    return predict_turnaround(
        orders, turnaround_model_table(spark, model_dir).read()
    ).select("order_id", "predicted_hrs")


def _order_features() -> dict[str, Column]:
    # Known exams outside the four main groups vary widely, so each gets its own effect.
    # Free-text values share one effect to bound the model size.
    return {
        "exam": when(
            exam_type().isin(*MODALITY_ALIASES, *OTHER_EXAM_ALIASES), exam_type()
        ).otherwise(OTHER),
        "location": col("location_id"),
        "physician": col("attending_physician_id"),
        "weekday": weekday(day_of("order_datetime")),
        "hour": hour("order_datetime"),
    }
