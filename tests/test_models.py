"""Tests for model correctness, holdout accuracy, and data leakage past the training cutoff."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from scanledger.models.order_volume import order_volume_forecast
from scanledger.models.patients import patient_return_prediction, patient_segments
from scanledger.models.report_text import (
    critical_text_classifier,
    load_critical_model,
    modality_from_report,
    score_new_reports,
    score_reports,
)
from scanledger.models.turnaround import (
    adjusted_turnaround_effects,
    predict_new_orders,
    predict_turnaround,
    turnaround_model_table,
    turnaround_prediction,
)
from scanledger.sources import ORDERS, REPORTS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    order,
    report,
    collect_sorted_rows,
    sql_rows,
    study,
    write_tables,
)

CUTOFF = datetime(2025, 10, 1)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the edge-case tables plus misleading post-cutoff rows to detect data leakage."""
    tables = generate_edge_case_tables(seed=1)
    extra_ids = range(5000, 5300)
    tables["imaging_studies"] += [
        study(f"S{n}", n % 9, "US", "2025-08-01", received=CUTOFF) for n in extra_ids
    ]
    tables["imaging_reports"] += [
        report(n, n % 500, "2026-06-01", True, "No free gas.", CUTOFF)
        for n in extra_ids
    ]
    tables["imaging_orders"] += [
        order(n, "2025-12-01", location=n % 5) for n in extra_ids
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


def area_under_curve(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (critical_text_classifier, ["report_id", "score"]),
        (modality_from_report, ["study_id", "predicted_modality"]),
        (turnaround_prediction, ["order_id", "predicted_hrs"]),
        (patient_return_prediction, ["patient_id", "score"]),
        (order_volume_forecast, ["location_id", "forecast_date", "forecast_orders"]),
    ],
)
def test_post_cutoff_rows_do_not_leak_into_predictions(
    spark, awkward_dir, other_future_dir, model, columns
):
    predictions = collect_sorted_rows(model(spark, awkward_dir), *columns)
    keys = {row[:-1] for row in predictions}
    assert predictions and all(row[-1] is not None for row in predictions)
    assert_same_rows(
        [
            row
            for row in collect_sorted_rows(model(spark, other_future_dir), *columns)
            if row[:-1] in keys
        ],
        predictions,
    )


@pytest.mark.parametrize(
    ("model", "facts"),
    [
        (
            critical_text_classifier,
            """SELECT report_id, critical_finding_flag FROM unique_reports
            WHERE critical_finding_flag IS NULL OR received_at >= '2025-10-01'""",
        ),
        (
            modality_from_report,
            """SELECT DISTINCT study_id, if(letters <> '', coalesce(modality_group, 'OTHER'), NULL) AS known
            FROM (SELECT *, upper(regexp_replace(modality, '[^A-Za-z]', '', 'g')) AS letters FROM imaging_studies)
            LEFT JOIN modality_spellings ON spelling = letters
            WHERE known IS NULL OR received_at >= '2025-10-01'""",
        ),
        (
            turnaround_prediction,
            """SELECT order_id, min(hours) FROM unique_orders o LEFT JOIN turnarounds USING (order_id)
            WHERE o.order_datetime >= '2025-10-01' GROUP BY 1""",
        ),
        (
            patient_return_prediction,
            """SELECT patient_id, count(past), DATE '2025-10-01' - max(past),
                bool_or(study_date BETWEEN '2025-10-01' AND '2025-12-29')
            FROM (
                SELECT *, if(greatest(study_date, received_at) < '2025-10-01', study_date, NULL) AS past
                FROM dated_studies
            )
            GROUP BY 1 HAVING count(past) > 0""",
        ),
        (
            order_volume_forecast,
            """SELECT location_id, day, count(*) FILTER (order_datetime::DATE = day)
            FROM (SELECT *, DATE '2025-12-01' + unnest(range(28))::INT AS day FROM unique_orders)
            GROUP BY 1, 2 HAVING min(order_datetime) < '2025-12-01'""",
        ),
        (
            patient_segments,
            """PIVOT (SELECT DISTINCT study_id, patient_id, modality_group FROM typed_studies)
            ON modality_group IN ('XRAY', 'CT', 'MRI', 'US', 'OTHER') USING count(*) GROUP BY patient_id""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_non_prediction_columns_match_reference_sql(spark, awkward_dir, model, facts):
    assert_same_rows(
        [row[:-1] for row in collect_sorted_rows(model(spark, awkward_dir))],
        sql_rows(awkward_dir, facts),
    )


def test_adjusted_effects_match_closed_form_ridge_solution(spark, any_dir):
    pairs = sql_rows(
        any_dir,
        "SELECT modality_group, location_id, attending_physician_id, ln(hours) FROM turnarounds WHERE hours > 0",
    )
    row_levels = [
        list(zip(("modality", "location", "physician"), map(str, pair[:3])))
        for pair in pairs
    ]
    counts = Counter(level for levels in row_levels for level in levels)
    level_index = {level: i for i, level in enumerate(counts)}
    design = np.zeros((len(pairs), len(level_index)))
    for row, levels in enumerate(row_levels):
        design[row, [level_index[level] for level in levels]] = 1
    target = np.array([pair[3] for pair in pairs])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(level_index)),
        design.T @ (target - target.mean()),
    )

    expected = [
        (*level, count, multiplier)
        for (level, count), multiplier in zip(counts.items(), np.exp(effects))
    ]
    assert_same_rows(
        collect_sorted_rows(adjusted_turnaround_effects(spark, any_dir)), expected
    )


def test_multipliers_are_one_for_single_order_report_pair(spark, data_dir):
    write_tables(
        data_dir,
        imaging_orders=[order(1, "2025-01-01")],
        imaging_reports=[report(1, 1, "2025-01-02")],
    )
    assert (
        collect_sorted_rows(adjusted_turnaround_effects(spark, data_dir), "multiplier")
        == [(1.0,)] * 3
    )


def test_critical_classifier_is_accurate_and_saved_model_scores_new_reports(
    spark, sample_dir, output_dir
):
    scored = critical_text_classifier(spark, sample_dir, output_dir).toPandas().dropna()
    assert scored.score.between(0, 1).all()
    assert area_under_curve(scored.critical_finding_flag, scored.score) >= 0.88
    assert scored.score.mean() == pytest.approx(
        scored.critical_finding_flag.mean(), abs=0.02
    )

    texts = [
        "There is free gas at the liver dome.",
        "THERE IS FREE GAS AT THE LIVER DOME.",
        "The liver dome is without free gas.",
    ]
    new_reports = make_df(
        spark,
        REPORTS,
        [
            report(report_id, 1, None, text=text)
            for report_id, text in enumerate([*texts, "", None])
        ],
    )
    scores = collect_sorted_rows(
        score_reports(new_reports, load_critical_model(spark, output_dir)),
        "report_id",
        "score",
    )
    affirmed, uppercase, negated, empty, missing = (score for _, score in scores)
    assert affirmed == uppercase > negated and empty == missing


@pytest.mark.parametrize(
    ("train", "apply"),
    [
        (critical_text_classifier, score_new_reports),
        (turnaround_prediction, predict_new_orders),
    ],
)
def test_saved_model_reproduces_holdout_predictions(
    spark, awkward_dir, output_dir, train, apply
):
    holdout = train(spark, awkward_dir, output_dir)
    all_predictions = apply(spark, awkward_dir, output_dir)
    assert (
        set()
        < set(collect_sorted_rows(holdout, *all_predictions.columns))
        < set(collect_sorted_rows(all_predictions))
    )


def test_critical_scores_are_case_insensitive(spark, awkward_dir, data_dir):
    reports = generate_edge_case_tables(seed=1)["imaging_reports"]
    uppercase_reports = [
        (*fields, (text or "").upper(), received_at)
        for *fields, text, received_at in reports
    ]
    scores = critical_text_classifier(
        spark, write_tables(data_dir, imaging_reports=uppercase_reports)
    )
    assert_same_rows(
        collect_sorted_rows(scores),
        collect_sorted_rows(critical_text_classifier(spark, awkward_dir)),
    )


def test_modality_is_inferred_from_report(spark, sample_dir):
    labeled = modality_from_report(spark, sample_dir).toPandas().dropna()
    assert (labeled.known_modality == labeled.predicted_modality).mean() >= 0.8


def test_turnaround_prediction_beats_median_baseline_and_scores_unseen_orders(
    spark, sample_dir, output_dir
):
    [(median,)] = sql_rows(
        sample_dir,
        """SELECT median(first_hours) FROM (
            SELECT min(hours) AS first_hours FROM turnarounds WHERE report_datetime < '2025-10-01' GROUP BY order_id
        ) WHERE first_hours > 0""",
    )
    holdout = (
        turnaround_prediction(spark, sample_dir, output_dir)
        .where("actual_hrs > 0")
        .toPandas()
    )
    error = np.log(holdout.predicted_hrs / holdout.actual_hrs).abs().mean()
    assert error <= 0.8 * np.log(median / holdout.actual_hrs).abs().mean()

    unseen = make_df(
        spark,
        ORDERS,
        [order(1, "2026-01-05 09:00", modality="?", location=-1, physician=-1)],
    )
    assert (
        0.5
        < predict_turnaround(unseen, turnaround_model_table(spark, output_dir).read())
        .first()
        .predicted_hrs
        < 50
    )


def test_returning_patients_get_higher_scores(spark, sample_dir):
    patients = patient_return_prediction(spark, sample_dir).toPandas()
    assert patients.score.between(0, 1).all()
    assert area_under_curve(patients.returned, patients.score) >= 0.64


def test_forecast_beats_recent_mean_baseline(spark, large_sample_dir):
    recent_means = sql_rows(
        large_sample_dir,
        """SELECT location_id, count(*) FILTER (order_datetime::DATE BETWEEN '2025-11-03' AND '2025-11-30') / 28
        FROM unique_orders GROUP BY 1""",
    )
    forecast = order_volume_forecast(spark, large_sample_dir).toPandas()
    baseline_error = (
        (forecast.location_id.map(dict(recent_means)) - forecast.actual_orders)
        .abs()
        .sum()
    )
    assert (forecast.forecast_orders >= 0).all()
    assert (
        forecast.forecast_orders - forecast.actual_orders
    ).abs().sum() <= 0.85 * baseline_error


def test_segments_have_low_inertia_and_are_numbered_by_size(spark, sample_dir):
    patients = patient_segments(spark, sample_dir).toPandas()
    features = np.log1p(patients.filter(like="_studies"))
    centroids = features.groupby(patients.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(patients.segment.value_counts().index) == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == patients.segment).mean() >= 0.98
    total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[patients.index, patients.segment - 1].sum()
        <= 0.55 * total_sum_of_squares
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, data_dir, kinds):
    modalities = ["CT", "MRI", "US", "XRAY", None][:kinds]
    studies = [
        study(f"S{patient_id}", patient_id, modalities[patient_id % kinds])
        for patient_id in range(2 * kinds)
    ]
    segments = patient_segments(spark, write_tables(data_dir, imaging_studies=studies))
    assert collect_sorted_rows(segments, "patient_id", "segment") == [
        (patient_id, patient_id % kinds + 1) for patient_id in range(2 * kinds)
    ]
