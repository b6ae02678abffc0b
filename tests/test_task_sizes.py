"""Tests that rows per task stay bounded when the input is too large for the configured shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from scanledger.plans.journeys.sequences import patient_event_timeline
from scanledger.plans.quality.attribution import study_order_links
from scanledger.plans.quality.reconciliation import order_study_reconciliation
from scanledger.settings import HOT_KEY_ROWS, TASK_ROWS
from tests.support import assert_matches_spec, order, report, study, write_tables

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            TASK_ROWS.key: ROWS_PER_TASK,
            HOT_KEY_ROWS.key: 50,
            "spark.sql.shuffle.partitions": 2,
        }
    )


def write_visits(data_dir, studies_without_exam=0):
    """Write 2,000 visits, 10% for one hot patient key: above the task row limit but below the mean partition size."""
    visits = [
        (n, n if n % 10 else 0, f"2025-{n % 11 + 1:02}-{n % 27 + 1:02}")
        for n in range(2000)
    ]
    studies = [study(f"S{n}", patient_id, day=day) for n, patient_id, day in visits]
    studies += [study(f"U{n}", n, modality=None) for n in range(studies_without_exam)]
    write_tables(
        data_dir,
        imaging_orders=[
            order(n, f"{day} 08:00", patient_id, "MR" if n % 3 else "CT")
            for n, patient_id, day in visits
        ],
        imaging_studies=studies + studies[::20],
        imaging_reports=[report(n, n, f"{day} 09:00") for n, _, day in visits],
    )


def assert_correct_with_bounded_tasks(spark, query, data_dir):
    result = query(spark, data_dir).withColumn("task", spark_partition_id()).toArrow()
    assert_matches_spec(result.drop_columns("task"), query, data_dir)
    assert result["task"].to_pandas().value_counts().max() < 2 * ROWS_PER_TASK


def test_event_timelines_are_numbered_in_bounded_tasks(spark, data_dir):
    write_visits(data_dir)
    assert_correct_with_bounded_tasks(spark, patient_event_timeline, data_dir)


def test_traceable_and_untraceable_studies_are_linked_in_bounded_tasks(spark, data_dir):
    write_visits(data_dir, studies_without_exam=2000)
    assert_correct_with_bounded_tasks(spark, study_order_links, data_dir)


def test_orders_and_studies_are_reconciled_in_bounded_tasks(spark, data_dir):
    write_visits(data_dir)
    assert_correct_with_bounded_tasks(spark, order_study_reconciliation, data_dir)
