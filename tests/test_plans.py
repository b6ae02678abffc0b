"""Tests for the physical plan properties that the main queries need to scale on a large cluster."""

from __future__ import annotations

import pytest

from scanledger.operators.pairs import get_pairs_missing_order_time
from scanledger.operators.studies import build_timeline
from scanledger.plans.journeys.sequences import care_episodes
from scanledger.plans.runs.audit_log import audit_latest_state
from scanledger.plans.summary.stages import (
    recent_report_orders,
    report_turnaround,
    turnaround_by_ids,
)
from scanledger.plans.timeline.job import build_study_history, study_gap
from scanledger.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from scanledger.sources import read_orders, read_patients, read_reports, read_studies
from tests.support import (
    order,
    get_physical_plan,
    report,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(autouse=True)
def nothing_looks_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def count_column_scans(plan, column):
    return sum(
        f"{column}:" in line.partition("ReadSchema")[2] for line in plan.splitlines()
    )


def test_timeline_pushes_down_filter_and_prunes_report_xml(spark, sample_dir):
    plan = get_physical_plan(
        build_timeline(
            read_studies(spark, sample_dir),
            read_patients(spark, sample_dir),
            min_quality=80,
        )
    )
    assert "GreaterThanOrEqual(quality_score,80)" in plan
    assert count_column_scans(plan, "report_xml") == 0
    assert "Window" not in plan and "Python" not in plan
    assert count_shuffles(plan) == 2 and "partial_max" in plan


def test_small_time_window_does_not_shuffle_order_history(spark, sample_dir):
    plan = get_physical_plan(recent_report_orders(spark, sample_dir))
    assert "GreaterThanOrEqual(report_datetime,2025-12-08T06:00)" in plan
    assert count_shuffles(plan) == 0


def test_summary_excludes_report_text_from_size_estimates_and_shuffles(
    spark, configure, data_dir
):
    configure({BROADCAST_BYTES.key: 1000})
    orders = [order(1, "2025-12-10 08:00"), order(2, None)]
    reports = [report(n, n, "2025-12-10 09:00", text="x" * 5000) for n in (1, 2)]
    write_tables(data_dir, imaging_orders=orders, imaging_reports=reports)
    assert "BroadcastHashJoin" in get_physical_plan(turnaround_by_ids(spark, data_dir))
    rejected = get_pairs_missing_order_time(
        read_reports(spark, data_dir), read_orders(spark, data_dir)
    )
    assert count_shuffles(get_physical_plan(rejected)) == 0
    assert collect_sorted_rows(rejected, "report_id", "report_text") == [
        (2, "x" * 5000)
    ]


def test_large_time_window_skips_broadcast_and_prunes_report_text(
    spark, configure, sample_dir
):
    configure({BROADCAST_BYTES.key: 100})
    plan = get_physical_plan(turnaround_by_ids(spark, sample_dir))
    assert "Broadcast" not in plan
    assert "GreaterThanOrEqual(order_id," in plan
    assert count_column_scans(plan, "report_text") == 0
    assert count_shuffles(plan) == 3


@pytest.mark.parametrize(
    ("query", "expected"), [(study_gap, 1), (care_episodes, 1), (report_turnaround, 2)]
)
def test_each_table_is_shuffled_once_without_hot_keys(
    spark, sample_dir, query, expected
):
    assert count_shuffles(get_physical_plan(query(spark, sample_dir))) == expected


def test_study_history_scans_report_xml_at_most_once_with_hot_keys(
    spark, configure, sample_dir
):
    configure({HOT_KEY_ROWS.key: 0, "spark.sql.shuffle.partitions": 16})
    plan = get_physical_plan(
        build_study_history(read_studies(spark, sample_dir), min_quality=0)
    )
    assert "_slice" in plan
    assert count_column_scans(plan, "report_xml") <= 1


def test_audit_latest_state_scans_audit_log_once(spark, sample_dir):
    states = audit_latest_state(spark, sample_dir)
    states.collect()
    assert (
        get_physical_plan(states).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
