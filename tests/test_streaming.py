"""Tests that streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from scanledger.catalog import QUERIES
from scanledger.settings import BATCH_BYTES
from scanledger.sources import SOURCE_TABLES
from scanledger.storage.tables import Table
from scanledger.storage.workspace import WORK_DIR_SETTING
from scanledger.streaming.deadlines import stream_overdue_orders, stream_run_monitor
from scanledger.streaming.reports import (
    stream_critical_alerts,
    stream_turnaround_summary,
)
from scanledger.streaming.studies import stream_study_gap, stream_study_ingest
from scanledger.streaming.visits import stream_order_visits
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_spec,
    to_datetime,
    order,
    report,
    collect_sorted_rows,
    study,
    write_tables,
)

STREAMING_QUERIES = [query for query in QUERIES if query.__name__.startswith("stream_")]


def test_ingest_is_exactly_once_after_failure_before_checkpoint_commit(
    spark, configure, data_dir, output_dir
):
    studies = generate_edge_case_tables(seed=2)["imaging_studies"]
    for part in range(2):
        stream_study_ingest(
            spark, write_tables(data_dir, imaging_studies=studies[part::4]), output_dir
        )
    # Simulate a failure after writing the second batch but before committing it to the checkpoint.
    for commit_file in Path(
        output_dir, "ingested_studies", "checkpoint", "commits"
    ).glob("*1*"):
        commit_file.unlink()

    configure({BATCH_BYTES.key: 1})
    for part in range(2, 4):
        write_tables(data_dir, imaging_studies=studies[part::4])
    assert (
        assert_matches_spec(
            stream_study_ingest(spark, data_dir, output_dir),
            stream_study_ingest,
            data_dir,
        )
        > 0
    )


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_stream_without_input_files_returns_empty_table(spark, data_dir, stream):
    for source in SOURCE_TABLES:
        Path(data_dir, f"{source.name}.parquet").mkdir(parents=True)
    original_conf = spark.conf.getAll
    assert stream(spark, data_dir).count() == 0
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_late_order_merges_two_visits(spark, data_dir, output_dir):
    def ingest_and_get_visits(*orders):
        visits = stream_order_visits(
            spark, write_tables(data_dir, imaging_orders=orders), output_dir
        )
        return collect_sorted_rows(
            visits, "visit_start", "order_count", "repeat_orders"
        )

    first_time = to_datetime("2025-03-09 00:30")
    second_time = to_datetime("2025-03-09 04:30")
    assert ingest_and_get_visits(order(1, first_time), order(2, second_time)) == [
        (first_time, 1, 0),
        (second_time, 1, 0),
    ]
    assert ingest_and_get_visits(
        order(3, "2025-03-09 02:30", modality="MR"), order(1, first_time)
    ) == [(first_time, 3, 1)]


def test_late_study_updates_only_next_study_gap(spark, data_dir, output_dir):
    initial_studies = [
        study("a", day="2025-01-01"),
        study("c", day="2025-01-21"),
        study("d", day="2025-01-22"),
    ]
    for studies in (initial_studies, [study("b", day="2025-01-06")]):
        gaps = stream_study_gap(
            spark, write_tables(data_dir, imaging_studies=studies), output_dir
        )

    assert collect_sorted_rows(gaps, "previous_study_id", "time_since_last") == [
        (None, None),
        ("a", 5),
        ("b", 15),
        ("c", 1),
    ]
    assert (
        Table(spark, f"{output_dir}/live_study_gaps").read().count()
        == len(initial_studies) + 2
    )


def test_small_batch_for_hot_key_writes_incrementally_and_removes_temp_files(
    spark, configure, tmp_path, data_dir, output_dir
):
    history = [
        study(f"s{n:04d}", max(n % 9, 5), day=f"2025-01-{n % 28 + 1}")
        for n in range(2000)
    ]
    stream_study_gap(spark, write_tables(data_dir, imaging_studies=history), output_dir)
    table = Table(spark, f"{output_dir}/live_study_gaps")
    initial_dirs = set(table.last_commit().folders)

    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            WORK_DIR_SETTING: tmp_path / "work",
        }
    )
    late_studies = [study("late", 5, day="2025-01-10")]
    gaps = stream_study_gap(
        spark, write_tables(data_dir, imaging_studies=late_studies), output_dir
    )
    assert_matches_spec(gaps, stream_study_gap, data_dir)
    assert table.read().count() == len(history) + 2
    assert (
        initial_dirs < set(table.last_commit().folders)
        and len(table.last_commit().folders) == len(initial_dirs) + 1
    )
    assert not list((tmp_path / "work").rglob("*.parquet"))


def test_order_becomes_overdue_as_event_time_advances_and_on_time_report_clears_it(
    spark, data_dir, output_dir
):
    def ingest_and_get_overdue(**tables):
        return collect_sorted_rows(
            stream_overdue_orders(spark, write_tables(data_dir, **tables), output_dir),
            "order_id",
        )

    assert (
        ingest_and_get_overdue(
            imaging_orders=[order(1, "2025-01-01")],
            imaging_reports=[report(1, 9, "2025-01-02")],
        )
        == []
    )
    assert ingest_and_get_overdue(
        imaging_reports=[report(2, 9, "2025-01-02 00:00:01")]
    ) == [(1,)]
    assert ingest_and_get_overdue(imaging_reports=[report(3, 1, "2025-01-02")]) == []


def test_run_monitor_handles_out_of_order_success_event(spark, data_dir, output_dir):
    def ingest_and_get_problems(*events):
        rows = [
            (job_id, "load", to_datetime(start), None, status, None)
            for job_id, start, status in events
        ]
        return collect_sorted_rows(
            stream_run_monitor(
                spark, write_tables(data_dir, audit_log=rows), output_dir
            ),
            "job_id",
            "problem",
        )

    assert (
        ingest_and_get_problems(
            ("a", "2025-01-01", "SUCCESS"), ("b", "2025-01-01", "STARTED")
        )
        == []
    )
    assert ingest_and_get_problems(
        ("a", "2025-01-01", "STARTED"), ("c", "2025-01-02", "FAILED")
    ) == [
        ("b", "stuck"),
        ("c", "failed"),
    ]


def test_quarantined_studies_keep_their_raw_values(spark, data_dir, output_dir):
    write_tables(
        data_dir, imaging_studies=[study("a"), study("b", day="soon", xml="<cut")]
    )
    stream_study_ingest(spark, data_dir, output_dir)
    ingested = spark.read.parquet(f"{output_dir}/ingested_studies/data")
    assert collect_sorted_rows(
        ingested, "stored_in", "raw_study_date", "raw_report_xml"
    ) == [
        ("accepted", None, None),
        ("quarantine", "soon", "<cut"),
    ]
