"""Tests for the tables written by the load and correction jobs."""

from __future__ import annotations

from datetime import date

import pytest

from scanledger.operators.registries import RegistryKeyError
from scanledger.plans.ingest.corrections import orders_upsert, patient_versions
from scanledger.plans.ingest.loads import (
    load_patients,
    load_reports_by_day,
    load_studies,
    reload_report_days,
    reports_by_day_table,
)
from scanledger.plans.ingest.pair_quarantine import (
    pairs_table,
    quarantine_replay,
    report_quarantine,
)
from scanledger.settings import HOT_KEY_ROWS
from scanledger.storage.quarantine import ValidatedTable
from scanledger.storage.tables import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_spec,
    to_datetime,
    order,
    report,
    collect_sorted_rows,
    sql_rows,
    study,
    write_tables,
)


def test_load_studies_preserves_columns_and_quarantined_raw_dates(
    spark, data_dir, output_dir
):
    studies = [
        study("ok", modality="", xml="<broken"),
        study("late", day="2025-02-30"),
        study("bare", modality=None, day="?"),
    ]
    load_studies(spark, write_tables(data_dir, imaging_studies=studies), output_dir)
    table = ValidatedTable(spark, f"{output_dir}/studies", "failed_column")

    assert collect_sorted_rows(
        table.accepted(), "study_id", "study_date", "report_xml"
    ) == [("ok", date(2025, 1, 1), "<broken")]
    assert collect_sorted_rows(
        table.quarantined(), "study_id", "raw_study_date", "failed_column"
    ) == [
        ("bare", "?", "modality"),
        ("late", "2025-02-30", "study_date"),
    ]
    assert collect_sorted_rows(table.counts.read()) == [
        ("accepted", None, 1),
        ("quarantine", "modality", 1),
        ("quarantine", "study_date", 1),
    ]


@pytest.mark.parametrize(
    ("ids", "message"),
    [([1, 1], "patient_id 1 occurs 2 times"), ([1, None], "patient_id is null")],
)
def test_load_patients_rejects_duplicate_or_null_ids_before_writing(
    spark, data_dir, output_dir, ids, message
):
    write_tables(
        data_dir, patients=[(patient_id, "Name", "1980", "F") for patient_id in ids]
    )
    with pytest.raises(RegistryKeyError, match=message):
        load_patients(spark, data_dir, output_dir)
    assert not Table(spark, f"{output_dir}/patients").exists()


def test_reload_backfills_late_reports_only_in_requested_partitions(
    spark, data_dir, output_dir
):
    day1, day2 = date(2025, 3, 1), date(2025, 3, 2)
    write_tables(
        data_dir,
        imaging_reports=[
            report(1, 1, "2025-03-01"),
            report(2, 1, "2025-03-02"),
            report(3, 1, None),
        ],
    )
    load_reports_by_day(spark, data_dir, output_dir)
    table = reports_by_day_table(spark, output_dir)
    original_files = table.read_partitions(day1).inputFiles()

    write_tables(
        data_dir,
        imaging_reports=[
            report(4, 1, "2025-03-01 23:59:59"),
            report(5, 1, "2025-03-02 23:59:59"),
        ],
    )
    reload_report_days(spark, data_dir, output_dir, day2, day2)

    assert collect_sorted_rows(table.read(), "report_id", "report_date") == [
        (1, day1),
        (2, day2),
        (3, None),
        (5, day2),
    ]
    assert table.read_partitions(day1).inputFiles() == original_files


def test_orders_upsert_handles_out_of_order_and_repeated_batches(
    spark, awkward_dir, tmp_path, output_dir
):
    tables = generate_edge_case_tables(seed=1)
    for batch_index, offset in enumerate((2, 0, 1, 2)):
        batch_dir = write_tables(
            tmp_path / str(batch_index),
            imaging_orders=tables["imaging_orders"],
            order_changes=tables["order_changes"][offset::3],
        )
        orders_df = orders_upsert(spark, batch_dir, output_dir)
    assert_matches_spec(orders_df, orders_upsert, awkward_dir)


def test_stale_update_does_not_restore_deleted_order(spark, tmp_path, output_dir):
    deletion = (1, 7, "DELETE", to_datetime("2025-02-01"), None, None, None, None, None)
    stale_update = (
        2,
        7,
        "UPSERT",
        to_datetime("2025-01-15"),
        *order(7, "2025-01-02")[1:],
    )
    orders_upsert(
        spark,
        write_tables(
            tmp_path / "a", imaging_orders=[order(7, None)], order_changes=[deletion]
        ),
        output_dir,
    )
    assert (
        orders_upsert(
            spark,
            write_tables(tmp_path / "b", order_changes=[stale_update]),
            output_dir,
        ).count()
        == 0
    )


def test_current_patients_contains_each_patients_open_version(
    spark, awkward_dir, output_dir
):
    history_df = patient_versions(spark, awkward_dir, output_dir)
    current_df = Table(spark, f"{output_dir}/current_patients").read()
    patient_ids = sql_rows(
        awkward_dir,
        "SELECT patient_id FROM patients UNION SELECT patient_id FROM patient_changes",
    )
    assert collect_sorted_rows(current_df, "patient_id") == sorted(patient_ids)
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        history_df.filter("valid_to IS NULL"), *current_df.columns
    )


def test_accepted_and_quarantined_pair_counts_reconcile_with_source(
    spark, awkward_dir, output_dir
):
    report_quarantine(spark, awkward_dir, output_dir)
    table = pairs_table(spark, output_dir)
    expected = dict(
        sql_rows(
            awkward_dir, "SELECT data_quality_issue, count(*) FROM all_pairs GROUP BY 1"
        )
    )
    assert (
        dict(
            collect_sorted_rows(table.counts.read(), "data_quality_issue", "row_count")
        )
        == expected
    )
    assert table.accepted().count() == expected[None]


def test_replay_releases_reports_once_and_keeps_only_held_reports_quarantined(
    spark, data_dir, output_dir
):
    write_tables(
        data_dir,
        imaging_orders=[
            order(1, "2025-01-01"),
            order(2, None),
            order(3, None),
            order(4, None),
        ],
        imaging_reports=[report(n, n, "2025-01-02") for n in (1, 2, 2, 3, 4)],
        order_changes=[
            (
                1,
                2,
                "UPSERT",
                to_datetime("2025-02-01"),
                *order(2, "2025-01-01 12:00", location=8)[1:],
            ),
            (2, 3, "DELETE", to_datetime("2025-02-01"), None, None, None, None, None),
        ],
    )
    first_run_df = quarantine_replay(spark, data_dir, output_dir)
    second_run_df = quarantine_replay(spark, data_dir, output_dir)
    table = pairs_table(spark, output_dir)

    assert collect_sorted_rows(first_run_df, "report_id", "outcome") == [
        (2, "released"),
        (3, "dropped"),
        (4, "held"),
    ]
    assert collect_sorted_rows(second_run_df, "report_id", "outcome") == [(4, "held")]
    assert collect_sorted_rows(table.accepted(), "report_id", "location_id") == [
        (1, 1),
        (2, 8),
    ]
    assert collect_sorted_rows(table.quarantined(), "report_id") == [(4,)]


def test_replay_of_existing_quarantine_deduplicates_and_skips_unsigned_reports(
    spark, data_dir, output_dir
):
    write_tables(
        data_dir,
        imaging_orders=[
            order(1, None),
            order(1, None),
            order(2, None),
            order(3, "2025-01-01"),
        ],
        imaging_reports=[
            *[report(n, n, "2025-01-02") for n in (1, 1, 2, 2)],
            report(3, 3, None),
            report(4, 1, None),
        ],
        order_changes=[
            (
                7,
                1,
                "UPSERT",
                to_datetime("2025-02-01"),
                *order(1, "2025-01-01 12:00")[1:],
            )
        ],
    )
    report_quarantine(spark, data_dir, output_dir)
    released = (1, 1, 7, "released", to_datetime("2025-01-01 12:00"), 12.0)
    held = (2, 2, None, "held", None, None)
    assert collect_sorted_rows(quarantine_replay(spark, data_dir, output_dir)) == [
        released,
        held,
    ]
    assert collect_sorted_rows(quarantine_replay(spark, data_dir, output_dir)) == [held]

    table = pairs_table(spark, output_dir)
    assert collect_sorted_rows(table.accepted(), "report_id") == [(1,)]
    # Report 4 is not retried, so it still has one pair per duplicate order row.
    assert collect_sorted_rows(table.quarantined(), "report_id") == [
        (2,),
        (3,),
        (4,),
        (4,),
    ]


def test_partition_skewed_by_duplicates_is_written_by_multiple_tasks(
    spark, configure, data_dir, output_dir
):
    configure({HOT_KEY_ROWS.key: 100, "spark.sql.files.minPartitionNum": 4})
    duplicates = [report(9, 9, "2025-05-01 09:00")] * 500
    for n in range(4):
        write_tables(
            data_dir, imaging_reports=[*duplicates, report(n, n, "2025-05-02 09:00")]
        )
    daily_counts_df = load_reports_by_day(spark, data_dir, output_dir)
    assert collect_sorted_rows(daily_counts_df, "row_count", "distinct_reports") == [
        (4, 4),
        (2000, 1),
    ]
    table = reports_by_day_table(spark, output_dir)
    assert [
        len(table.read_partitions(day).inputFiles()) for day in table.partitions()
    ] == [4, 1]
