"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime

import pytest

from scanledger.catalog import OPERATIONS, QUERIES
from scanledger.cli import build_parser, main
from tests.support import collect_sorted_rows, study, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in (*OPERATIONS, *QUERIES))


def test_options_are_converted_to_parameter_types():
    options = build_parser().parse_args(
        "summary_archive_replace --data-dir raw --run-times 2025-01-06T06:00 2025-01-13".split()
    )
    assert options.run_times == [datetime(2025, 1, 6, 6), datetime(2025, 1, 13)]


def test_boolean_parameter_is_a_flag():
    argv = "run_summary --data-dir raw --output-dir tables".split()
    assert "restate" not in build_parser().parse_args(argv)
    assert build_parser().parse_args([*argv, "--restate"]).restate is True


@pytest.mark.parametrize(
    "line",
    [
        "patient_timeline --data-dir raw --min-quality high",
        "run_summary --data-dir raw",
    ],
)
def test_rejects_invalid_or_missing_options(line):
    with pytest.raises(SystemExit):
        main(line.split())


def test_job_runs_and_writes_result(spark, data_dir, output_dir):
    write_tables(
        data_dir, imaging_studies=[study("good", score=95), study("poor", score=94)]
    )
    main(
        [
            "quality_filter",
            "--data-dir",
            data_dir,
            "--min-quality",
            "95",
            "--result-dir",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "study_id") == [
        ("good",)
    ]


def test_rows_are_printed_only_when_not_saved(spark, data_dir, output_dir, capsys):
    write_tables(
        data_dir, imaging_studies=[study("a")], patients=[(1, "Patient 1", "1980", "F")]
    )
    main(["patient_timeline", "--data-dir", data_dir, "--output-dir", output_dir])
    assert "Patient 1" not in capsys.readouterr().out
    main(["patient_timeline", "--data-dir", data_dir])
    assert "Patient 1" in capsys.readouterr().out


def test_rejected_input_exits_with_error_message(spark, empty_dir, output_dir):
    with pytest.raises(SystemExit, match="run_summary: No recent reports"):
        main(["run_summary", "--data-dir", empty_dir, "--output-dir", output_dir])
