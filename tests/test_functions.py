"""Tests for column expressions and job parameter parsing."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import date, datetime
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from scanledger.functions.dates import (
    age_in_years,
    hours_between,
    parse_date,
    week_start,
)
from scanledger.functions.modality import modality_group, normalize_modality
from scanledger.parameters import ReportWindow, parse_naive_datetime, parse_int
from tests.support import to_datetime


def evaluate(spark, expression, schema, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_date_accepts_valid_formats(spark):
    expected = {
        "2025-03-07": date(2025, 3, 7),
        "2025-3-7": date(2025, 3, 7),
        "2025-03": date(2025, 3, 1),
        "1931": date(1931, 1, 1),
        " \t2025-03-07\n": date(2025, 3, 7),
        "2025-03-07T12:30:00": date(2025, 3, 7),
        "2025-03-07 whatever\nfollows": date(2025, 3, 7),
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
    }
    assert evaluate(spark, parse_date("text"), "text string", expected) == list(
        expected.values()
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    inputs = [
        *[
            None,
            "",
            "abc",
            "2025-13-01",
            "2025-02-29",
            "20250307",
            "07/03/2025",
            "0000-00-00",
            "0000-01-01",
        ],
        *[
            "+2025-03-07",
            "12025-03-07",
            "25-03-07",
            "2025-003-07",
            "2025-03T10",
            "2025-03-07x",
            "\xa02025-03-07",
            "٢٠٢٥",
        ],
    ]
    assert evaluate(spark, parse_date("text"), "text string", inputs) == [None] * len(
        inputs
    )


def test_parse_date_matches_reference_on_mutated_input(spark):
    def reference_parse_date(text):
        match = re.fullmatch(
            r"\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*",
            text,
            re.ASCII | re.DOTALL,
        )
        with suppress(ValueError):
            return match and date(*map(int, match.groups("1")))

    replacement_chars = "019-+ T\t\x01\x7fé"
    inputs = [
        "".join(
            {i: a, j: b}.get(index, char) for index, char in enumerate("2000-01-17")
        )
        for i, j in combinations(range(10), 2)
        for a, b in product(replacement_chars, repeat=2)
    ]
    assert evaluate(spark, parse_date("text"), "text string", inputs) == [
        reference_parse_date(text) for text in inputs
    ]


def test_hours_between_truncates_to_minutes_and_ignores_time_zones(spark):
    expected = {
        ("2025-05-20 09:59:59", "2025-05-20 10:00:00"): 1 / 60,
        ("2025-05-20 09:59:00", "2025-05-20 10:00:59.999999"): 1 / 60,
        ("2025-05-20 23:50:00", "2025-05-21 00:10:00"): 1 / 3,
        ("2025-05-20 09:30:00", "2025-05-20 08:00:00"): -1.5,
        ("2025-03-09 01:30:00", "2025-03-09 03:30:00"): 2.0,
        ("2025-03-09 02:30:00", "2025-03-09 03:00:00"): 0.5,
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10"): 1 / 60,
        ("0001-01-01 00:00:00", "9999-12-31 00:00:00"): 24.0
        * (date.max - date.min).days,
    }
    hours = hours_between(
        col("start").cast("timestamp_ntz"), col("end").cast("timestamp_ntz")
    )
    assert evaluate(
        spark, hours, "start string, end string", expected
    ) == pytest.approx(list(expected.values()))


def test_weeks_start_on_monday(spark):
    timestamps = [
        to_datetime("2025-12-14 23:59:59"),
        to_datetime("2025-12-15 00:00:00"),
        None,
    ]
    weeks = evaluate(spark, week_start("moment"), "moment timestamp_ntz", timestamps)
    assert weeks == [date(2025, 12, 8), date(2025, 12, 15), None]


def test_age_increments_on_birthday(spark):
    birth_date = date(2000, 2, 29)
    rows = [
        (birth_date, day)
        for day in (date(2025, 2, 28), date(2025, 3, 1), birth_date, date(2000, 2, 28))
    ]
    assert evaluate(
        spark, age_in_years("birth", "day"), "birth date, day date", rows
    ) == [24, 25, 0, -1]


def test_modality_group_requires_exact_match(spark):
    expected = {
        "XR": "XRAY",
        "X-RAY": "XRAY",
        "CT": "CT",
        "MR": "MRI",
        "ULTRASOUND": "US",
    }
    expected |= dict.fromkeys(["ct", " CT", "NM", "", None], "OTHER")
    assert evaluate(spark, modality_group(), "modality string", expected) == list(
        expected.values()
    )


def test_normalize_modality_keeps_only_ascii_letters(spark):
    inputs = ["x-ray", "\xa0Mri ", "uſ", "--", None]
    assert evaluate(spark, normalize_modality(), "modality string", inputs) == [
        "XRAY",
        "MRI",
        "U",
        "",
        None,
    ]


@pytest.mark.parametrize("value", ["", "7.5", "seven", 7.5, None, True])
def test_parse_int_rejects_non_integers(value):
    with pytest.raises(ValueError, match="days_back must be an integer"):
        parse_int("days_back", value)


@pytest.mark.parametrize("value", ["yesterday", "2025-12-15T06:00:00+01:00"])
def test_parse_naive_datetime_rejects_invalid_or_tz_aware_input(value):
    with pytest.raises(ValueError, match="as_of must be"):
        parse_naive_datetime("as_of", value)


def test_report_window_defaults_to_last_seven_days():
    before = datetime.now()
    window = ReportWindow.parse()
    assert before <= window.as_of <= datetime.now()
    assert (window.as_of - window.start).days == 7


def test_hours_between_uses_session_local_time_for_timestamp_ltz(spark):
    rows = [("2025-03-09 01:30:59", "2025-03-09 03:30:00")]
    hours = hours_between(
        col("start").cast("timestamp_ltz"), col("end").cast("timestamp_ltz")
    )
    assert evaluate(spark, hours, "start string, end string", rows) == [2.0]
