"""Tests for the pseudonymized research extract. All secrets are dummy values."""

from __future__ import annotations

import hmac
from pathlib import Path

import pytest

from scanledger.plans.timeline.research import pseudonymize, research_extract
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows

HISTORIES_SQL = """
    SELECT patient_id, modality_group, quality_score,
        study_date - min(study_date) OVER (PARTITION BY patient_id),
        CASE WHEN dob <= study_date THEN least((year(study_date) - year(dob)) // 10 * 10, 90) END
    FROM dated_studies JOIN typed_patients USING (patient_id)
    WHERE patient_id <> 77000
"""


def hmac_sha256(secret, patient_id):
    return hmac.new(secret.encode(), str(patient_id).encode(), "sha256").hexdigest()


def test_extract_contains_only_pseudonymized_histories(spark, any_dir, output_dir):
    secret = "made-up secret"
    extract = research_extract(spark, any_dir, output_dir, secret)
    assert extract.schema.simpleString() == (
        "struct<subject:string,modality:string,quality_score:int,study_day:int,age_band:int>"
    )
    expected = [
        (hmac_sha256(secret, patient_id), *values)
        for patient_id, *values in sql_rows(any_dir, HISTORIES_SQL)
    ]
    assert_same_rows(collect_sorted_rows(extract), expected)
    assert not any(
        secret.encode() in file.read_bytes()
        for file in Path(output_dir).rglob("*")
        if file.is_file()
    )


def test_extracts_without_a_secret_cannot_be_linked(spark, awkward_dir):
    first, second = (
        set(collect_sorted_rows(research_extract(spark, awkward_dir), "subject"))
        for _ in range(2)
    )
    assert len(first) == len(second) > 0 and not first & second


def test_pseudonymize_accepts_long_secret_and_rejects_empty_secret(spark):
    assert collect_sorted_rows(spark.range(1).select(pseudonymize("id", "é" * 40))) == [
        (hmac_sha256("é" * 40, 0),)
    ]
    with pytest.raises(ValueError, match="empty"):
        pseudonymize("id", "")
