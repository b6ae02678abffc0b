"""Pseudonymized imaging histories for research."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    datediff,
    floor,
    least,
    lit,
    sha2,
    unhex,
    when,
    year,
)

from scanledger.functions.columns import ColumnOrName, as_column
from scanledger.functions.modality import modality_group
from scanledger.operators.joins import lookup_join
from scanledger.operators.tracing import is_identified
from scanledger.parameters import PLACEHOLDER_IDS
from scanledger.sources import read_dated_studies, read_patients
from scanledger.storage.tables import publish
from scanledger.storage.workspace import new_work_path

# Ages from this value up are top-coded into one band because so few patients are that old.
OLDEST_AGE_BAND = 90

# The SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def pseudonymize(identifier: ColumnOrName, secret: str) -> Column:
    """Return the hex HMAC-SHA256 of an id's text. The key is in the query plan, so treat Spark logs as secret."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in _HMAC_PADS
    )
    message = as_column(identifier).cast("string").cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def research_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
    placeholder_ids: Sequence[int] = PLACEHOLDER_IDS,
) -> DataFrame:
    """Publish the dated studies of registered patients under pseudonyms, without names, ids, dates or report text.

    ``study_day`` is days since the patient's first study, and ``age_band`` is the ten-year band in the study's year.
    Extracts made with the same ``secret`` give a patient the same ``subject``. If it is omitted, a random secret is
    generated and discarded, so subjects cannot be linked to any other extract.
    """
    subject = pseudonymize(
        "patient_id", secrets.token_hex(32) if secret is None else secret
    ).alias("subject")
    studies = (
        read_dated_studies(spark, data_dir)
        .filter(is_identified(placeholder_ids))
        .select(
            "patient_id",
            "study_id",
            modality_group().alias("modality"),
            "study_date",
            "quality_score",
        )
    )
    subjects = (
        studies.groupBy("patient_id")
        .agg(F.min("study_date").alias("first_date"))
        .join(read_patients(spark, data_dir), "patient_id")
        .select("patient_id", subject, "first_date", "dob")
    )
    age_band = least(
        floor((year("study_date") - year("dob")) / 10) * 10, lit(OLDEST_AGE_BAND)
    )
    extract = lookup_join(studies, subjects, "patient_id", once_per="study_id").select(
        "subject",
        "modality",
        "quality_score",
        datediff("study_date", "first_date").alias("study_day"),
        when(col("dob") <= col("study_date"), age_band).cast("int").alias("age_band"),
    )
    # Repartition and sort: after the join, file layout and row order follow patient id and would leak the ids.
    rebalanced = extract.hint("rebalance", "subject").sortWithinPartitions(
        *extract.columns
    )
    return publish(
        rebalanced, f"{output_dir or new_work_path(spark, 'research')}/research_extract"
    )
