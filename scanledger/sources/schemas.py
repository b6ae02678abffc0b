"""Declared schemas of the raw tables.

Feeds redeliver rows, so IDs are only unique in the three registries (patients, physicians, locations).
Rows that share an ID are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Stored types that can be widened to a declared type without loss.
_NARROWER_TYPES = {"bigint": ("int",)}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class SourceTable:
    """A raw table's columns and their Spark types. The first column is the key."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    date_texts: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        """Columns that must be populated. Parquet cannot enforce this, so the load jobs validate it."""
        return [column for column in self.columns if column not in self.optional]

    def check(self, actual_types: Mapping[str, str]) -> None:
        """Raise ``SchemaError`` listing every declared column that is missing or incompatible in ``actual_types``."""
        errors = []
        for column, dtype in self.columns.items():
            if column not in actual_types:
                errors.append(f"column {column} is missing")
            elif actual_types[column] not in (dtype, *_NARROWER_TYPES.get(dtype, ())):
                errors.append(
                    f"column {column} is {actual_types[column]}, expected {dtype}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


STUDIES = SourceTable(
    "imaging_studies",
    {
        "study_id": "string",
        "patient_id": "bigint",
        "modality": "string",
        "study_date": "string",
        "quality_score": "int",
        "report_xml": "string",
        "received_at": "timestamp_ntz",
    },
    optional=("received_at",),
    date_texts=("study_date",),
)

PATIENTS = SourceTable(
    "patients",
    {
        "patient_id": "bigint",
        "patient_name": "string",
        "dob": "string",
        "gender": "string",
    },
    date_texts=("dob",),
)

ORDERS = SourceTable(
    "imaging_orders",
    {
        "order_id": "bigint",
        "patient_id": "bigint",
        "modality": "string",
        "order_datetime": "timestamp_ntz",
        "location_id": "bigint",
        "attending_physician_id": "bigint",
    },
    optional=("order_datetime",),
)

REPORTS = SourceTable(
    "imaging_reports",
    {
        "report_id": "bigint",
        "order_id": "bigint",
        "report_datetime": "timestamp_ntz",
        "critical_finding_flag": "boolean",
        "report_text": "string",
        "received_at": "timestamp_ntz",
    },
    optional=("received_at",),
)

PHYSICIANS = SourceTable(
    "physicians", {"physician_id": "bigint", "physician_name": "string"}
)

LOCATIONS = SourceTable(
    "locations", {"location_id": "bigint", "location_name": "string"}
)

AUDIT_LOG = SourceTable(
    "audit_log",
    {
        "job_id": "string",
        "job_name": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "status": "string",
        "error_message": "string",
    },
    optional=("end_time", "error_message"),
)

ORDER_CHANGES = SourceTable(
    "order_changes",
    {
        "change_id": "bigint",
        "order_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "patient_id": "bigint",
        "modality": "string",
        "order_datetime": "timestamp_ntz",
        "location_id": "bigint",
        "attending_physician_id": "bigint",
    },
    optional=(
        "patient_id",
        "modality",
        "order_datetime",
        "location_id",
        "attending_physician_id",
    ),
)

PATIENT_CHANGES = SourceTable(
    "patient_changes",
    {
        "change_id": "bigint",
        "patient_id": "bigint",
        "changed_at": "timestamp_ntz",
        "patient_name": "string",
        "dob": "string",
        "gender": "string",
    },
    date_texts=("dob",),
)

PATIENT_MERGES = SourceTable(
    "patient_merges",
    {
        "merge_id": "bigint",
        "retired_patient_id": "bigint",
        "surviving_patient_id": "bigint",
        "merged_at": "timestamp_ntz",
    },
)

SOURCE_TABLES = (
    STUDIES,
    PATIENTS,
    ORDERS,
    REPORTS,
    PHYSICIANS,
    LOCATIONS,
    AUDIT_LOG,
    ORDER_CHANGES,
    PATIENT_CHANGES,
    PATIENT_MERGES,
)
