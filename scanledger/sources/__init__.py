"""Schemas and readers for the imaging service's raw tables."""

from scanledger.sources.readers import (
    read_dated_studies,
    read_orders,
    read_patients,
    read_reports,
    read_signed_reports,
    read_stream,
    read_studies,
    read_table,
    read_timed_orders,
    with_parsed_dates,
)
from scanledger.sources.schemas import (
    AUDIT_LOG,
    LOCATIONS,
    ORDER_CHANGES,
    ORDERS,
    PATIENT_CHANGES,
    PATIENT_MERGES,
    PATIENTS,
    PHYSICIANS,
    REPORTS,
    SOURCE_TABLES,
    STUDIES,
    SchemaError,
    SourceTable,
)

__all__ = [
    "AUDIT_LOG",
    "LOCATIONS",
    "ORDERS",
    "ORDER_CHANGES",
    "PATIENTS",
    "PATIENT_CHANGES",
    "PATIENT_MERGES",
    "PHYSICIANS",
    "REPORTS",
    "SOURCE_TABLES",
    "STUDIES",
    "SchemaError",
    "SourceTable",
    "read_dated_studies",
    "read_orders",
    "read_patients",
    "read_reports",
    "read_signed_reports",
    "read_stream",
    "read_studies",
    "read_table",
    "read_timed_orders",
    "with_parsed_dates",
]
