"""Shared helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract_all, trim

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` given either a column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def is_true(flag: ColumnOrName) -> Column:
    """Return whether the flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for phrase comparison."""
    return lower(trim(text))


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of consecutive letters. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)
