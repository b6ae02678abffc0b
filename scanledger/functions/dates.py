"""Column expressions for dates and timezone-naive timestamps.

Clinical timestamps have no time zone. These functions never convert to a timezone-aware timestamp (as ``date_trunc``
and ``timestamp_diff`` would), so results are independent of the session time zone and daylight saving time.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    month,
    octet_length,
    trunc,
    when,
    year,
)

from scanledger.functions.columns import ColumnOrName, as_column

# Matches yyyy[-m[-d]], with optional surrounding whitespace and any time suffix after the day.
_DATE_PATTERN = r"(?s)^\s*+(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*+\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy[-m[-d]]`` as a date, defaulting month and day to 1. Other formats and invalid dates return null.

    The regex rejects values that a plain cast would accept, such as signed and five-digit years. It is skipped
    for the standard ten-character format, which the cast validates correctly on its own.
    """
    text = as_column(text)
    is_standard_format = (
        (octet_length(text) == 10)
        & (text >= "1")
        & (text.substr(5, 1) == "-")
        & text.substr(10, 1).between("0", "9")
    )
    return when(is_standard_format | text.rlike(_DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(value: datetime | date | None) -> Column:
    """Return a ``timestamp_ntz`` literal, using midnight for dates. ``F.lit`` alone would attach a time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval literal of the given hours, for adding to a timezone-naive timestamp."""
    return expr(f"INTERVAL {int(hours)} HOURS")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def at_time(day: ColumnOrName, time_of_day: time) -> Column:
    """Combine a date and a time of day into a ``timestamp_ntz``."""
    return as_column(day).cast("timestamp_ntz") + expr(
        f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(day_of(timestamp), "month")


def to_minute_index(timestamp: ColumnOrName) -> Column:
    """Return the number of minutes since 0001-01-01 as a bigint, truncating seconds."""
    return (
        (as_column(timestamp) - timestamp_ntz_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in minutes. The result may be negative.

    Both timestamps are truncated to the minute first, so 09:59:59 to 10:00:00 counts as one minute.
    """
    return to_minute_index(end) - to_minute_index(start)


def to_hours(minutes: ColumnOrName) -> Column:
    """Convert minutes to fractional hours."""
    return as_column(minutes) / 60.0


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``minutes_between`` converted to fractional hours."""
    return to_hours(minutes_between(start, end))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years on ``as_of``. The result is negative before the birth date."""

    def to_month_day(value: ColumnOrName) -> Column:
        return month(value) * 100 + dayofmonth(value)

    return (
        year(as_of)
        - year(birth_date)
        - (to_month_day(as_of) < to_month_day(birth_date)).cast("int")
    )
