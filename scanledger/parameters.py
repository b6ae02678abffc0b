"""Parsers for job parameters passed as strings by a scheduler, and the dates of the standard reporting period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

# The weekly summary runs on Mondays at 06:00. These are the run times in the standard reporting period.
WEEKLY_RUNS = (
    datetime(2025, 12, 1, 6),
    datetime(2025, 12, 8, 6),
    datetime(2025, 12, 15, 6),
)
PREVIOUS_RUN, LATEST_RUN = WEEKLY_RUNS[-2:]
PERIOD_END = date(2025, 12, 31)

# Models are trained on data available before these dates and applied to later data.
TRAINING_CUTOFF = date(2025, 10, 1)
FORECAST_START = date(2025, 12, 1)

# Placeholder patient ids used for unidentified patients and scanner checks.
PLACEHOLDER_IDS = (77000,)


def parse_int(name: str, value: str | int) -> int:
    """Parse an integer parameter, rejecting fractional and non-numeric values rather than truncating them."""
    try:
        return int(str(value))
    except ValueError:
        raise ValueError(f"{name} must be an integer, got {value!r}") from None


def parse_naive_datetime(name: str, value: str | datetime | None) -> datetime:
    """Parse an ISO datetime parameter; ``None`` means now. Time zones are rejected as tables store naive timestamps."""
    if value is None:
        return datetime.now()
    try:
        parsed = datetime.fromisoformat(str(value))
    except ValueError:
        raise ValueError(
            f"{name} must be an ISO date and time, got {value!r}"
        ) from None
    if parsed.tzinfo is not None:
        raise ValueError(
            f"{name} must be a wall-clock time without a zone, got {value!r}"
        )
    return parsed


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class ReportWindow:
    """A lookback window of ``days_back`` days ending at ``as_of`` (bounds inclusive)."""

    as_of: datetime
    days_back: int = 7

    @classmethod
    def parse(
        cls, as_of: str | datetime | None = None, days_back: str | int = "7"
    ) -> ReportWindow:
        return cls(
            parse_naive_datetime("as_of", as_of), parse_int("days_back", days_back)
        )

    @property
    def start(self) -> datetime:
        return self.as_of - timedelta(days=self.days_back)

    @property
    def days(self) -> list[date]:
        """The calendar days that overlap the window."""
        return date_range(self.start.date(), self.as_of.date())

    @property
    def label(self) -> str:
        """The identifier of the run that covers this window, stable across retries."""
        return f"P{self.days_back}D/{self.as_of.isoformat()}"


LATEST_WEEK = ReportWindow(LATEST_RUN)
