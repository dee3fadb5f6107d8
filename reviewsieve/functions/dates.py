"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, or null for null input."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(period_number(timestamp, 3600) * 3600)


def age_days(date_col: Column | str, as_of: date | Column) -> Column:
    """Return the calendar days from ``date_col`` to the processing date; negative for future dates."""
    return datediff(lit(as_of), date_col)


def years_before(as_of: date, years: int) -> date:
    """Subtract ``years`` from a date; 29 February falls back to the 28th in non-leap years."""
    year = as_of.year - years
    return date(
        year, as_of.month, min(as_of.day, calendar.monthrange(year, as_of.month)[1])
    )
