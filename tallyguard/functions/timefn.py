"""Time helpers.  Run stamps are explicit UTC instants, never the wall clock."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_SECOND = 1_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def as_instant(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Parse a run time: ISO text, a naive datetime taken as UTC, or a date at midnight UTC.

    ``None`` means now, evaluated once.
    """
    if value is None:
        return dt.datetime.now(UTC)
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)


def instant_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(as_instant(value))


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def add_calendar_months(day: dt.date, months: int) -> dt.date:
    """Shift a date by calendar months, clamping to the end of a shorter month."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def retention_cutoff(as_of, months: int = 2) -> dt.datetime:
    """Midnight UTC of the date ``months`` calendar months before the run date."""
    day = add_calendar_months(as_instant(as_of).date(), -months)
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)


def midnight_utc(day: Column) -> Column:
    """The instant at midnight UTC that starts a DATE."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(int(MICROS_PER_DAY)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Render an instant in UTC with a datetime pattern.

    Sessions of this library run in UTC (see ``session.use_utc``), so the
    session-zone ``date_format`` renders UTC wall-clock time.
    """
    return F.date_format(ts, pattern)
