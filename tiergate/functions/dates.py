"""UTC date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def utc_midnight(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_seconds(
        period_number(instant, SECONDS_PER_DAY) * SECONDS_PER_DAY
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
