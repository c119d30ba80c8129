"""Calendar arithmetic on dates and time-zone-naive timestamps.

Spark's formatting and truncation functions convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for recency filters.
REPORTING_DATE = date(2025, 6, 30)


def is_recent(column: str, days: int, today: date | None) -> Column:
    """Check whether a date is at most ``days`` before ``today``. Future dates count as recent.

    With ``today=None`` the current date is evaluated at query time, which suits long-lived views.
    """
    return F.col(column) >= F.date_sub(
        F.lit(today) if today else F.current_date(), days
    )


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("string"), 1, len("yyyy-MM"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a date or timestamp in the document store's ISO 8601 format, truncated to seconds."""
    truncated = F.substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.replace(truncated, F.lit(" "), F.lit("T"))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a naive timestamp to wall-clock seconds since 1970-01-01."""
    return (timestamp - _epoch()).cast("long")


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC, truncated to seconds."""
    return _epoch() + F.unix_seconds(instant).cast("interval second")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
