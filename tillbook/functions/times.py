"""Date and time helpers for `timestamp_ntz` values in UTC.

`date_trunc` and Python datetime literals convert through the session time zone, where DST
transitions can skip or repeat an hour. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(dt: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return F.expr(f"timestamp_ntz '{as_utc(dt).isoformat()}'")


def start_of_minute(col_name: str) -> Column:
    """Truncate the timestamp to the minute."""
    return _truncate_timestamp(col_name, f"minute(`{col_name}`)")


def start_of_hour(col_name: str) -> Column:
    """Truncate the timestamp to the hour."""
    return _truncate_timestamp(col_name, "0")


def start_of_week(col_name: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.expr(f"date_sub(date(`{col_name}`), weekday(date(`{col_name}`)))")


def start_of_month(col_name: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.expr(f"trunc(date(`{col_name}`), 'month')")


def _truncate_timestamp(col_name: str, minutes_expr: str) -> Column:
    midnight_expr = f"cast(date(`{col_name}`) AS timestamp_ntz)"
    return F.expr(
        f"{midnight_expr} + make_dt_interval(0, hour(`{col_name}`), {minutes_expr})"
    )
