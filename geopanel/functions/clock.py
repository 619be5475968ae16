"""SQL expression builders for timestamp arithmetic that is independent of the session time zone.

``timestampdiff`` and ``unix_micros`` use the session time zone, so they give incorrect results
across daylight saving transitions. Subtracting two ``TIMESTAMP_NTZ`` values avoids this.
"""

from __future__ import annotations

from datetime import date

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def seconds_between(start: str, end: str) -> str:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST({end} - {start} AS decimal(18, 6))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the floor of `seconds_between` as a bigint."""
    return f"bigint(floor({seconds_between(start, end)}))"


def time_bucket_start(timestamp: str, hours: int) -> str:
    """Truncate a timestamp to the start of its ``hours``-long bucket, aligned to midnight."""
    midnight = f"CAST(to_date({timestamp}) AS timestamp_ntz)"
    return f"({midnight} + make_dt_interval(0, hour({timestamp}) - hour({timestamp}) % {int(hours)}))"


def date_range(start: str, end: str) -> str:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is earlier."""
    return f"if({start} <= {end}, sequence({start}, {end}), NULL)"
