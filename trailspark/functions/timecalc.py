"""Time arithmetic on zone-less timestamps.

Every time the library handles carries whole seconds, so differences are
computed on an epoch-seconds value built from the calendar date and the
time of day. That keeps the result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts).cast("long") * 3600
            + F.minute(ts).cast("long") * 60
            + F.second(ts).cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds (negative when end is earlier)."""
    return epoch_seconds(end) - epoch_seconds(start)


def _truncated_units(start: Column, end: Column, unit_seconds: int) -> Column:
    secs = seconds_between(start, end)
    # Integer division that truncates toward zero.
    return F.when(secs >= 0, F.floor(secs / unit_seconds)) \
        .otherwise(-F.floor(-secs / unit_seconds)).cast("long")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    return _truncated_units(start, end, 60)


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from start to end, truncated toward zero."""
    return _truncated_units(start, end, 3600)
