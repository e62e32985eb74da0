"""Calendar helpers for wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of a zone-less timestamp, still zone-less."""
    return F.trunc(ts, "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """First instant of the wall-clock hour of a zone-less timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from month ``earlier`` to month ``later``."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def wall_clock(value) -> Column:
    """A given time as a zone-less timestamp.  It travels as text, since a time value would be moved between time zones."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
