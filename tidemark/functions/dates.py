"""Date and time helpers for the cleaning specs and audit views, built from Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(end, start).cast("bigint")


def month_boundaries_between(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: Jan 31 to Feb 1 is 1.

    Days of the month are ignored and the result is negative when ``end`` is earlier.
    Spark's own month difference counts whole months instead, which differs.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("bigint")


def hour_start(ts: Column) -> Column:
    """``ts`` cut to the start of its hour, kept as a wall-clock (NTZ) timestamp."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def calendar_date(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def within(day: Column, start: Column, end: Column) -> Column:
    """True when ``day`` lies between ``start`` and ``end`` inclusive; never NULL."""
    return F.coalesce(day.between(start, end), F.lit(False))
