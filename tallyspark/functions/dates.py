"""Calendar helpers on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date; no time zone is applied."""
    return F.trunc(ts.cast("date"), "month")


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
