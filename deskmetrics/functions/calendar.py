"""Calendar labels of creation times: ISO week, month, weekday and period labels.

All functions take a ``timestamp_ntz`` or ``date`` column; none depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number 1..53, without the year (2024-12-30 is week 1)."""
    return F.weekofyear(ts)


def month_label(ts: Column) -> Column:
    """Year and month as ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English day name, ``Monday`` to ``Sunday``."""
    return F.date_format(ts, "EEEE")


def day_label(ts: Column) -> Column:
    """Calendar date as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def week_start(ts: Column) -> Column:
    """Monday of the Monday-to-Sunday week containing ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "week")


def week_label(monday: Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` label of the week starting on ``monday``."""
    return F.concat(day_label(monday), F.lit("/"), day_label(F.date_add(monday, 6)))


def month_start(ts: Column) -> Column:
    """First day of the month containing ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")
