"""Calendar helpers used as grouping keys and measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(c: Column | str) -> Column:
    """Year and month as ``yyyy-MM`` text; null stays null."""
    return F.date_format(_col(c), "yyyy-MM")


def date_literal(value: str | dt.date) -> Column:
    """A date constant, so Catalyst folds it into the plan."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
