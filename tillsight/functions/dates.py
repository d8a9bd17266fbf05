"""Date and time expressions. Sale timestamps are timezone-naive and are never converted here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_name(day_of_week: Column) -> Column:
    """Return the English name for a weekday number (Monday = 0)."""
    return F.get(F.lit(list(DAY_NAMES)), day_of_week)


def month_name(month: Column) -> Column:
    """Return the English name for a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def year_month(year: Column, month: Column) -> Column:
    """Format a year and month as ``yyyy-MM``, e.g. ``2023-04``."""
    return F.format_string("%04d-%02d", year, month)


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def is_fourth_quarter(month: Column) -> Column:
    """Return whether a month number is October, November or December."""
    return month >= 10


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps, not calendar days."""
    return F.extract(F.lit("DAY"), end - start)


def subtract_months(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping to the month end."""
    return timestamp - F.make_ym_interval(months=F.lit(months))
