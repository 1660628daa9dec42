"""Retail calendar functions. Weeks start on Monday, and months are labelled ``yyyy-MM``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
UNDATED = "undated"


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def period_label(date_col: Column | str) -> Column:
    """Return the month label, or ``undated`` for a row without a valid date."""
    return F.coalesce(month_label(date_col), F.lit(UNDATED))


def week_end(week_start: Column | str) -> Column:
    """Return the last day of the week."""
    return F.date_add(week_start, DAYS_PER_WEEK - 1)


def add_weeks(date_col: Column | str, weeks: Column | int) -> Column:
    """Add the given number of weeks to a date."""
    return F.date_add(date_col, weeks * DAYS_PER_WEEK)


def is_monday(date_col: Column | str) -> Column:
    """Check whether a date is a Monday, and therefore a valid week start."""
    return F.weekday(date_col) == 0


def in_week(date_col: Column | str, week_start: Column | str) -> Column:
    """Check whether a date falls within the seven days beginning on ``week_start``."""
    return F.datediff(date_col, week_start).between(0, DAYS_PER_WEEK - 1)
