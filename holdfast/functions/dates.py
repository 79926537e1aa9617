"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column name, a Column or a date literal.
Day = str | Column | date

_EPOCH_MONDAY = date(1970, 1, 5)


def _to_day_column(day: Day) -> Column:
    return F.col(day) if isinstance(day, str) else F.lit(day)


def month_number(day: Day) -> Column:
    """Return the number of months since January of year 0, so consecutive months are consecutive integers."""
    return F.year(_to_day_column(day)) * 12 + F.month(_to_day_column(day)) - 1


def month_start(month_index: str | Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.add_months(
        F.lit(date(1970, 1, 1)), _to_day_column(month_index) - 1970 * 12
    )


def month_diff(start: Day, end: Day) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``. January 31 to February 1 counts as one."""
    return (month_number(end) - month_number(start)).cast("long")


def days_between(start: Day, end: Day) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(_to_day_column(end), _to_day_column(start))


def day_number(day: Day) -> Column:
    """Return the number of days since Monday 1970-01-05, so weeks start at multiples of seven."""
    return days_between(_EPOCH_MONDAY, day)


def date_from_day_number(day_index: str | Column) -> Column:
    """Convert a ``day_number`` value back to a date."""
    return F.date_add(F.lit(_EPOCH_MONDAY), _to_day_column(day_index))


def latest_on_or_before(date_column: str, sorted_dates: Sequence[date]) -> Column:
    """Binary search ``sorted_dates`` for the latest date on or before ``date_column``; null if there is none."""
    if len(sorted_dates) > 1:
        mid = len(sorted_dates) // 2
        earlier, later = (
            latest_on_or_before(date_column, dates)
            for dates in (sorted_dates[:mid], sorted_dates[mid:])
        )
        return F.when(F.col(date_column) >= sorted_dates[mid], later).otherwise(earlier)
    candidate = F.lit(sorted_dates[0] if sorted_dates else None).cast("date")
    return F.when(F.col(date_column) >= candidate, candidate)


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_column) / 86400).cast("int")
    )


def month_partition(date_column: str) -> Column:
    """Return the monthly partition key, such as 202412, or 0 for a null date.

    The key is numeric because numbers are the fastest to sort on write.
    """
    return F.coalesce(F.year(date_column) * 100 + F.month(date_column), F.lit(0))
