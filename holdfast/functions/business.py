"""Business definitions shared by all reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.dates import month_diff

# The last day of the reporting period, for jobs that are not given an as-of date.
DEFAULT_AS_OF = date(2024, 12, 31)


def is_active() -> Column:
    """Check whether a subscription has no end date and its churn flag is explicitly false."""
    return F.col("end_date").isNull() & ~F.col("churn_flag")


def is_running_on(day: date) -> Column:
    """Check whether a subscription had started and not yet ended as of ``day``."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") > day)
    )


def months_subscribed(
    as_of: date, start_column: str = "start_date", end_column: str = "end_date"
) -> Column:
    """Count the month boundaries from a subscription's start to its end, or to ``as_of`` if it has no end date."""
    return month_diff(start_column, F.coalesce(end_column, F.lit(as_of)))


def lifetime_value(as_of: date) -> Column:
    """Return a subscription's MRR multiplied by the number of months subscribed."""
    return F.col("mrr_amount") * months_subscribed(as_of)


def is_cancellation() -> Column:
    """Check whether a churn event is a cancellation, meaning ``is_reactivation`` is explicitly false."""
    return ~F.col("is_reactivation")
