"""Account cancellation dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.business import is_cancellation
from holdfast.functions.dates import days_between
from holdfast.operators.joins import as_of_join


def dated_cancellations(churn_events: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``churn_date`` for cancellations where both are non-null."""
    has_account_and_date = (
        F.col("account_id").isNotNull() & F.col("churn_date").isNotNull()
    )
    return churn_events.filter(is_cancellation() & has_account_and_date).select(
        "account_id", "churn_date"
    )


def first_cancellations(churn_events: DataFrame) -> DataFrame:
    """Return the ``first_churn_date`` of each account that has cancelled."""
    by_account = dated_cancellations(churn_events).groupBy("account_id")
    return by_account.agg(F.min("churn_date").alias("first_churn_date"))


def with_next_cancellation(
    df: DataFrame, date_column: str, churn_events: DataFrame, within_days: int
) -> DataFrame:
    """Add ``churn_date``: the account's first cancellation 1 to ``within_days`` days after ``date_column``, or null.

    ``df`` should contain at most a few rows per account and day.
    """
    cancellations = dated_cancellations(churn_events).distinct()
    joined = as_of_join(
        df,
        cancellations,
        "account_id",
        date_column,
        "churn_date",
        forward=True,
        same_day=False,
    )
    is_within_window = days_between(date_column, "churn_date") <= within_days
    return joined.withColumn(
        "churn_date", F.when(is_within_window, F.col("churn_date"))
    )
