"""Monthly recurring revenue (MRR) and MRR movements per account.

A subscription contributes its positive ``mrr_amount`` to every month in which it is active at month end.
Instead of being exploded into one row per month, each subscription emits two deltas, at its start and its end,
and an account's MRR is the running total of those deltas.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import indicator
from holdfast.functions.dates import month_number, month_start
from holdfast.operators.periods import level_changes, forward_fill, cumulative_total


def mrr_changes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per account and ``month`` index in which its MRR changes, through the month of ``as_of``.

    ``movement`` is new, reactivation, expansion, contraction or churn.
    """
    paid = subscriptions.filter(
        F.col("account_id").isNotNull() & (F.col("mrr_amount") > 0)
    )
    changes = level_changes(
        paid,
        ["account_id"],
        month_number("start_date"),
        month_number("end_date"),
        F.col("mrr_amount"),
    ).toDF("account_id", "month", "mrr_change")
    mrr = cumulative_total("mrr_change", ["account_id"], "month")
    movement = (
        F.when(
            F.row_number().over(Window.partitionBy("account_id").orderBy("month")) == 1,
            "new",
        )
        .when(mrr == F.col("mrr_change"), "reactivation")
        .when(mrr == 0, "churn")
        .when(F.col("mrr_change") > 0, "expansion")
        .otherwise("contraction")
    )
    return changes.filter(F.col("month") <= month_number(as_of)).withColumns(
        {"starting_mrr": mrr - F.col("mrr_change"), "mrr": mrr, "movement": movement}
    )


def paying_accounts_change() -> Column:
    """Return 1 for an ``mrr_changes`` row where the account starts paying, -1 where it stops, otherwise 0."""
    return indicator(F.col("mrr") > 0) - indicator(F.col("starting_mrr") > 0)


def mrr_movements_fct(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return ``mrr_changes`` plus a ``flat`` row for each month in which a paying account's MRR is unchanged."""
    changes = mrr_changes(subscriptions, as_of)
    monthly_mrr = forward_fill(changes, ["account_id"], "month", month_number(as_of))
    is_flat = F.col("is_repeat")
    return monthly_mrr.filter(~is_flat | (F.col("mrr") > 0)).select(
        "account_id",
        month_start("month").alias("month"),
        F.when(is_flat, F.col("mrr"))
        .otherwise(F.col("starting_mrr"))
        .alias("starting_mrr"),
        "mrr",
        F.when(is_flat, 0).otherwise(F.col("mrr_change")).alias("mrr_change"),
        F.when(is_flat, "flat").otherwise(F.col("movement")).alias("movement"),
    )
