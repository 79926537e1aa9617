"""Build gap-free monthly or daily time series from sparse changes.

Periods are consecutive integers, and inputs have one row per group and period. Window partition size is
therefore bounded by the number of periods, regardless of how many raw rows a group had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _ordered_window(by: Sequence[str], period: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(period)


def level_changes(
    intervals: DataFrame, by: Sequence[str], start: Column, end: Column, amount: Column
) -> DataFrame:
    """Return the non-zero net ``change`` in the total amount of active intervals per group and ``period``.

    Intervals run from ``start`` (inclusive) to ``end`` (exclusive); a null ``end`` means open-ended.
    """
    deltas = F.array(
        F.struct(start.alias("period"), amount.alias("change")),
        F.struct(end.alias("period"), (-amount).alias("change")),
    )
    return (
        intervals.filter(end.isNull() | (start < end))
        .select(*by, F.inline(deltas))
        .filter(F.col("period").isNotNull())
        .groupBy(*by, "period")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def forward_fill(
    changes: DataFrame, by: Sequence[str], period: str, last_period: Column
) -> DataFrame:
    """Forward-fill each row until the group's next row, and the final row through ``last_period``.

    Input periods must not exceed ``last_period``. The added ``is_repeat`` column is false for original rows.
    """
    fill_end = F.coalesce(
        F.lead(period).over(_ordered_window(by, period)) - 1, last_period
    )
    return (
        changes.withColumn("_last", fill_end)
        .withColumn("_period", F.explode(F.sequence(period, "_last")))
        .withColumns(
            {"is_repeat": F.col("_period") > F.col(period), period: F.col("_period")}
        )
        .drop("_last", "_period")
    )


def fill_gaps(
    amounts: DataFrame, by: Sequence[str], period: str, last_period: Column
) -> DataFrame:
    """Return one row per period from each group's first through ``last_period``, filling gaps with 0."""
    filled = forward_fill(
        amounts.filter(F.col(period) <= last_period), by, period, last_period
    )
    measures = [name for name in amounts.columns if name not in (*by, period)]
    return filled.select(
        *by,
        period,
        *[
            F.when(F.col("is_repeat"), 0).otherwise(F.col(name)).alias(name)
            for name in measures
        ],
    )


def cumulative_total(amount: str | Column, by: Sequence[str], period: str) -> Column:
    """Return the running total of ``amount`` per group, including the current period."""
    return F.sum(amount).over(
        _ordered_window(by, period).rowsBetween(Window.unboundedPreceding, 0)
    )


def opening_total(amount: str, by: Sequence[str], period: str) -> Column:
    """Return the running total of ``amount`` per group, excluding the current period."""
    return cumulative_total(amount, by, period) - F.col(amount)
