"""Aggregate functions with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def coalesce_zero(value: str | Column) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: str | Column) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value: str | Column) -> Column:
    """Sum the non-null values where ``condition`` is true, returning 0 if there are none."""
    return total(F.when(condition, F.col(value) if isinstance(value, str) else value))


def indicator(condition: str | Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(
        F.col(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def concat_distinct(column: str | Column) -> Column:
    """Return the distinct non-null values, comma-separated in code point order, or null if there are none."""
    values = F.collect_set(column)
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ", "))


def correlation(x_column: str, y_column: str) -> Column:
    """Compute the Pearson correlation over rows where both columns are non-null.

    Returns null instead of raising an error if either column is constant.
    """
    x, y = (
        F.when(F.isnotnull(x_column) & F.isnotnull(y_column), F.col(name))
        for name in (x_column, y_column)
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window over all rows of an aggregated report.

    It runs in a single task, so use it only when the row count is bounded by the calendar or a list of
    categories and does not grow with data volume.
    """
    return Window.partitionBy()


def share_of(column: str, *partition_by: str) -> Column:
    """Return each report row's share of the column total in its ``partition_by`` group, or null if the total is 0."""
    window = Window.partitionBy(*partition_by) if partition_by else global_window()
    return F.try_divide(column, F.sum(column).over(window))
