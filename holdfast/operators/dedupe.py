"""Deduplication by key and duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.skew import detect_hot_keys


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order, with all columns.

    Spark also applies the rank filter before the shuffle, so a hot key emits at most ``limit`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return keep_first(df, keys, [F.desc_nulls_last(name) for name in order_by])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count ``n``; nulls compare equal."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1")


def deduplicate_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates for hot keys before a window shuffles them into a single task.

    Other keys keep their few duplicates, so most rows avoid the shuffle that ``distinct`` requires.
    """
    is_hot = detect_hot_keys(df, [key])
    return (
        df
        if is_hot is None
        else df.filter(~is_hot).unionByName(df.filter(is_hot).distinct())
    )


def deduplicate_by_day(df: DataFrame, key: str, day_column: str) -> DataFrame:
    """Deduplicate ``df``, assuming rows with the same ``key`` and ``day_column`` are identical.

    Days must not be null. The result is partitioned by key and sorted by day, so a window over it needs no
    further shuffle.
    """
    is_duplicate = (
        F.lag(day_column)
        .over(Window.partitionBy(key).orderBy(day_column))
        .eqNullSafe(F.col(day_column))
    )
    flagged = deduplicate_hot_keys(df, key).withColumn("_is_copy", is_duplicate)
    return flagged.filter("NOT _is_copy").drop("_is_copy")
