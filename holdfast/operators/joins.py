"""Many-to-one joins for heavily skewed join keys.

One subscription can produce a third of all usage, and one account can own a third of all subscriptions.
A plain shuffle join would send all those rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.skew import (
    SALT_COLUMN,
    fits_in_memory,
    detect_hot_keys,
    replicate_hot_keys,
    repartition_with_salt,
)
from holdfast.session import get_shuffle_partitions


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Hint the smaller side of a join with the cheapest strategy its size allows.

    Uses a broadcast join if the table fits in memory, or a shuffle hash join, which avoids sorting the other
    side, if each shuffle partition does. Anything larger falls back to a sort-merge join.
    """
    if fits_in_memory(lookup):
        return F.broadcast(lookup)
    if fits_in_memory(lookup, get_shuffle_partitions(lookup.sparkSession)):
        return lookup.hint("shuffle_hash")
    return lookup


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has at most a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. A small lookup is broadcast. Otherwise the facts are
    read and shuffled once, with hot keys (including null) salted across all partitions. Hot keys are
    detected in ``facts``; if that is expensive to compute, pass a table with similar skew as ``skewed_like``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(facts.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"Hot keys are recognized by their hash, so {keys} need one type on both sides."
        )
    is_hot = (
        None if fits_in_memory(lookup) else detect_hot_keys(skewed_like or facts, keys)
    )
    return salted_join(facts, lookup, keys, how, is_hot).drop(SALT_COLUMN)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join like ``lookup_join`` with known hot keys. The result includes ``SALT_COLUMN`` if salting is applied."""
    if is_hot is None or fits_in_memory(lookup):
        return facts.join(with_join_hint(lookup), list(keys), how)
    # Salt by partition ID: unlike a random salt it is stable on task retry; unlike a hash it spreads duplicates.
    return join_presalted(
        repartition_with_salt(facts, keys, is_hot, F.spark_partition_id()),
        lookup,
        keys,
        how,
        is_hot,
    )


def join_presalted(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Join facts already partitioned by ``repartition_with_salt`` without shuffling them again."""
    if fits_in_memory(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    replicated = replicate_hot_keys(lookup, keys, is_hot)
    if fits_in_memory(lookup, get_shuffle_partitions(lookup.sparkSession)):
        replicated = replicated.hint("shuffle_hash")
    return facts.join(replicated, [*keys, SALT_COLUMN], how)


def join_and_aggregate(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    by: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Inner join ``facts`` to a ``lookup`` with one row per key, and aggregate by columns from either side.

    ``measures`` maps columns of ``facts`` to aggregate functions that can be reapplied to partial results,
    such as sum, max or bit_or. Unless the lookup can be broadcast, the facts are pre-aggregated before the
    join, reducing a hot key to one row per combination of the fact-side grouping columns.
    """

    def aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not measures:
            return df.select(*keys).distinct()
        return df.groupBy(*keys).agg(
            *[agg_func(name).alias(name) for name, agg_func in measures.items()]
        )

    if not fits_in_memory(lookup):
        facts = aggregate(facts, [on, *[name for name in by if name in facts.columns]])
    return aggregate(facts.join(with_join_hint(lookup), on), by)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date_col: str,
    right_date_col: str,
    *,
    forward: bool = False,
    same_day: bool = True,
) -> DataFrame:
    """Left join each row to the latest right row with the same key on or before its date.

    ``forward=True`` matches the earliest right row on or after that date; ``same_day=False`` excludes exact
    date matches. Null keys and dates never match. Both sides are unioned and scanned in one window per key,
    avoiding a range join. Rows of ``right`` with the same key and date must be identical. Both sides should
    have only a few rows per key and date, so that the date range bounds each window partition's size.
    """
    right_columns = [name for name in right.columns if name != key]
    tagged_left = left.withColumns(
        {"_day": F.col(left_date_col), "_is_left": F.lit(True)}
    )
    tagged_right = right.dropna(subset=[key, right_date_col]).select(
        key,
        F.col(right_date_col).alias("_day"),
        F.lit(False).alias("_is_left"),
        F.struct(*right_columns).alias("_match"),
    )
    date_order = F.desc_nulls_first("_day") if forward else F.asc_nulls_first("_day")
    side_order = F.asc("_is_left") if same_day else F.desc("_is_left")
    window = (
        Window.partitionBy(key)
        .orderBy(date_order, side_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        tagged_left.unionByName(tagged_right, allowMissingColumns=True)
        .withColumn("_match", F.last("_match", ignorenulls=True).over(window))
        .filter("_is_left")
        .select(*left.columns, "_match.*")
    )
