"""Running totals and exact quantiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.aggregates import coalesce_zero
from holdfast.operators.joins import lookup_join
from holdfast.operators.skew import detect_hot_keys
from holdfast.sources.scratch import materialize

Ordering = Sequence[str | Column]


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    totals: Mapping[str, Column],
    is_hot: Column | None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in ``totals``.

    Nulls count as 0, and ``order_by`` must not have ties within a group. ``is_hot``, from ``detect_hot_keys``,
    identifies groups that are too large for a window function to sort in a single task.
    """
    sums = {
        name: F.sum(coalesce_zero(amount)).over(_cumulative_window(by, order_by))
        for name, amount in totals.items()
    }
    if is_hot is None:
        return rows.withColumns(sums)
    hot_key_totals = distributed_running_totals(
        rows.filter(is_hot), by, order_by, totals
    )
    return rows.filter(~is_hot).withColumns(sums).unionByName(hot_key_totals)


def distributed_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Ordering, totals: Mapping[str, Column]
) -> DataFrame:
    """Compute ``running_totals`` for very large groups, or for the whole table if ``by`` is empty.

    Rows are evenly range-partitioned, so a large group spans many partitions. Running totals are computed
    within each partition, then offset by the group's total from the preceding partitions.
    """
    amounts = {name: coalesce_zero(amount) for name, amount in totals.items()}
    # Range boundaries are sampled, so materialize to ensure both downstream reads see the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumns(
            {"_range": F.spark_partition_id(), **amounts}
        ),
        "ranges",
    ).withColumn("_piece", F.struct(*by, "_range"))

    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in totals])
        .select(
            F.struct(*by, "_range").alias("_piece"),
            *[
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in totals
            ],
        )
        .dropna()
    )
    # Only a partition's first group can start in an earlier one, so ``offsets`` has at most one row per partition.
    local_window = _cumulative_window([*by, "_range"], order_by)
    return partitioned.join(F.broadcast(offsets), "_piece", "left").select(
        *rows.columns,
        *[
            (F.sum(name).over(local_window) + coalesce_zero(f"_carried_{name}")).alias(
                name
            )
            for name in totals
        ],
    )


def exact_percentiles(
    counts: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles (0-100) for each non-null group.

    ``counts`` has one row per group and value, with its frequency in ``count_col``, and should be
    cheap to recompute. Null values are ignored, and groups with only null values are omitted.
    """
    non_null = counts.select(group_col, value_col, count_col).filter(
        F.col(value_col).isNotNull()
    )
    with_size = lookup_join(
        non_null,
        non_null.groupBy(group_col).agg(F.sum(count_col).alias("_size")),
        group_col,
    )
    is_hot = detect_hot_keys(non_null, [group_col])
    cumulative = running_totals(
        with_size, [group_col], [value_col], {"_reached": F.col(count_col)}, is_hot
    )
    return cumulative.groupBy(group_col).agg(
        *[
            F.min(
                F.when(
                    F.col("_reached") * 100 >= F.col("_size") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )


def _cumulative_window(by: Sequence[str], order_by: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
