"""Merge a batch of changes into a target table that may be much larger.

If the batch is small enough to broadcast, the target is filtered so that only affected rows are shuffled.
All key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import fits_in_memory
from holdfast.session import get_shuffle_partitions

# Maximum number of tasks allowed to each write a small file to every table partition.
MAX_SCATTERED_WRITERS = 256


def filter_new_rows(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``target``. Keys should be unique on both sides."""
    if fits_in_memory(incoming):
        target = _existence_join(
            target, F.broadcast(incoming.select(*keys)), keys, "left_semi"
        )
    return _existence_join(incoming, target, keys, "left_anti")


def merge_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    merge_func: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_func(target, changes)``, which must preserve rows whose key is not in ``changes``."""
    if not fits_in_memory(changes):
        return merge_func(target, changes)
    changed_keys = F.broadcast(changes.select(*keys))
    matched = _existence_join(target, changed_keys, keys, "left_semi")
    return _existence_join(target, changed_keys, keys, "left_anti").unionByName(
        merge_func(matched, changes)
    )


def repartition_for_write(
    df: DataFrame, partition_expr: Column, num_tasks: int | None = None
) -> DataFrame:
    """Rebalance key-partitioned rows by ``partition_expr`` when a write would create too many small files.

    Each of the ``num_tasks`` tasks (default: the session's shuffle partitions) writes to every table partition,
    which on a large cluster means millions of tiny files. The rebalance splits large partitions across tasks.
    """
    if (num_tasks or get_shuffle_partitions(df.sparkSession)) <= MAX_SCATTERED_WRITERS:
        return df
    return (
        df.withColumn("_partition", partition_expr)
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def _existence_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}")) for name in keys
    ]
    return left.alias("own").join(right.alias("other"), join_conditions, how)
