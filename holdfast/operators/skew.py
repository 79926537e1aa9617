"""Size estimation and hot key detection. These affect only the execution strategy, never the results."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

# Approximate row count at which a key is considered hot. Can be overridden in the session config.
HOT_KEY_ROWS_SETTING = "spark.holdfast.hotKeyRows"
HOT_KEY_ROWS = 200_000

# Treat only the most frequent keys as hot, to limit how much data is collected and replicated. Any other
# key then holds less than 1 / MAX_HOT_KEYS of the rows and is processed normally.
MAX_HOT_KEYS = 2_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

SALT_COLUMN = "_lane"

# In a chain of hash aggregations, rows take about 100x their Parquet size in memory.
INPUT_BYTES_PER_TASK = 4 << 20

# Spark's default size estimate for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_in_memory(rows: DataFrame, num_partitions: int = 1) -> bool:
    """Return whether each of ``num_partitions`` equal partitions would fit within the broadcast threshold.

    Uses the optimizer's size estimate, which is based on file sizes and ignores filter selectivity.
    """
    limit = broadcast_limit(rows.sparkSession)
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= limit * num_partitions
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if source data would exceed ``INPUT_BYTES_PER_TASK``."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    ]
    known_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(known_bytes / INPUT_BYTES_PER_TASK),
    )


def materialize_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` unless the size estimate is within the broadcast threshold.

    Spark can greatly overestimate the size of a join or aggregate, forcing a shuffle of the large
    table it is later joined to. Materializing gives the optimizer an accurate size.
    """
    return rows if fits_in_memory(rows) else materialize(rows, label)


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys (null can be one), or None if no key is hot.

    Unless the input is small, this eagerly runs a job to count a sample of the key columns.
    """
    return (
        None
        if fits_in_memory(rows)
        else detect_hot_keys_in_sample(sampled_counts(rows, keys), keys)
    )


def sampled_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` per key in a sample just large enough to detect hot keys."""
    return (
        rows.select(*keys)
        .sample(_get_sampling_params(rows.sparkSession)[0], seed=0)
        .groupBy(*keys)
        .count()
    )


def detect_hot_keys_in_sample(counts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Like ``detect_hot_keys``, but from ``sampled_counts`` output, using its original or joined key columns."""
    key_hash = F.xxhash64(*keys)
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    hot_keys = totals.filter(
        F.col("count") >= _get_sampling_params(counts.sparkSession)[1]
    ).orderBy(F.desc("count"))
    hot_hashes = [
        value
        for value, _ in hot_keys.select(key_hash, "count").limit(MAX_HOT_KEYS).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _get_sampling_params(spark: SparkSession) -> tuple[float, float]:
    """Return the sampling fraction and the minimum sampled count for a hot key."""
    hot_key_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    return fraction, hot_key_rows * fraction


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], is_hot: Column, salt: Column
) -> DataFrame:
    """Repartition by key, distributing hot keys by ``salt``. Adds the partition ID as ``SALT_COLUMN``."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partition_id = F.pmod(
        F.hash(*keys).cast("long") + F.coalesce(F.when(is_hot, salt), F.lit(0)),
        num_partitions,
    )
    return rows.withColumn(SALT_COLUMN, partition_id.cast("int")).repartitionById(
        num_partitions, SALT_COLUMN
    )


def replicate_hot_keys(
    lookup: DataFrame, keys: Sequence[str], is_hot: Column
) -> DataFrame:
    """Partition a lookup to match ``repartition_with_salt``, replicating hot key rows to every partition."""
    num_partitions = get_shuffle_partitions(lookup.sparkSession)
    hash_partition = F.array(F.pmod(F.hash(*keys), num_partitions))
    partition_ids = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
    ).otherwise(hash_partition)
    return lookup.withColumn(SALT_COLUMN, F.explode(partition_ids)).repartitionById(
        num_partitions, SALT_COLUMN
    )


def aggregate_per_key(
    rows: DataFrame, key: str, agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``key``, shuffling most rows only once.

    Non-hot keys are partitioned by ``key`` once for all steps. Hot keys would overload a single task, so
    their rows are partially aggregated and reshuffled by each step's finer grouping. A task holds the
    aggregation state of all steps at once, so the partition count scales with the input size.
    """
    is_hot = detect_hot_keys(rows, [key])
    num_partitions = estimate_shuffle_partitions(rows)
    partition_args = [key] if fits_in_memory(rows) else [num_partitions, key]
    if is_hot is None:
        return agg_func(rows.repartition(*partition_args))
    return agg_func(rows.filter(~is_hot).repartition(*partition_args)).unionByName(
        agg_func(rows.filter(is_hot))
    )
