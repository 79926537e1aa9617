"""DataFrame helpers shared by several operators: lookup joins, sampling and row-level join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.arrays import CHUNK_BYTES
from holdfast.operators.joins import lookup_join
from holdfast.operators.skew import broadcast_limit, fits_in_memory
from holdfast.sources.scratch import materialize

# Row limit for broadcasting a lookup table. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 300_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_texts(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to text rows, setting a small Arrow batch size if the session has none configured.

    At Spark's default size, the copies made when sending a batch to Python use hundreds of megabytes per core.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))
    return rows.mapInArrow(func, schema)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` table with one narrow row per key.

    The lookup is broadcast if it fits in memory, or if it has at most ``BROADCAST_ROWS`` rows and the session
    allows broadcasts. Otherwise both sides are shuffled and hot keys are split. If given, ``like`` is used to
    detect hot keys; it should have the same keys as ``rows`` and be cheaper to scan.
    """
    broadcast_enabled = broadcast_limit(rows.sparkSession) >= 0
    if fits_in_memory(lookup) or (
        broadcast_enabled and lookup.count() <= BROADCAST_ROWS
    ):
        return rows.join(F.broadcast(lookup), on, how)
    return lookup_join(rows, lookup, on, how, skewed_like=like)


def row_locator(id_column: str, *content_columns: str) -> Column:
    """Build a compact, null-safe join key whose content hash distinguishes rows that share an id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("digest")
    )


def resample_rows(
    docs: DataFrame, row_key: Column, plan: DataFrame, copies: Column
) -> DataFrame:
    """Replicate or drop rows of ``docs`` according to ``plan``, regardless of their column names.

    ``plan`` has one row per input row, with its ``row_key`` in ``locator``. The aggregate expression ``copies``
    gives the target row count for each locator. Only locators whose count changes are joined.
    """
    target_counts = plan.groupBy("locator").agg(
        copies.alias("copies"), F.count("*").alias("rows")
    )
    changed_counts = materialize(
        target_counts.filter(F.col("copies") != F.col("rows")), "wanted-copies"
    )
    keyed_docs = docs.select(row_key.alias("locator"), F.struct("*").alias("row"))
    joined = attach(keyed_docs, changed_counts, "locator", "left", like=plan)
    is_duplicate = F.coalesce("rows", F.lit(1)) > 1
    if not changed_counts.filter(is_duplicate).isEmpty():
        joined = joined.filter(~is_duplicate).unionByName(
            joined.filter(is_duplicate).dropDuplicates(["locator"])
        )
    repeats = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    return joined.select("row", F.explode(repeats)).select("row.*")


def bounded_sample(
    rows: DataFrame, key: Column, limit: int, total_rows: int
) -> DataFrame:
    """Return a deterministic training sample of up to ``limit`` rows with the lowest key hashes.

    ``total_rows`` is an upper bound on the input row count.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 48))
    # Pre-filter so that each partition does not send ``limit`` rows to the global limit.
    return (
        rows.filter(key_hash / (1 << 48) < 2 * limit / max(total_rows, 1))
        .orderBy(key_hash)
        .limit(limit)
    )
