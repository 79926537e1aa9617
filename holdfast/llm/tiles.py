"""Tiling for pairwise comparison of two arbitrarily large row sets in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import attach
from holdfast.sources.scratch import Store

TILE_CHUNK_COLUMNS = ("left_piece", "right_piece")


def tiled(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    load: Column,
    capacity: int,
    store: Store,
) -> DataFrame:
    """Assign rows to tiles so that each left/right pair with the same key appears in exactly one tile.

    The ``is_left`` column gives a row's side. Each side is hash-partitioned by ``member`` into chunks with a total
    ``load`` of about ``capacity``, and each row is replicated once per chunk of the other side. A tile is
    identified by ``keys`` and ``TILE_CHUNK_COLUMNS``. Keys present on only one side are dropped.
    """
    is_left = F.col("is_left")

    def count_chunks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, F.least(load, F.lit(capacity)))) / capacity)

    chunk_counts = rows.groupBy(*keys).agg(
        count_chunks(is_left).alias("lefts"), count_chunks(~is_left).alias("rights")
    )
    chunk_id = F.pmod(
        F.xxhash64(member), F.when(is_left, F.col("lefts")).otherwise(F.col("rights"))
    )
    opposite_chunk_ids = F.sequence(
        F.lit(0), F.when(is_left, F.col("rights")).otherwise(F.col("lefts")) - 1
    )
    return (
        attach(
            rows,
            store(chunk_counts.dropna(subset=["lefts", "rights"]), "grids"),
            list(keys),
        )
        .withColumn("facing", F.explode(opposite_chunk_ids))
        .select(
            *rows.columns,
            F.when(is_left, chunk_id).otherwise(F.col("facing")).alias("left_piece"),
            F.when(is_left, F.col("facing")).otherwise(chunk_id).alias("right_piece"),
        )
    )
