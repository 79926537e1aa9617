"""Merge-on-read streaming tables whose write cost scales with the changes rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_partition
from holdfast.operators.merges import repartition_for_write, merge_by_key
from holdfast.sources.warehouse import (
    MAX_APPENDS,
    DEFAULT_PARTITION,
    Partition,
    StoredTable,
)
from holdfast.streaming.runner import is_batch_committed

MIN_DELTAS = 8


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per key, stored as a base plus one delta per batch and merged on read by ``combine``.

    A partition is compacted only when it has at least ``MIN_DELTAS`` deltas whose total size exceeds the base,
    or when the delta count reaches ``MAX_APPENDS``, to bound file listing. ``combine`` must be associative.
    """

    stored: StoredTable
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition: Partition = DEFAULT_PARTITION

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df`` (one row per key), skipping batches that are already committed."""
        if is_batch_committed(self.stored, batch_id):
            return
        if to_compact := [
            name
            for name, folders in self.stored.partitions.items()
            if self._is_due(*folders)
        ]:
            self.stored.replace_partitions(
                self._gathered(self.read(to_compact)), self.partition, to_compact
            )
        self.stored.replace_partitions(
            self._gathered(changes_df), self.partition, (), batch_id
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the merged rows. While the deltas are small, only rows with changed keys are shuffled."""
        partition_dirs = [
            self.stored.partitions[name]
            for name in partitions or self.stored.partitions
        ]
        base_df = self.stored.read_folders([base for base, *_ in partition_dirs])
        if not (
            delta_dirs := [delta for _, *deltas in partition_dirs for delta in deltas]
        ):
            return base_df
        changes_df = self.stored.read_folders(delta_dirs)
        return merge_by_key(
            base_df,
            changes_df,
            self.keys,
            lambda old, new: self.combine(old.unionByName(new)),
        )

    def _is_due(self, base: str, *deltas: str) -> bool:
        if len(deltas) < MIN_DELTAS:
            return False
        return len(deltas) >= MAX_APPENDS or sum(
            map(self.stored.size_of, deltas)
        ) > self.stored.size_of(base)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return (
            df
            if isinstance(self.partition, str)
            else repartition_for_write(df, self.partition)
        )


def read_rows_for_batch_dates(
    table: StoredTable, batch_df: DataFrame, date_col: str
) -> DataFrame:
    """Read the rows of a month-partitioned table whose ``date_col`` value occurs in the batch (null-safe)."""
    batch_dates = (
        batch_df.select(month_partition(date_col), F.unix_date(date_col))
        .distinct()
        .collect()
    )
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})"
        for _, epoch_day in batch_dates
        if epoch_day is not None
    )
    pruned_df = table.read({str(month) for month, _ in batch_dates})
    return (
        pruned_df.filter(f"{date_col} IS NULL OR {date_col} IN ({dates_sql})")
        if dates_sql
        else pruned_df
    )
