"""Upsert deliveries into stored tables: insert rows with new keys and replace rows with matching keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns
from holdfast.functions.dates import month_partition
from holdfast.operators.dedupe import keep_latest
from holdfast.operators.joins import lookup_join
from holdfast.operators.merges import repartition_for_write
from holdfast.operators.reshape import union_all
from holdfast.operators.sieves import (
    fingerprint,
    build_bitmap_filter,
    split_by_bitmap_filter,
)
from holdfast.operators.skew import fits_in_memory
from holdfast.plans.csv_load import load_lines
from holdfast.session import run_concurrently
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import BUSINESS_TABLES
from holdfast.sources.scratch import materialized
from holdfast.sources.warehouse import (
    CURRENT,
    QUARANTINE,
    RAW,
    StoredTable,
    Warehouse,
    partition_names,
)

# Key columns used to match an incoming row to the stored rows it replaces.
MERGE_KEYS = {
    "accounts": ["account_id"],
    "subscriptions": ["subscription_id"],
    "feature_usage": ["usage_id", "subscription_id"],
    "support_tickets": ["ticket_id"],
    "churn_events": ["churn_event_id"],
}

# Each table is partitioned by the month of this column.
PARTITION_DATE_COLUMNS = {
    "accounts": "signup_date",
    "subscriptions": "start_date",
    "feature_usage": "usage_date",
    "support_tickets": "submitted_at",
    "churn_events": "churn_date",
}


def delivery_merge(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the delivery and upsert it into all five tables of the current layer.

    Any other job can use that layer as a source. Rows with a null merge key are quarantined in
    ``keyless_<table>``. Returns the total, delivered and keyless row counts for each table.
    """
    store = Warehouse(spark, warehouse)
    merge_delivery(store, RawTables(spark, source))

    def count_rows(name: str) -> DataFrame:
        keyless_count = F.lit(
            store.table(QUARANTINE, f"keyless_{name}").read().count()
        ).cast("long")
        metrics = alias_columns(
            row_count=F.count("*"),
            delivered_rows=F.count("line_id"),
            keyless_rows=keyless_count,
        )
        return (
            store.table(CURRENT, name)
            .read()
            .agg(F.lit(name).alias("table_name"), *metrics)
        )

    return union_all(run_concurrently(spark, count_rows, BUSINESS_TABLES))


def merge_delivery(store: Warehouse, raw: RawTables) -> None:
    """Load the source's CSV lines and merge all pending loads into the current layer."""
    load_lines(store, raw.csv_lines, BUSINESS_TABLES)

    def merge_table(name: str) -> None:
        raw_table = store.table(RAW, name)
        load_ids = list(raw_table.partitions)
        current = store.table(CURRENT, name)
        if pending := set(load_ids) - set(current.progress or []):
            upsert(
                current,
                name,
                raw_table.read(pending).dropna(subset=MERGE_KEYS[name]),
                raw,
                progress=load_ids,
            )
        quarantine = store.table(QUARANTINE, f"keyless_{name}")
        if pending := set(load_ids) - set(quarantine.progress or []):
            reason = F.coalesce(
                *[
                    F.when(F.isnull(column), f"missing {column}")
                    for column in MERGE_KEYS[name]
                ]
            )
            keyless = (
                raw_table.read(pending)
                .withColumn("reason", reason)
                .dropna(subset="reason")
            )
            quarantine.append(keyless, progress=load_ids)

    run_concurrently(store.spark, merge_table, BUSINESS_TABLES)


def upsert(
    table: StoredTable,
    name: str,
    incoming: DataFrame,
    raw: RawTables,
    progress: list[str] | None = None,
) -> None:
    """Upsert ``incoming`` rows of business table ``name`` into ``table``, rewriting only affected month partitions.

    For each key, the row with the highest ``line_id`` replaces all others, regardless of the order in which
    deliveries are merged. A new table is seeded from the table of the same name in ``raw``, if present.
    """
    key = MERGE_KEYS[name]
    partition_expr = month_partition(PARTITION_DATE_COLUMNS[name])
    latest = keep_latest(
        incoming.select(*BUSINESS_TABLES[name].names, "line_id"), key, ["line_id"]
    )
    with materialized(latest, "delivered") as updates:
        if not table.exists:
            merged = (
                _apply_upserts(raw.table(name), updates, key, partition_expr)
                if raw.has(name)
                else updates
            )
            table.replace(merged, partition_expr, progress)
            return
        # An update may change the partition date, so the rows it replaces can be in any partition.
        matches = (
            lookup_join(table.read(), updates.select(key), key, "left_semi")
            .select(
                *key,
                PARTITION_DATE_COLUMNS[name],
                F.col("line_id").alias("stored_line_id"),
            )
            .distinct()
        )
        with materialized(matches, "matched") as stored:
            changes = _filter_newer_than_stored(updates, stored, key)
            affected_months = partition_names(
                union_all([changes, stored.join(changes, key, "left_semi")]),
                partition_expr,
            )
            merged = _apply_upserts(
                table.read(affected_months), changes, key, partition_expr
            )
            table.replace_partitions(merged, partition_expr, affected_months, progress)


def _filter_newer_than_stored(
    updates: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop updates that an earlier merge has already applied or superseded."""
    is_same_key = [
        F.col(f"winner.{column}") == F.col(f"stored.{column}") for column in key
    ]
    is_stale = F.col("line_id") <= F.col("stored_line_id")
    return updates.alias("winner").join(
        stored.alias("stored"), [*is_same_key, is_stale], "left_anti"
    )


def _apply_upserts(
    rows: DataFrame, updates: DataFrame, key: Sequence[str], partition_expr: Column
) -> DataFrame:
    update_keys = updates.select(*key)
    key_hash = fingerprint(*key)
    # Broadcasting a small batch of updates avoids shuffling the stored rows.
    if fits_in_memory(updates):
        return union_all([lookup_join(rows, update_keys, key, "left_anti"), updates])
    candidates, unmatched = split_by_bitmap_filter(
        rows, key_hash, build_bitmap_filter(update_keys, key_hash)
    )
    false_positives = lookup_join(
        candidates, update_keys, key, "left_anti", skewed_like=rows
    )
    return repartition_for_write(
        union_all([false_positives, unmatched, updates]), partition_expr
    )
