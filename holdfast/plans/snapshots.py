"""SCD Type 2 history for accounts and subscriptions, whose source rows are overwritten in place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.dedupe import deduplicate_by_day
from holdfast.operators.history import get_extract_dates, build_scd2_versions
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.warehouse import SNAPSHOTS, StoredTable, Warehouse

# History table partitions. Closed versions are immutable, so a merge neither reads nor rewrites them.
_CURRENT, _CLOSED = "current", "closed"


def account_snapshot_history(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Merge new account extracts into the SCD2 history, leaving accounts missing from an extract unchanged."""
    history = Warehouse(spark, warehouse).table(SNAPSHOTS, "accounts")
    merge_extracts(
        history,
        RawTables(spark, source).account_extracts,
        "account_id",
        absence_closes=False,
    )
    return history.read()


def subscription_snapshot_history(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Merge new subscription extracts into the SCD2 history, closing the versions of hard-deleted rows."""
    history = Warehouse(spark, warehouse).table(SNAPSHOTS, "subscriptions")
    extracts = RawTables(spark, source).subscription_extracts
    merge_extracts(history, extracts, "subscription_id", absence_closes=True)
    return history.read()


def merge_extracts(
    history: StoredTable, extracts: DataFrame, key: str, *, absence_closes: bool
) -> None:
    """Apply all pending extracts to ``history`` in date order, in a single pass.

    The applied extract dates are committed together with the history. An out-of-order extract changes past
    versions, so it triggers a full rebuild, which requires all extracts.
    """
    available_dates = get_extract_dates(extracts)
    applied_dates = [date.fromisoformat(day) for day in history.progress or []]
    pending_dates = [day for day in available_dates if day not in applied_dates]
    if history.exists and not pending_dates:
        return
    if applied_dates and pending_dates[0] < applied_dates[-1]:
        if not set(applied_dates) <= set(available_dates):
            raise ValueError(
                f"The extract of {pending_dates[0]} is late. Supply all extracts to rebuild the history."
            )
        applied_dates = []
        pending_dates = available_dates

    attributes = extracts.drop(key, "extract_date").columns
    extract_date = F.col("extract_date")
    snapshots = extracts.filter(extract_date.isin(pending_dates)).withColumn(
        "valid_from", extract_date
    )
    if applied_dates:
        current = history.read([_CURRENT]).withColumn(
            "extract_date", F.lit(applied_dates[-1])
        )
        snapshots = snapshots.unionByName(current.select(snapshots.columns))
    history.replace_partitions(
        build_scd2_versions(
            snapshots,
            key,
            attributes,
            applied_dates + pending_dates if absence_closes else None,
        ),
        partition=F.when(F.col("is_current"), _CURRENT).otherwise(_CLOSED),
        replaced=[_CURRENT] if applied_dates else history.partitions,
        progress=[day.isoformat() for day in applied_dates + pending_dates],
    )


def subscription_change_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next snapshot's changes: subscriptions inserted, updated or deleted since the latest extract."""
    raw = RawTables(spark, source)
    key, *attributes = raw.subscriptions.columns
    # Filter on a literal date so the scan can prune the files of all other extracts.
    (latest_date,) = raw.subscription_extracts.agg(F.max("extract_date")).first()
    latest_extract = raw.subscription_extracts.filter(
        F.col("extract_date") == F.lit(latest_date)
    )
    old = deduplicate_by_day(latest_extract, key, "extract_date").select(
        key, F.struct(*attributes).alias("old")
    )
    new = raw.subscriptions.select(key, F.struct(*attributes).alias("new"))

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name) for name in attributes
    ]
    return (
        old.join(new, key, "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            key,
            change_type.alias("change"),
            F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.col("old.mrr_amount").alias("old_mrr_amount"),
            F.col("new.mrr_amount").alias("new_mrr_amount"),
        )
    )
