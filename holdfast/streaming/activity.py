"""Core daily account activity metrics, updated incrementally from three event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.business import is_cancellation
from holdfast.functions.dates import month_partition
from holdfast.models.activity import ACCOUNT_DAY_KEYS
from holdfast.models.usage import get_subscription_accounts
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import union_all
from holdfast.sources.raw import RawTables
from holdfast.sources.warehouse import LIVE, Warehouse
from holdfast.streaming.live import LiveTable
from holdfast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume_stream,
    read_stream,
)

_MEASURE_COLUMNS = (
    "total_usage_count",
    "total_error_count",
    "total_tickets",
    "total_churn_events",
)


def stream_account_activity(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally aggregate usage, tickets and cancellations per account and day.

    The number of account-day keys is unbounded, so totals are kept in the table rather than in streaming state,
    and a batch writes only the keys it changes. Each row stores its feature names for an exact distinct count.
    """
    table = live_activity_table(Warehouse(spark, warehouse))

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        table.add(
            _aggregate_by_account_day(events, RawTables(spark, source).subscriptions),
            batch_id,
        )

    consume_stream(
        _read_event_streams(spark, source, pace), table.stored, upsert_batch, pace
    )
    return table.read().select(
        *ACCOUNT_DAY_KEYS,
        "total_usage_count",
        "total_error_count",
        F.size("features").cast("long").alias("total_features_used"),
        "total_tickets",
        "total_churn_events",
        (F.col("total_churn_events") > 0).alias("churned_today"),
    )


def live_activity_table(warehouse: Warehouse) -> LiveTable:
    by_month = month_partition("activity_date")
    return LiveTable(
        warehouse.table(LIVE, "account_activity"),
        ACCOUNT_DAY_KEYS,
        _merge_account_days,
        by_month,
    )


def _read_event_streams(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Union the three event streams. Usage has a ``subscription_id``; the others have an ``account_id``."""
    usage = read_stream(spark, source, "feature_usage", pace).select(
        "subscription_id",
        "feature_name",
        F.col("usage_date").alias("activity_date"),
        *alias_columns(
            total_usage_count=F.col("usage_count"),
            total_error_count=F.col("error_count"),
        ),
    )
    tickets = read_stream(spark, source, "support_tickets", pace).select(
        "account_id",
        *alias_columns(activity_date=F.col("submitted_at"), total_tickets=F.lit(1)),
    )
    cancellations = (
        read_stream(spark, source, "churn_events", pace)
        .filter(is_cancellation())
        .select(
            "account_id",
            *alias_columns(
                activity_date=F.col("churn_date"), total_churn_events=F.lit(1)
            ),
        )
    )
    return union_all([usage, tickets, cancellations])


def _aggregate_by_account_day(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    account_lookup = get_subscription_accounts(subscriptions).withColumnRenamed(
        "account_id", "owner"
    )
    return (
        lookup_join(events, account_lookup, "subscription_id", "left")
        .withColumn("account_id", F.coalesce("account_id", "owner"))
        .dropna(subset=ACCOUNT_DAY_KEYS)
        .groupBy(ACCOUNT_DAY_KEYS)
        .agg(
            F.collect_set("feature_name").alias("features"),
            *[total(name).alias(name) for name in _MEASURE_COLUMNS],
        )
    )


def _merge_account_days(days: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per account and day. Each delta has at most one row per key."""
    features = F.array_distinct(F.flatten(F.collect_list("features"))).alias("features")
    return days.groupBy(ACCOUNT_DAY_KEYS).agg(
        features, *[total(name).alias(name) for name in _MEASURE_COLUMNS]
    )
