"""Jobs that rebuild a single analytics table. The previous version stays readable until the new one is complete."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.functions.dates import month_partition
from holdfast.models import health, mrr, usage
from holdfast.models.graph import ModelRegistry
from holdfast.operators.merges import repartition_for_write
from holdfast.operators.skew import estimate_shuffle_partitions
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.warehouse import Warehouse


def account_dim(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the account dimension."""
    return _rebuild_table(spark, source, warehouse, "account_dim")


def subscription_dim(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the subscription dimension."""
    return _rebuild_table(spark, source, warehouse, "subscription_dim")


def revenue_fct(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the revenue fact table: each subscription with its account, lifetime value and time to churn."""
    return _rebuild_table(spark, source, warehouse, "revenue_fct", as_of)


def churn_events_fct(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the churn fact table: cancellations, reactivations, refunds, reasons and feedback per account."""
    return _rebuild_table(spark, source, warehouse, "churn_events_fct")


def support_tickets_fct(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the support fact table: ticket volume, timing, escalations and satisfaction per account."""
    return _rebuild_table(spark, source, warehouse, "support_tickets_fct")


def feature_usage_fct(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the usage fact table: totals per subscription and feature."""
    return _rebuild_table(spark, source, warehouse, "feature_usage_fct")


def account_activity_fct(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the daily activity fact table: usage, support and churn per account and active day."""
    return _rebuild_table(spark, source, warehouse, "account_activity_fct")


def usage_daily_fct(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the daily usage fact table: cleaned, deduplicated usage per subscription and day."""
    raw = RawTables(spark, source)
    df = usage.usage_daily_fct(raw.subscriptions, raw.feature_usage)
    partitioned_df = repartition_for_write(
        df,
        month_partition("usage_date"),
        estimate_shuffle_partitions(raw.feature_usage),
    )
    return Warehouse(spark, warehouse).rebuild("usage_daily_fct", partitioned_df)


def mrr_movements_fct(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the MRR movements fact table: recurring revenue and its changes per account and month."""
    df = mrr.mrr_movements_fct(RawTables(spark, source).subscriptions, as_of)
    return Warehouse(spark, warehouse).rebuild("mrr_movements_fct", df)


def account_health(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the health table: support load, usage, spend and status in one row per account."""
    raw = RawTables(spark, source)
    df = health.account_health(
        raw.accounts, raw.subscriptions, raw.feature_usage, raw.support_tickets, as_of
    )
    return Warehouse(spark, warehouse).rebuild("account_health", df)


def _rebuild_table(
    spark: SparkSession,
    source: Source,
    warehouse: str | None,
    name: str,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    return Warehouse(spark, warehouse).rebuild(
        name, ModelRegistry(spark, source, as_of)[name]
    )
