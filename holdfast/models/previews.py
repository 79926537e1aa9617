"""Jobs for previewing the staging and intermediate models, which a build uses but never persists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.graph import ModelRegistry
from holdfast.sources.raw import Source


def stg_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts with warehouse column names."""
    return ModelRegistry(spark, source)["stg_accounts"]


def stg_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return all subscriptions with warehouse column names."""
    return ModelRegistry(spark, source)["stg_subscriptions"]


def stg_feature_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return all usage rows, including duplicates, with a surrogate key built from the usage and subscription ids."""
    return ModelRegistry(spark, source)["stg_feature_usage"]


def stg_support_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return all ticket rows, including duplicates, with their declared types."""
    return ModelRegistry(spark, source)["stg_support_tickets"]


def stg_churn_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cancellations and reactivations with their declared types."""
    return ModelRegistry(spark, source)["stg_churn_events"]


def int_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct features in the usage data, each with its surrogate key."""
    return ModelRegistry(spark, source)["int_features"]


def int_subscription_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts left-joined to their subscriptions."""
    return ModelRegistry(spark, source)["int_subscription_accounts"]


def int_subscription_feature_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage totals per subscription and feature, with the subscription's dates, seats and amounts."""
    return ModelRegistry(spark, source)["int_subscription_feature_usage"]


def int_account_support_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account with all its columns, plus its ticket totals and averages."""
    return ModelRegistry(spark, source)["int_account_support_tickets"]


def int_account_churn_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account with all its columns, plus its cancellation and reactivation totals."""
    return ModelRegistry(spark, source)["int_account_churn_events"]
