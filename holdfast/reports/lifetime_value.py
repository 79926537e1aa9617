"""Customer lifetime value (LTV) reports. All values are revenue-based because the source has no cost data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, coalesce_zero, total
from holdfast.functions.business import (
    DEFAULT_AS_OF,
    is_active,
    is_cancellation,
    lifetime_value,
)
from holdfast.functions.dates import month_diff
from holdfast.models.churn import first_cancellations
from holdfast.operators.joins import lookup_join
from holdfast.sources.raw import RawTables, Source


def ltv_by_plan_tier(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate LTV per plan tier as mean MRR per active account times mean lifetime in months."""
    raw = RawTables(spark, source)
    effective_end_date = F.when(
        F.col("start_date").isNotNull(), F.coalesce("end_date", F.lit(as_of))
    )
    account_stats = raw.subscriptions.groupBy("account_id").agg(
        F.sum(F.when(is_active(), coalesce_zero("mrr_amount"))).alias("active_mrr"),
        month_diff(F.min("start_date"), F.max(effective_end_date)).alias("lifetime"),
    )
    return (
        raw.accounts.join(account_stats, "account_id", "left")
        .groupBy("plan_tier")
        .agg(
            *alias_columns(
                accounts_with_lifetime=F.count("lifetime"),
                arpu=F.avg("active_mrr"),
                avg_lifetime_months=F.avg("lifetime"),
                ltv=F.avg("active_mrr") * F.avg("lifetime"),
            )
        )
    )


def customer_ltv_before_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each churned account's revenue up to its first cancellation."""
    raw = RawTables(spark, source)
    churned = first_cancellations(raw.churn_events)
    months_before_churn = month_diff(
        "start_date", F.least("end_date", "first_churn_date")
    )
    revenue = (
        lookup_join(raw.subscriptions, churned, "account_id")
        .filter(F.col("start_date") <= F.col("first_churn_date"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("subscription_count"),
            F.sum(
                F.col("mrr_amount") * F.greatest(months_before_churn, F.lit(0))
            ).alias("revenue_before_churn"),
        )
    )
    return (
        churned.join(raw.accounts, "account_id", "left_semi")
        .join(revenue, "account_id", "left")
        .fillna(0)
    )


def reactivation_effectiveness(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare LTV across reactivated, churned and never-churned accounts, and count those that churned again."""
    raw = RawTables(spark, source)
    first_reactivation = F.min(F.when(F.col("is_reactivation"), F.col("churn_date")))
    last_cancellation = F.max(F.when(is_cancellation(), F.col("churn_date")))
    churn_history = raw.churn_events.groupBy("account_id").agg(
        *alias_columns(
            returned=F.bool_or("is_reactivation"),
            left_again=last_cancellation > first_reactivation,
        )
    )
    account_ltv = raw.subscriptions.groupBy("account_id").agg(
        F.sum(lifetime_value(as_of)).alias("value")
    )
    is_reactivated = F.col("returned")
    account_group = (
        F.when(is_reactivated, "reactivated")
        .when(~is_reactivated, "churned")
        .otherwise("never_churned")
    )
    return (
        raw.accounts.join(churn_history, "account_id", "left")
        .join(account_ltv, "account_id", "left")
        .groupBy(account_group.alias("account_group"))
        .agg(
            *alias_columns(
                account_count=F.count("*"),
                churned_again=F.count_if("left_again"),
                total_lifetime_value=total("value"),
                avg_lifetime_value=total("value") / F.count("*"),
            )
        )
    )
