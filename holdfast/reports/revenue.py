"""Reports on current recurring revenue: summary metrics and breakdowns by segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total, sum_if
from holdfast.functions.business import DEFAULT_AS_OF, is_active, lifetime_value
from holdfast.sources.raw import RawTables, Source


def mrr_arr_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize MRR and ARR for active subscriptions, and reconcile ARR against 12 times MRR."""
    active_subscriptions = RawTables(spark, source).subscriptions.filter(is_active())
    return active_subscriptions.agg(
        *alias_columns(
            active_subscriptions=F.count("*"),
            active_accounts=F.count_distinct("account_id"),
            mrr=total("mrr_amount"),
            arr=total("arr_amount"),
            arr_from_mrr=total("mrr_amount") * 12,
            arr_mismatches=F.count_if(F.col("arr_amount") != F.col("mrr_amount") * 12),
        )
    )


def arpu_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average MRR per active account, by the account's plan tier and industry."""
    raw = RawTables(spark, source)
    account_mrr = (
        raw.subscriptions.filter(is_active())
        .groupBy("account_id")
        .agg(total("mrr_amount").alias("mrr"))
    )
    return (
        raw.accounts.join(account_mrr, "account_id")
        .groupBy("plan_tier", "industry")
        .agg(
            *alias_columns(
                active_accounts=F.count("*"),
                mrr=F.sum("mrr"),
                arpu=F.sum("mrr") / F.count("*"),
            )
        )
    )


def revenue_dashboard_rollup(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute revenue totals for every combination of industry, country and subscription plan tier.

    Subscriptions are pre-aggregated to the finest grain before the cube. Account counts are additive across
    industries and countries because each account has one of each. An account can span several tiers, so
    totals across tiers count it only under its first tier.
    """
    raw = RawTables(spark, source)
    dimensions = {
        "all_industries": "industry",
        "all_countries": "country",
        "all_tiers": "plan_tier",
    }
    measures = {
        "subscription_count": F.count("*"),
        "active_mrr": sum_if(is_active(), "mrr_amount"),
        "lifetime_value": total(lifetime_value(as_of)),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    account_window = Window.partitionBy("account_id").orderBy("plan_tier")
    base_aggregates = (
        raw.subscriptions.groupBy("account_id", "plan_tier")
        .agg(*alias_columns(**measures))
        .withColumn("is_first", F.row_number().over(account_window) == 1)
        .join(raw.accounts.select("account_id", "industry", "country"), "account_id")
        .groupBy(*dimensions.values())
        .agg(
            *sums,
            *alias_columns(in_tier=F.count("*"), first_in_tier=F.count_if("is_first")),
        )
    )
    grouping_flags = {
        flag: F.grouping(dimension) == 1 for flag, dimension in dimensions.items()
    }
    account_count = F.when(
        grouping_flags["all_tiers"], F.sum("first_in_tier")
    ).otherwise(F.sum("in_tier"))
    return (
        base_aggregates.cube(*dimensions.values())
        .agg(*sums, *alias_columns(**grouping_flags, account_count=account_count))
        .select(
            *dimensions,
            *dimensions.values(),
            "subscription_count",
            "account_count",
            "active_mrr",
            "lifetime_value",
        )
    )
