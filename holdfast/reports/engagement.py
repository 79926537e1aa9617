"""Engagement reports on usage volume, frequency and error rates. Usage is a leading indicator of revenue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions import bitsets
from holdfast.functions.aggregates import alias_columns, total, global_window
from holdfast.functions.business import DEFAULT_AS_OF, is_active
from holdfast.functions.dates import day_number, date_from_day_number
from holdfast.models.usage import (
    active_periods,
    early_usage,
    get_subscription_accounts,
    aggregate_per_account,
)
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import stack
from holdfast.sources.raw import RawTables, Source


def active_usage_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct active days and weeks per subscription, along with its account's active days.

    Active days are stored as bitsets, so an account's bitset is the bitwise OR of its subscriptions' bitsets.
    """
    raw = RawTables(spark, source)
    subscriptions = raw.subscriptions.select("subscription_id", "account_id")
    usage_bitsets = (
        raw.feature_usage.filter(F.col("usage_date").isNotNull())
        .select("subscription_id", *bitsets.as_bitset(day_number("usage_date")))
        .groupBy("subscription_id", "block")
        .agg(F.bit_or("bits").alias("bits"))
    )
    activity = subscriptions.join(usage_bitsets, "subscription_id", "left")
    subscription_stats = activity.groupBy("subscription_id", "account_id").agg(
        *alias_columns(
            active_days=total(F.bit_count("bits")),
            active_weeks=total(bitsets.count_active_weeks("bits")),
            last_usage_date=date_from_day_number(F.max(bitsets.last_period())),
        )
    )
    account_stats = (
        activity.groupBy("account_id", "block")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("account_id")
        .agg(total(F.bit_count("bits")).alias("account_active_days"))
    )
    return lookup_join(
        subscription_stats,
        account_stats,
        "account_id",
        "left",
        skewed_like=subscriptions,
    ).select(*subscription_stats.columns, "account_active_days")


def daily_weekly_active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily (DAU) and trailing seven-day (WAU) active account counts.

    Each account's active days are stored as bitsets. Propagating each set bit six days forward gives the days
    on which the account is weekly active, which avoids replicating usage rows seven times before a shuffle.
    """
    raw = RawTables(spark, source)
    daily_bitsets = active_periods(
        raw.feature_usage, raw.subscriptions, day_number("usage_date")
    )
    block = F.col("block")
    bits = F.col("bits")
    empty_bitset = F.lit(0).cast("long")
    current_and_next_block = stack(
        [
            {"block": block, "own": bits, "before": empty_bitset},
            {"block": block + 1, "own": empty_bitset, "before": bits},
        ]
    )
    weekly_bitsets = (
        daily_bitsets.select("account_id", current_and_next_block)
        .groupBy("account_id", "block")
        .agg(
            *alias_columns(
                own=F.bit_or("own"),
                bits=bitsets.rolling_week_bitset(F.bit_or("own"), F.bit_or("before")),
            )
        )
    )
    return (
        bitsets.explode_bitset(weekly_bitsets, "day")
        .groupBy(date_from_day_number("day").alias("activity_date"))
        .agg(
            *alias_columns(
                dau=F.count_if(bitsets.contains("own", "day")), wau=F.count("*")
            )
        )
        .filter("dau > 0")
        .withColumn("stickiness", F.col("dau") / F.col("wau"))
    )


def feature_adoption_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of all accounts that have used each feature, and rank features by adoption."""
    raw = RawTables(spark, source)
    accounts = raw.accounts.select("account_id")
    account_lookup = lookup_join(
        get_subscription_accounts(raw.subscriptions),
        accounts,
        "account_id",
        "left_semi",
    )
    usage = raw.feature_usage.filter("feature_name IS NOT NULL").select(
        "subscription_id", "feature_name"
    )
    return (
        lookup_join(usage, account_lookup, "subscription_id", "left")
        .groupBy("feature_name")
        .agg(F.count_distinct("account_id").alias("adopting_accounts"))
        .withColumn(
            "adoption_rate",
            F.try_divide("adopting_accounts", accounts.agg(F.count("*")).scalar()),
        )
        .withColumn(
            "adoption_rank",
            F.rank().over(global_window().orderBy(F.desc("adopting_accounts"))),
        )
    )


def feature_error_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute errors per use by feature and beta status."""
    usage = RawTables(spark, source).feature_usage
    return (
        usage.groupBy("feature_name", "is_beta_feature")
        .agg(
            *alias_columns(
                events=F.count("*"),
                usage_count=total("usage_count"),
                error_count=total("error_count"),
            )
        )
        .withColumn("error_ratio", F.try_divide("error_count", "usage_count"))
    )


def early_usage_threshold(
    spark: SparkSession, source: Source, first_days: int = 30
) -> DataFrame:
    """Compute churn rates by early usage level to find the threshold above which accounts are retained.

    Accounts are grouped into power-of-two usage buckets. Each bucket also reports the churn rate below
    its lower bound and the rate at or above it.
    """
    raw = RawTables(spark, source)
    measures = ["usage_count", "usage_duration_secs"]
    early_events = early_usage(
        raw.feature_usage, raw.subscriptions, raw.accounts, first_days
    )
    totals = early_events.groupBy("account_id").agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
    power_of_two = bitsets.bit_mask(bitsets.highest_set_bit("total"))
    buckets = (
        raw.accounts.filter(F.col("signup_date").isNotNull())
        .join(totals, "account_id", "left")
        .unpivot("churn_flag", measures, "measure", "total")
        .groupBy(
            "measure",
            F.when(F.col("total") >= 1, power_of_two)
            .otherwise(0)
            .alias("bucket_floor"),
        )
        .agg(
            *alias_columns(
                account_count=F.count("*"), churned_accounts=F.count_if("churn_flag")
            )
        )
    )
    bucket_window = Window.partitionBy("measure").orderBy("bucket_floor")
    rate_windows = {
        "churn_rate": bucket_window.rowsBetween(0, 0),
        "churn_rate_at_or_above": bucket_window.rowsBetween(
            0, Window.unboundedFollowing
        ),
        "churn_rate_below": bucket_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    churn_count = F.sum("churned_accounts")
    account_count = F.sum("account_count")
    rates = {
        name: churn_count.over(window) / account_count.over(window)
        for name, window in rate_windows.items()
    }
    return buckets.withColumns(rates)


def usage_decline_watchlist(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    period_days: int = 30,
) -> DataFrame:
    """Find paying accounts whose usage fell by at least 50% from the prior period, an early sign of churn."""
    raw = RawTables(spark, source)
    period = timedelta(period_days)
    usage_date = F.col("usage_date")
    usage = raw.feature_usage.filter(
        (usage_date > as_of - 2 * period) & (usage_date <= as_of)
    ).withColumns(
        {
            "prior_usage": F.when(usage_date <= as_of - period, F.col("usage_count")),
            "recent_usage": F.when(usage_date > as_of - period, F.col("usage_count")),
        }
    )
    account_usage = aggregate_per_account(
        usage, raw.subscriptions, prior_usage=total, recent_usage=total
    )
    active_subscriptions = raw.subscriptions.filter(is_active())
    return (
        active_subscriptions.groupBy("account_id")
        .agg(F.sum("mrr_amount").alias("current_mrr"))
        .join(account_usage, "account_id")
        .filter(
            "current_mrr > 0 AND prior_usage > 0 AND 2 * recent_usage <= prior_usage"
        )
        .join(raw.accounts.select("account_id"), "account_id")
        .withColumn("usage_ratio", F.try_divide("recent_usage", "prior_usage"))
    )
