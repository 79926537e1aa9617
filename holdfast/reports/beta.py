"""Reports on beta feature adoption and its relationship to account outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import (
    correlation,
    alias_columns,
    indicator,
    coalesce_zero,
)
from holdfast.models.staging import distinct_tickets
from holdfast.models.usage import (
    filter_valid_usage,
    aggregate_per_account,
    with_account,
)
from holdfast.operators.periods import cumulative_total
from holdfast.sources.raw import RawTables, Source

# Exclusive upper bounds on an account's beta usage share for the low and medium bands.
LOW_BETA_SHARE, MEDIUM_BETA_SHARE = 0.1, 0.25


def beta_use_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize account satisfaction and upgrades by beta usage band (none, low, medium, high)."""
    share = F.col("beta_share")
    band = (
        F.when(share == 0, "none")
        .when(share < LOW_BETA_SHARE, "low")
        .when(share < MEDIUM_BETA_SHARE, "medium")
        .otherwise("high")
    )
    accounts_by_band = _beta_use_by_account(RawTables(spark, source)).groupBy(
        band.alias("beta_band")
    )
    return accounts_by_band.agg(
        *alias_columns(
            account_count=F.count("*"),
            scored_accounts=F.count("csat"),
            avg_csat=F.avg("csat"),
            upgraded_accounts=F.sum("upgraded"),
            upgrade_rate=F.avg("upgraded"),
        )
    )


def beta_use_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation of beta usage share with satisfaction and with upgrades, across accounts."""
    outcomes = [
        F.struct(
            *alias_columns(
                outcome=F.lit(outcome),
                account_count=F.count(outcome),
                correlation=correlation("beta_share", outcome),
            )
        )
        for outcome in ("csat", "upgraded")
    ]
    accounts = _beta_use_by_account(RawTables(spark, source))
    return accounts.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def beta_adoption_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Count beta events and active, new and cumulative beta accounts per feature and month."""
    raw = RawTables(spark, source)
    beta_usage = filter_valid_usage(raw.feature_usage).filter("is_beta_feature")
    first_month = F.min("month").over(Window.partitionBy("feature_name", "account_id"))
    return (
        with_account(beta_usage, raw.subscriptions)
        .groupBy(
            "feature_name", "account_id", F.trunc("usage_date", "month").alias("month")
        )
        .count()
        .withColumn("is_new", F.col("month") == first_month)
        .groupBy("feature_name", "month")
        .agg(
            F.sum("count").alias("beta_events"),
            F.count("*").alias("beta_accounts"),
            F.count_if("is_new").alias("new_accounts"),
        )
        .withColumn(
            "cumulative_accounts",
            cumulative_total("new_accounts", ["feature_name"], "month"),
        )
    )


def beta_usage_spikes(
    spark: SparkSession,
    source: Source,
    lookback_days: int = 14,
    min_events: int = 3,
    min_ratio: float = 3.0,
) -> DataFrame:
    """Find days when a feature's beta events exceed ``min_ratio`` times its trailing daily average of all events."""
    usage = filter_valid_usage(RawTables(spark, source).feature_usage)
    feature_window = Window.partitionBy("feature_name").orderBy(
        F.unix_date("usage_date")
    )
    lookback_window = feature_window.rangeBetween(-lookback_days, -1)
    projected_events = F.col("beta_events") * lookback_days
    return (
        usage.groupBy("feature_name", "usage_date")
        .agg(
            *alias_columns(
                beta_events=F.count_if("is_beta_feature"), events=F.count("*")
            )
        )
        .withColumn(
            "prior_events", coalesce_zero(F.sum("events").over(lookback_window))
        )
        .filter(
            (F.col("beta_events") >= min_events)
            & (projected_events > F.col("prior_events") * min_ratio)
        )
        .withColumn("spike_ratio", F.try_divide(projected_events, "prior_events"))
        .drop("events")
    )


def _beta_use_by_account(raw: RawTables) -> DataFrame:
    """Return ``beta_share``, ``csat`` (mean score) and ``upgraded`` (1 or 0) for each known account with usage."""
    usage = raw.feature_usage.withColumns(
        {"events": F.lit(1), "beta_events": indicator("is_beta_feature")}
    )
    scored_tickets = raw.support_tickets.filter(F.col("satisfaction_score").isNotNull())
    scores = distinct_tickets(scored_tickets, "account_id", "satisfaction_score")
    satisfaction = scores.groupBy("account_id").agg(
        F.avg("satisfaction_score").alias("csat")
    )
    upgrades = raw.subscriptions.groupBy("account_id").agg(
        F.max(indicator("upgrade_flag")).alias("upgraded")
    )
    return (
        aggregate_per_account(usage, raw.subscriptions, events=F.sum, beta_events=F.sum)
        .withColumn("beta_share", F.col("beta_events") / F.col("events"))
        .join(raw.accounts.select("account_id"), "account_id")
        .join(upgrades, "account_id")
        .join(satisfaction, "account_id", "left")
    )
