"""Reports on churn reasons and leading indicators of churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, share_of, sum_if, global_window
from holdfast.functions.business import DEFAULT_AS_OF, is_cancellation
from holdfast.models.churn import with_next_cancellation
from holdfast.operators.dedupe import keep_latest
from holdfast.operators.joins import as_of_join, join_and_aggregate
from holdfast.sources.raw import RawTables, Source


def churn_reason_by_plan_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancellations by plan tier and reason. Lift above 1 means the reason is overrepresented in the tier."""
    raw = RawTables(spark, source)
    events = raw.churn_events.filter(is_cancellation()).withColumn(
        "cancellations", F.lit(1)
    )
    tiers = raw.accounts.select("account_id", "plan_tier")
    counts = join_and_aggregate(
        events,
        tiers,
        "account_id",
        by=["plan_tier", "reason_code"],
        measures={"cancellations": F.sum},
    )
    cancellations = F.sum("cancellations")
    overall_share = cancellations.over(
        Window.partitionBy("reason_code")
    ) / cancellations.over(global_window())
    return counts.withColumns(
        {
            "share_in_tier": share_of("cancellations", "plan_tier"),
            "lift": share_of("cancellations", "plan_tier") / overall_share,
            "reason_rank": F.rank().over(
                Window.partitionBy("plan_tier").orderBy(F.desc("cancellations"))
            ),
        }
    )


def churn_by_preceding_plan_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cancellation counts and mean refunds, grouped by the preceding upgrade and downgrade flags."""
    flags = ["preceding_upgrade_flag", "preceding_downgrade_flag"]
    cancellations = RawTables(spark, source).churn_events.filter(is_cancellation())
    return (
        cancellations.groupBy(flags)
        .agg(
            *alias_columns(
                cancellations=F.count("*"), avg_refund_usd=F.avg("refund_amount_usd")
            )
        )
        .select(
            *flags,
            "cancellations",
            share_of("cancellations").alias("share"),
            "avg_refund_usd",
        )
    )


def plan_change_churn_lead(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    within_days: int = 90,
) -> DataFrame:
    """Compute the churn rate in the first ``within_days`` days of upgraded, downgraded and unchanged subscriptions.

    Subscriptions whose observation period is incomplete at ``as_of`` are excluded.
    """
    raw = RawTables(spark, source)
    flags = ["upgrade_flag", "downgrade_flag"]
    is_eligible = F.col("account_id").isNotNull() & (
        F.col("start_date") <= as_of - timedelta(within_days)
    )
    start_counts = (
        raw.subscriptions.filter(is_eligible)
        .groupBy("account_id", "start_date", *flags)
        .count()
    )
    outcomes = (
        with_next_cancellation(
            start_counts, "start_date", raw.churn_events, within_days
        )
        .groupBy(flags)
        .agg(
            F.sum("count").alias("subscription_count"),
            sum_if(F.col("churn_date").isNotNull(), "count").alias("followed_by_churn"),
        )
    )
    churn_count = F.col("followed_by_churn")
    subscription_count = F.col("subscription_count")
    churn_rate = churn_count / subscription_count
    overall_rate = F.sum(churn_count).over(global_window()) / F.sum(
        subscription_count
    ).over(global_window())
    return outcomes.withColumns(
        {"churn_rate": churn_rate, "lift": F.try_divide(churn_rate, overall_rate)}
    )


def churn_reason_by_auto_renew(spark: SparkSession, source: Source) -> DataFrame:
    """Count cancellations by reason and the auto-renew setting of the account's latest subscription at churn.

    The source has no failed payment log, so this is the closest available proxy for involuntary churn.
    """
    raw = RawTables(spark, source)
    cancellations = raw.churn_events.filter(is_cancellation())
    cancellation_counts = cancellations.groupBy(
        "account_id", "churn_date", "reason_code"
    ).count()
    deduped_subscriptions = keep_latest(
        raw.subscriptions, ["account_id", "start_date"], ["subscription_id"]
    )
    renewal_settings = deduped_subscriptions.select(
        "account_id", "start_date", "auto_renew_flag"
    )
    renewal_status = (
        F.when(F.isnull("start_date"), "no_subscription")
        .when(F.isnull("auto_renew_flag"), "unknown")
        .when(F.col("auto_renew_flag"), "on")
        .otherwise("off")
    )
    return (
        as_of_join(
            cancellation_counts,
            renewal_settings,
            "account_id",
            "churn_date",
            "start_date",
        )
        .groupBy("reason_code", renewal_status.alias("renewal"))
        .agg(F.sum("count").alias("cancellations"))
        .withColumn("share", share_of("cancellations"))
    )
