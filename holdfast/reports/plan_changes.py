"""Reports on upgrades, downgrades and plan tier transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, share_of, total
from holdfast.functions.business import is_active
from holdfast.functions.dates import latest_on_or_before
from holdfast.operators.dedupe import deduplicate_by_day, deduplicate_hot_keys
from holdfast.operators.history import get_extract_dates
from holdfast.operators.joins import as_of_join
from holdfast.operators.reshape import stack
from holdfast.sources.literals import literal
from holdfast.sources.raw import RawTables, Source


def downgrade_share_by_billing_frequency(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Compute downgrade rates by billing frequency to compare annual and monthly subscriptions."""
    subscriptions = RawTables(spark, source).subscriptions
    account_stats = subscriptions.groupBy("billing_frequency", "account_id").agg(
        *alias_columns(held=F.count("*"), lowered=F.count_if("downgrade_flag"))
    )
    return account_stats.groupBy("billing_frequency").agg(
        *alias_columns(
            subscription_count=F.sum("held"),
            downgraded=F.sum("lowered"),
            downgrade_rate=F.sum("lowered") / F.sum("held"),
            account_count=F.count("account_id"),
            downgraded_accounts=F.count_if(
                F.col("account_id").isNotNull() & (F.col("lowered") > 0)
            ),
        )
    )


def upgrade_funnel_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts reaching each stage of the signup-to-upgrade funnel, by industry and plan tier."""
    raw = RawTables(spark, source)
    is_paid = ~F.col("is_trial")
    stages = {
        "subscribed": F.lit(True),
        "paying": is_paid,
        "upgraded": is_paid & F.col("upgrade_flag"),
        "upgraded_and_active": is_paid & F.col("upgrade_flag") & is_active(),
    }
    stage_flags = raw.subscriptions.groupBy("account_id").agg(
        *[F.bool_or(condition).alias(stage) for stage, condition in stages.items()]
    )
    return (
        raw.accounts.join(stage_flags, "account_id", "left")
        .groupBy("industry", "plan_tier")
        .agg(
            F.count("*").alias("signed_up"),
            *[F.count_if(stage).alias(stage) for stage in stages],
        )
        .withColumn("upgrade_rate", F.try_divide("upgraded", "paying"))
    )


def plan_tier_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count plan tier transitions between each account's successive extracts, including unchanged tiers."""
    raw = RawTables(spark, source)
    extracts = raw.account_extracts.select(
        "account_id", "extract_date", "plan_tier", "seats"
    )
    account_window = Window.partitionBy("account_id").orderBy("extract_date")
    transitions = deduplicate_by_day(
        extracts, "account_id", "extract_date"
    ).withColumns(
        {
            "seen_before": F.lag("extract_date").over(account_window).isNotNull(),
            "from_tier": F.lag("plan_tier").over(account_window),
            "to_tier": F.col("plan_tier"),
            "seat_change": F.col("seats") - F.lag("seats").over(account_window),
        }
    )
    origin_keys = ["extract_date", "from_tier"]
    return (
        transitions.filter("seen_before")
        .groupBy(*origin_keys, "to_tier")
        .agg(
            *alias_columns(account_count=F.count("*"), seat_change=total("seat_change"))
        )
        .withColumn("share", share_of("account_count", *origin_keys))
        .select(*origin_keys, "to_tier", "account_count", "share", "seat_change")
    )


def usage_by_plan_at_the_time(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly usage by each subscription's point-in-time plan tier from the extracts.

    Tiers can change only on extract dates, so usage is pre-aggregated per extract period before the as-of join.
    """
    raw = RawTables(spark, source)
    extracts = raw.subscription_extracts.select(
        "subscription_id", "extract_date", "plan_tier"
    )
    tier_history = deduplicate_hot_keys(extracts, "subscription_id")
    period_start = latest_on_or_before("usage_date", get_extract_dates(extracts))
    usage = (
        raw.feature_usage.filter(F.col("usage_date").isNotNull())
        .groupBy(
            "subscription_id",
            *alias_columns(month=F.trunc("usage_date", "month"), period=period_start),
        )
        .agg(*alias_columns(events=F.count("*"), usage_count=F.sum("usage_count")))
    )
    return (
        as_of_join(usage, tier_history, "subscription_id", "period", "extract_date")
        .groupBy(
            "month", F.col("extract_date").isNotNull().alias("has_history"), "plan_tier"
        )
        .agg(
            *alias_columns(
                events=F.sum("events"),
                subscription_count=F.count_distinct("subscription_id"),
                usage_count=total("usage_count"),
            )
        )
    )


def mrr_change_by_seats_and_tier(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each paying account's MRR change between extracts into seat, tier, price and subscription effects.

    A subscription's seat effect is its seat change times the previous price per seat, truncated toward zero.
    The residual is attributed to the tier if it changed, and otherwise to price (``other_mrr``). Added or
    removed subscriptions make up the rest of the account's change.
    """
    extracts = RawTables(spark, source).subscription_extracts
    dates = literal(
        [day.isoformat() for day in get_extract_dates(extracts)], "array<date>"
    )
    extract_index = F.array_position(dates, F.col("extract_date")).cast("int")
    terms = F.struct("seats", "plan_tier", "mrr_amount")
    # Each extract is both the start of one period and the end of the previous period.
    boundaries = stack(
        [
            {"period": extract_index, "is_start": True},
            {"period": extract_index - 1, "is_start": False},
        ]
    )
    is_start = F.col("is_start")
    old = F.col("old")
    new = F.col("new")
    raw_seat_effect = F.expr(
        "(CAST(new.seats AS DECIMAL(19)) - old.seats) * old.mrr_amount DIV old.seats"
    )
    seat_effect = F.when((old.seats > 0) & (new.seats > 0), raw_seat_effect).otherwise(
        0
    )
    residual = new.mrr_amount - old.mrr_amount - seat_effect
    has_new_tier = F.coalesce(old.plan_tier != new.plan_tier, F.lit(False))
    mrr_components = alias_columns(
        mrr_change=F.sum(new.mrr_amount) - F.sum(old.mrr_amount),
        seat_mrr=total(seat_effect),
        tier_mrr=total(F.when(has_new_tier, residual)),
        other_mrr=total(F.when(~has_new_tier, residual)),
    )
    return (
        extracts.filter(
            is_active() & (F.col("mrr_amount") > 0) & F.col("account_id").isNotNull()
        )
        .select("*", boundaries)
        .filter(F.col("period").between(1, F.size(dates) - 1))
        .groupBy("account_id", "subscription_id", "period")
        .agg(
            *alias_columns(
                old=F.max(F.when(is_start, terms)), new=F.max(F.when(~is_start, terms))
            )
        )
        .groupBy("account_id", "period")
        .agg(*mrr_components)
        .filter("mrr_change != 0")
        .select(
            "account_id",
            *alias_columns(
                period_start=F.element_at(dates, F.col("period")),
                period_end=F.get(dates, "period"),
            ),
            F.when(F.col("mrr_change") > 0, "expansion")
            .otherwise("contraction")
            .alias("movement"),
            *("mrr_change", "seat_mrr", "tier_mrr", "other_mrr"),
            F.expr("mrr_change - seat_mrr - tier_mrr - other_mrr AS subscription_mrr"),
        )
    )
