"""Feature engineering for churn models, with safeguards against target leakage."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, indicator, total
from holdfast.functions.business import DEFAULT_AS_OF, is_cancellation
from holdfast.functions.dates import days_between
from holdfast.models.churn import dated_cancellations
from holdfast.models.usage import with_account
from holdfast.operators.joins import as_of_join, lookup_join
from holdfast.operators.periods import opening_total
from holdfast.operators.reshape import union_all
from holdfast.operators.skew import materialize_unless_small
from holdfast.prediction.examples import HORIZON_DAYS
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import PLAN_TIERS, USAGE_MEASURES

# Lookback window in which the source flags a plan change as preceding a cancellation.
PRECEDING_DAYS = 90


def churn_training_table(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build rolling features per account and active day, labelled by cancellation within the next 30 days.

    Churn events are used only for the label, which is null if its horizon extends past ``as_of``. The
    windows run over one row per account and day, so even the largest account fits in a single task.
    """
    raw = RawTables(spark, source)
    account_window = Window.partitionBy("account_id").orderBy("day")

    def rolling_sum(days: int, column: str) -> Column:
        return F.sum(column).over(account_window.rangeBetween(1 - days, 0))

    will_cancel = (
        F.sum("cancellations").over(account_window.rangeBetween(1, HORIZON_DAYS)) > 0
    )
    training_columns = {
        "avg_usage_14d": rolling_sum(14, "usage_count") / 14,
        **{
            f"{name}_30d": rolling_sum(30, name)
            for name in (*USAGE_MEASURES, "tickets", "escalations")
        },
        "csat_30d": F.try_divide(rolling_sum(30, "points"), rolling_sum(30, "scores")),
        "ticket_trend_30d": rolling_sum(15, "tickets") * 2 - rolling_sum(30, "tickets"),
        "label": F.when(
            F.col("activity_date") <= as_of - timedelta(HORIZON_DAYS),
            indicator(will_cancel),
        ),
    }
    return (
        _daily_totals(raw)
        .withColumn("day", F.unix_date("activity_date"))
        .withColumns(training_columns)
        .filter("events + tickets > 0")
        .join(raw.accounts, "account_id")
        .select(
            "account_id",
            "activity_date",
            "industry",
            "country",
            "plan_tier",
            "seats",
            *training_columns,
        )
    )


def churn_category_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Target-encode each account's industry and country, and one-hot encode its plan tier.

    The target encoding is the smoothed churn rate of accounts in the same category with an earlier signup
    date, so an account's own label never leaks into its encoding.
    """
    accounts = encoded = RawTables(spark, source).accounts
    categories = ("industry", "country")
    for category in categories:
        # Use a struct join key so that null categories match.
        join_key = F.struct(category, "signup_date").alias("peers_of")
        encodings = _target_encode(accounts, category).select(
            join_key, f"{category}_code"
        )
        encoded = lookup_join(
            encoded.withColumn("peers_of", join_key),
            materialize_unless_small(encodings, "target-codes"),
            "peers_of",
            "left",
            skewed_like=accounts.select(join_key),
        )
    prior_rate = _smoothed_rate(F.lit(0), F.lit(0))
    return encoded.select(
        "account_id",
        *[
            F.coalesce(f"{name}_code", prior_rate).alias(f"{name}_code")
            for name in categories
        ],
        *[
            indicator(F.col("plan_tier") == tier).alias(f"tier_{tier.lower()}")
            for tier in PLAN_TIERS
        ],
    )


def downgrade_flag_leak_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each cancellation with ``preceding_downgrade_flag`` set was actually preceded by a downgrade.

    A same-day downgrade is part of closing the account, so using it as a feature would leak the label.
    """
    raw = RawTables(spark, source)
    join_keys = ["account_id", "churn_date"]
    flagged = raw.churn_events.filter(
        is_cancellation() & F.col("preceding_downgrade_flag")
    )
    downgrades = (
        raw.subscriptions.filter("downgrade_flag")
        .select("account_id", F.col("start_date").alias("latest"))
        .distinct()
        .withColumn(
            "previous",
            F.lag("latest").over(Window.partitionBy("account_id").orderBy("latest")),
        )
    )
    flagged_days = flagged.select(join_keys).distinct()
    latest_downgrades = as_of_join(
        flagged_days, downgrades, "account_id", "churn_date", "latest"
    )
    is_same_day = F.col("latest") == F.col("churn_date")
    days_before = days_between(
        F.when(is_same_day, F.col("previous")).otherwise(F.col("latest")), "churn_date"
    )
    is_historical = days_before <= PRECEDING_DAYS
    verdict = (
        F.when(is_historical, "historical")
        .when(is_same_day, "simultaneous")
        .otherwise("unsupported")
    )
    return lookup_join(flagged, latest_downgrades, join_keys, "left").select(
        "churn_event_id",
        "account_id",
        verdict.alias("verdict"),
        F.when(is_historical, days_before).alias("days_before"),
    )


def _daily_totals(raw: RawTables) -> DataFrame:
    """Sum usage, tickets and cancellations per account and day. Missing measures default to 0."""
    one = F.lit(1)
    usage = with_account(raw.feature_usage, raw.subscriptions).select(
        "account_id",
        *USAGE_MEASURES,
        *alias_columns(activity_date=F.col("usage_date"), events=one),
    )
    tickets = raw.support_tickets.select(
        "account_id",
        *alias_columns(
            activity_date=F.col("submitted_at"),
            tickets=one,
            escalations=indicator("escalation_flag"),
            points=F.col("satisfaction_score"),
            scores=indicator(F.isnotnull("satisfaction_score")),
        ),
    )
    cancellations = dated_cancellations(raw.churn_events).select(
        "account_id",
        *alias_columns(activity_date=F.col("churn_date"), cancellations=one),
    )
    events = union_all([usage, tickets, cancellations]).filter(
        F.col("activity_date").isNotNull()
    )
    sums = [
        total(name).alias(name)
        for name in events.drop("account_id", "activity_date").columns
    ]
    return events.groupBy("account_id", "activity_date").agg(*sums)


def _target_encode(accounts: DataFrame, category: str) -> DataFrame:
    """Compute the target encoding for each category value and signup date."""
    daily_counts = (
        accounts.filter(F.col("signup_date").isNotNull())
        .groupBy(category, "signup_date")
        .agg(
            *alias_columns(
                churned=F.count_if("churn_flag"), known=F.count("churn_flag")
            )
        )
    )
    churned_count, labelled_count = (
        opening_total(name, [category], "signup_date") for name in ("churned", "known")
    )
    return daily_counts.withColumn(
        f"{category}_code", _smoothed_rate(churned_count, labelled_count)
    )


def _smoothed_rate(positive_count: Column, total_count: Column) -> Column:
    return (positive_count + 1) / (total_count + 2)
