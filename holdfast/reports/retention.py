"""Retention reports: logo churn, time to churn, survival curves and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.bitsets import explode_bitset
from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.functions.dates import days_between, month_number, month_start
from holdfast.models.churn import dated_cancellations, first_cancellations
from holdfast.models.mrr import mrr_changes, paying_accounts_change
from holdfast.models.usage import active_periods
from holdfast.operators.joins import as_of_join
from holdfast.operators.periods import fill_gaps, opening_total, cumulative_total
from holdfast.operators.reshape import union_all
from holdfast.sources.raw import RawTables, Source


def logo_churn_monthly(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of accounts paying at the start of each month that cancelled during that month."""
    raw = RawTables(spark, source)
    changes = mrr_changes(raw.subscriptions, as_of)
    cancellations = dated_cancellations(raw.churn_events)
    churn_months = cancellations.select(
        "account_id", month_number("churn_date").alias("month")
    ).distinct()
    mrr_history = changes.select("account_id", F.col("month").alias("since"), "mrr")
    churned = as_of_join(
        churn_months, mrr_history, "account_id", "month", "since", same_day=False
    ).filter("mrr > 0")
    monthly = (
        union_all(
            [
                changes.withColumn("paying", paying_accounts_change()),
                churned.withColumn("lost", F.lit(1)),
            ]
        )
        .groupBy("month")
        .agg(*alias_columns(paying=total("paying"), churned_accounts=total("lost")))
    )
    return (
        fill_gaps(monthly, [], "month", month_number(as_of))
        .withColumn("base_accounts", opening_total("paying", [], "month"))
        .filter("base_accounts > 0")
        .select(
            month_start("month").alias("month"),
            "base_accounts",
            "churned_accounts",
            F.try_divide("churned_accounts", "base_accounts").alias("logo_churn_rate"),
        )
    )


def time_to_churn_by_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and median days from signup to first cancellation for each monthly signup cohort.

    The exact median keeps one counter per distinct duration in days, so its state is bounded by the date range.
    """
    raw = RawTables(spark, source)
    days_to_churn = days_between("signup_date", "first_churn_date")
    return (
        raw.accounts.filter(F.col("signup_date").isNotNull())
        .join(first_cancellations(raw.churn_events), "account_id", "left")
        .groupBy(F.trunc("signup_date", "month").alias("cohort_month"))
        .agg(
            *alias_columns(
                cohort_accounts=F.count("*"),
                churned_accounts=F.count(days_to_churn),
                avg_days_to_churn=F.avg(days_to_churn),
                median_days_to_churn=F.median(days_to_churn),
            )
        )
    )


def account_survival_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each plan tier's accounts, by days since signup.

    Accounts that have not cancelled by ``as_of`` are right-censored and count as at risk through that date.
    """
    raw = RawTables(spark, source)
    accounts = raw.accounts.filter(F.col("signup_date") <= as_of)
    cancellations = (
        dated_cancellations(raw.churn_events)
        .filter(F.col("churn_date") <= as_of)
        .distinct()
    )
    tenure = days_between("signup_date", F.coalesce("churn_date", F.lit(as_of)))
    tenure_counts = (
        as_of_join(
            accounts,
            cancellations,
            "account_id",
            "signup_date",
            "churn_date",
            forward=True,
        )
        .groupBy("plan_tier", tenure.alias("tenure_days"))
        .agg(*alias_columns(accounts=F.count("*"), churned=F.count("churn_date")))
    )
    tier_window = Window.partitionBy("plan_tier")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        tier_window.orderBy("tenure_days")
    )
    return (
        tenure_counts.withColumn(
            "at_risk",
            F.sum("accounts").over(tier_window.orderBy(F.desc("tenure_days"))),
        )
        .filter("churned > 0")
        .select(
            "plan_tier", "tenure_days", "at_risk", "churned", survival.alias("survival")
        )
    )


def cohort_usage_retention(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the retention matrix: the share of each monthly signup cohort with usage in each month."""
    raw = RawTables(spark, source)
    account_cohorts = raw.accounts.select(
        "account_id", month_number("signup_date").alias("cohort")
    )
    signups = account_cohorts.select(
        "cohort", F.col("cohort").alias("month"), F.lit(1).alias("joined")
    )
    monthly_bitsets = active_periods(
        raw.feature_usage, raw.subscriptions, month_number("usage_date")
    )
    activity = explode_bitset(
        monthly_bitsets.join(account_cohorts, "account_id"), "month"
    ).filter("month >= cohort")
    monthly = (
        union_all([signups, activity.withColumn("active", F.lit(1))])
        .groupBy("cohort", "month")
        .agg(*alias_columns(joined=total("joined"), active_accounts=total("active")))
    )
    cohort_size = cumulative_total("joined", ["cohort"], "month")
    return fill_gaps(monthly, ["cohort"], "month", month_number(as_of)).select(
        month_start("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since_signup"),
        cohort_size.alias("cohort_accounts"),
        "active_accounts",
        (F.col("active_accounts") / cohort_size).alias("retention_rate"),
    )
