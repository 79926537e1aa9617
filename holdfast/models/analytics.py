"""The dimensions and facts of the star schema. The daily activity fact is in ``holdfast.models.activity``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.business import months_subscribed
from holdfast.functions.dates import days_between

# Fact tables denormalize the attributes that dashboards filter by; these columns stay in the dimensions.
_ACCOUNT_DETAILS = ("account_name", "signup_date", "number_of_seats")
_SUBSCRIPTION_DETAILS = (
    "start_date",
    "end_date",
    "number_of_seats",
    "mrr_amount",
    "arr_amount",
)


def account_dim(accounts: DataFrame) -> DataFrame:
    """Return one row per account, unchanged from staging."""
    return accounts


def subscription_dim(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription, omitting ``account_id`` because the fact tables include it."""
    return subscriptions.drop("account_id")


def revenue_fct(subscription_accounts: DataFrame, as_of: date) -> DataFrame:
    """Return each subscription with its months subscribed, lifetime value and, if ended, days to churn."""
    start = "subscription_start_date"
    end = "subscription_end_date"
    months = months_subscribed(as_of, start, end)
    return subscription_accounts.select(
        "account_id",
        "subscription_id",
        "account_name",
        "industry",
        "country",
        "account_signup_date",
        "referral_source",
        "plan_tier",
        "number_of_seats",
        "is_trial",
        "churn_flag",
        start,
        end,
        months.alias("total_months_subscribed"),
        "mrr_amount",
        "arr_amount",
        "upgrade_flag",
        "downgrade_flag",
        "billing_frequency",
        "auto_renew_flag",
        (F.col("mrr_amount") * months).alias("lifetime_value"),
        days_between(start, end).cast("long").alias("time_to_churn_days"),
    )


def churn_events_fct(account_churn_events: DataFrame) -> DataFrame:
    """Return one row per account with its churn event, refund, reason and feedback metrics."""
    return account_churn_events.drop(*_ACCOUNT_DETAILS)


def support_tickets_fct(account_support_tickets: DataFrame) -> DataFrame:
    """Return one row per account with its ticket volume, timing, escalation and satisfaction metrics."""
    return account_support_tickets.drop(*_ACCOUNT_DETAILS)


def feature_usage_fct(subscription_feature_usage: DataFrame) -> DataFrame:
    """Return one row per subscription and feature used."""
    return subscription_feature_usage.drop(*_SUBSCRIPTION_DETAILS)
