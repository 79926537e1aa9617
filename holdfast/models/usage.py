"""Usage by account and by day. Usage rows have no account id, so it is looked up through the subscription."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.bitsets import as_bitset
from holdfast.functions.dates import days_between
from holdfast.operators.joins import with_join_hint, join_and_aggregate, lookup_join
from holdfast.operators.skew import (
    aggregate_per_key,
    fits_in_memory,
    materialize_unless_small,
)
from holdfast.sources.schemas import USAGE_MEASURES


def filter_valid_usage(usage: DataFrame) -> DataFrame:
    """Return the usage rows with a non-null feature name and date."""
    return usage.filter("feature_name IS NOT NULL AND usage_date IS NOT NULL")


def get_subscription_accounts(subscriptions: DataFrame) -> DataFrame:
    """Return the subscription-to-account mapping, excluding null account ids."""
    return subscriptions.select("subscription_id", "account_id").filter(
        F.col("account_id").isNotNull()
    )


def with_account(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``account_id`` to usage rows, dropping those with no matching account."""
    return lookup_join(
        usage, get_subscription_accounts(subscriptions), "subscription_id"
    )


def aggregate_per_account(
    usage: DataFrame,
    subscriptions: DataFrame,
    *by: str,
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Group usage by account and ``by``, aggregating each column in ``measures`` with the given function."""
    return join_and_aggregate(
        usage,
        get_subscription_accounts(subscriptions),
        "subscription_id",
        ["account_id", *by],
        measures,
    )


def active_periods(
    usage: DataFrame, subscriptions: DataFrame, period: Column
) -> DataFrame:
    """Return the day or month indexes in which each account has usage, as a bitset of ``block`` and ``bits``."""
    bitsets = usage.filter(F.col("usage_date").isNotNull()).select(
        "subscription_id", *as_bitset(period)
    )
    return aggregate_per_account(bitsets, subscriptions, "block", bits=F.bit_or)


def early_usage(
    usage: DataFrame, subscriptions: DataFrame, accounts: DataFrame, num_days: int
) -> DataFrame:
    """Return usage rows, with ``account_id``, from each account's first ``num_days`` days, including signup day."""
    signups = lookup_join(
        get_subscription_accounts(subscriptions),
        accounts.select("account_id", "signup_date"),
        "account_id",
    )
    if not fits_in_memory(usage):
        signups = materialize_unless_small(signups, "signups")
    usage_with_signup = lookup_join(usage, signups, "subscription_id")
    return usage_with_signup.filter(
        days_between("signup_date", "usage_date").between(0, num_days - 1)
    )


def usage_daily_fct(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Aggregate usage per known subscription and day, after dropping exact duplicates."""
    account_lookup = with_join_hint(
        subscriptions.select("subscription_id", "account_id")
    )
    measures = {
        "events": F.count("*"),
        "beta_events": F.count_if("is_beta_feature"),
        "features_used": F.count_distinct("feature_name"),
        **{measure: total(measure) for measure in USAGE_MEASURES},
    }

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        daily = (
            df.distinct()
            .groupBy("subscription_id", "usage_date")
            .agg(*alias_columns(**measures))
        )
        return daily.join(account_lookup, "subscription_id")

    return (
        aggregate_per_key(
            usage.filter(F.col("usage_date").isNotNull()),
            "subscription_id",
            aggregate_by_day,
        )
        .select("subscription_id", "usage_date", "account_id", *measures)
        .withColumn("error_ratio", F.try_divide("error_count", "usage_count"))
    )
