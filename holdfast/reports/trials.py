"""Trial-to-paid conversion reports.

An account's trial starts with its first trial subscription. It converts with the first paid subscription
that starts on a later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, global_window
from holdfast.functions.dates import days_between
from holdfast.models.usage import filter_valid_usage, aggregate_per_account
from holdfast.sources.raw import RawTables, Source


def trial_conversion_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of trial accounts that later start a paid subscription, by referral source."""
    trials_by_referral = _get_trial_accounts(RawTables(spark, source)).groupBy(
        "referral_source"
    )
    return trials_by_referral.agg(
        *alias_columns(
            trial_accounts=F.count("*"),
            converted_accounts=F.count("converted_on"),
            conversion_rate=F.count("converted_on") / F.count("*"),
            avg_days_to_convert=F.avg(days_between("trial_start", "converted_on")),
        )
    )


def trial_conversion_by_feature(spark: SparkSession, source: Source) -> DataFrame:
    """Compare conversion rates of trial accounts that used each feature and those that used only others.

    Only usage under a trial subscription and before the conversion date counts. Accounts with no such usage
    are excluded from both groups, because they convert less often and would inflate every feature's lift.
    ``lift`` is the ratio of the two rates, where 1 means no difference.
    """
    raw = RawTables(spark, source)
    usage = filter_valid_usage(raw.feature_usage).withColumnRenamed(
        "usage_date", "first_used"
    )
    is_first_account_row = (
        F.row_number().over(Window.partitionBy("account_id").orderBy("feature_name"))
        == 1
    )
    is_converted = F.col("converted_on").isNotNull()
    feature_counts = (
        aggregate_per_account(
            usage,
            raw.subscriptions.filter("is_trial"),
            "feature_name",
            first_used=F.min,
        )
        .join(_get_trial_accounts(raw), "account_id")
        .filter("converted_on IS NULL OR first_used < converted_on")
        .withColumn("is_first", is_first_account_row)
        .groupBy("feature_name")
        .agg(
            *alias_columns(
                trial_accounts=F.count("*"), converted_accounts=F.count_if(is_converted)
            ),
            *alias_columns(
                firsts=F.count_if("is_first"),
                converted_firsts=F.count_if(F.col("is_first") & is_converted),
            ),
        )
    )
    # Each account with usage has exactly one is_first row, so summing "firsts" counts distinct accounts.
    other_accounts = F.sum("firsts").over(global_window()) - F.col("trial_accounts")
    other_conversions = F.sum("converted_firsts").over(global_window()) - F.col(
        "converted_accounts"
    )
    rate_columns = alias_columns(
        conversion_rate=F.col("converted_accounts") / F.col("trial_accounts"),
        other_accounts=other_accounts,
        other_conversion_rate=F.try_divide(other_conversions, other_accounts),
    )
    feature_rates = feature_counts.select(
        "feature_name", "trial_accounts", "converted_accounts", *rate_columns
    )
    return feature_rates.withColumn(
        "lift", F.try_divide("conversion_rate", "other_conversion_rate")
    )


def _get_trial_accounts(raw: RawTables) -> DataFrame:
    """Return each known account that had a trial, with its ``trial_start`` and ``converted_on`` dates."""
    start_date = F.col("start_date")
    is_trial = F.col("is_trial")
    return (
        raw.subscriptions.select("account_id", start_date, is_trial)
        .distinct()
        .withColumn(
            "trial_start",
            F.min(F.when(is_trial, start_date)).over(Window.partitionBy("account_id")),
        )
        .filter(F.col("trial_start").isNotNull())
        .groupBy("account_id", "trial_start")
        .agg(
            F.min(
                F.when(~is_trial & (start_date > F.col("trial_start")), start_date)
            ).alias("converted_on")
        )
        .join(raw.accounts.select("account_id", "referral_source"), "account_id")
    )
