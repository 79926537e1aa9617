"""Approximate dashboard metrics from fixed-size sketches that are built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, global_window
from holdfast.functions.bitsets import explode_bitset
from holdfast.functions.dates import day_number, date_from_day_number
from holdfast.models.usage import active_periods, filter_valid_usage, with_account
from holdfast.sources.raw import RawTables, Source

# HyperLogLog sketches have 2 ** 12 registers, for a standard error of 1.6%.
SKETCH_PRECISION = 12

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

DURATION_QUANTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}
ROLLING_DAYS = {"approx_wau": 7, "approx_mau": 30}


def approx_feature_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct accounts per feature and month."""
    raw = RawTables(spark, source)
    approx_accounts = F.hll_sketch_estimate(
        F.hll_sketch_agg("account_id", SKETCH_PRECISION)
    )
    return (
        with_account(filter_valid_usage(raw.feature_usage), raw.subscriptions)
        .groupBy("feature_name", F.trunc("usage_date", "month").alias("month"))
        .agg(*alias_columns(events=F.count("*"), approx_accounts=approx_accounts))
    )


def approx_rolling_active_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active account counts over trailing 7-day and 30-day windows.

    One HyperLogLog sketch is built per day, and the daily sketches are merged over each window.
    """
    raw = RawTables(spark, source)
    daily_bitsets = active_periods(
        raw.feature_usage, raw.subscriptions, day_number("usage_date")
    )
    sketch = F.hll_sketch_agg("account_id", SKETCH_PRECISION)
    daily_sketches = (
        explode_bitset(daily_bitsets, "day")
        .groupBy("day")
        .agg(sketch.alias("accounts"))
    )

    def estimate_active_accounts(days: int) -> Column:
        rolling_window = global_window().orderBy("day").rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("accounts").over(rolling_window))

    estimates = [
        estimate_active_accounts(days).alias(name)
        for name, days in ROLLING_DAYS.items()
    ]
    return daily_sketches.select(
        date_from_day_number("day").alias("activity_date"), *estimates
    )


def approx_usage_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 usage event durations for each feature."""
    usage = RawTables(spark, source).feature_usage
    probabilities = list(DURATION_QUANTILES.values())
    quantiles = F.percentile_approx(
        "usage_duration_secs", probabilities, QUANTILE_ACCURACY
    )
    return (
        usage.filter("feature_name IS NOT NULL AND usage_duration_secs IS NOT NULL")
        .groupBy("feature_name")
        .agg(
            F.count("*").alias("events"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ],
        )
    )
