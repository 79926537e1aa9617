"""Month-over-month recurring revenue reports.

These reports aggregate only the months in which an account's MRR changes. Months without changes are
gap-filled after aggregation, when the row count is small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import (
    alias_columns,
    coalesce_zero,
    total,
    sum_if,
    global_window,
)
from holdfast.functions.business import DEFAULT_AS_OF, is_active
from holdfast.functions.dates import month_number, month_start
from holdfast.models.mrr import mrr_changes, paying_accounts_change
from holdfast.operators.dedupe import deduplicate_by_day
from holdfast.operators.periods import fill_gaps, opening_total, cumulative_total
from holdfast.operators.reshape import union_all
from holdfast.sources.raw import RawTables, Source

# Maps each MRR movement type to its column in the bridge.
BRIDGE_COLUMNS = {
    "new": "new_mrr",
    "reactivation": "reactivation_mrr",
    "expansion": "expansion_mrr",
    "contraction": "contraction_mrr",
    "churn": "churned_mrr",
}


def mrr_bridge_monthly(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the monthly bridge from starting to ending MRR, with net revenue retention."""
    bridge = _build_mrr_bridge(
        mrr_changes(RawTables(spark, source).subscriptions, as_of), [], as_of
    )
    return bridge.select(
        "month", "starting_mrr", *BRIDGE_COLUMNS.values(), "ending_mrr", "nrr"
    )


def nrr_by_segment(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly net revenue retention by plan tier and industry for accounts paying in the prior month."""
    raw = RawTables(spark, source)
    segment_columns = ["plan_tier", "industry"]
    bridge = _build_mrr_bridge(
        mrr_changes(raw.subscriptions, as_of).join(raw.accounts, "account_id"),
        segment_columns,
        as_of,
    )
    mrr_columns = ["starting_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    return bridge.filter("base_accounts > 0").select(
        "month", *segment_columns, "base_accounts", *mrr_columns, "nrr"
    )


def revenue_cohorts_by_referral(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return MRR by month for each cohort, defined by signup month and referral source."""
    raw = RawTables(spark, source)
    cohort_columns = ["cohort", "referral_source"]
    cohort_accounts = raw.accounts.dropna(subset="signup_date").withColumn(
        "cohort", month_number("signup_date")
    )
    signups = cohort_accounts.select(
        *cohort_columns, F.col("cohort").alias("month"), F.lit(1).alias("joined")
    )
    # Attribute revenue that predates the signup month to the cohort's first month.
    changes = (
        mrr_changes(raw.subscriptions, as_of)
        .join(cohort_accounts, "account_id")
        .withColumns(
            {"month": F.greatest("month", "cohort"), "paying": paying_accounts_change()}
        )
        .select(*cohort_columns, "month", "mrr_change", "paying")
    )
    monthly_totals = (
        union_all([signups, changes])
        .groupBy(*cohort_columns, "month")
        .agg(*[total(name).alias(name) for name in ("joined", "paying", "mrr_change")])
    )

    def cohort_running_total(column: str) -> Column:
        return cumulative_total(column, cohort_columns, "month")

    return (
        fill_gaps(monthly_totals, cohort_columns, "month", month_number(as_of))
        .withColumn("mrr", cohort_running_total("mrr_change"))
        .select(
            month_start("cohort").alias("cohort_month"),
            "referral_source",
            (F.col("month") - F.col("cohort")).alias("months_since_signup"),
            cohort_running_total("joined").alias("cohort_accounts"),
            cohort_running_total("paying").alias("paying_accounts"),
            "mrr",
            (cohort_running_total("mrr") / cohort_running_total("joined")).alias(
                "cumulative_mrr_per_account"
            ),
        )
    )


def revenue_churn_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of MRR lost to cancellations and downgrades between consecutive extracts.

    Subscriptions missing from the next extract are reported separately and do not count as churn.
    """
    extracts = RawTables(spark, source).subscription_extracts.select(
        "subscription_id",
        "extract_date",
        "downgrade_flag",
        F.when(is_active(), coalesce_zero("mrr_amount")).alias("active_mrr"),
    )

    def next_value(column: str) -> Column:
        return F.lead(column).over(
            Window.partitionBy("subscription_id").orderBy("extract_date")
        )

    mrr = F.col("active_mrr")
    next_mrr = next_value("active_mrr")
    transitions = (
        deduplicate_by_day(extracts, "subscription_id", "extract_date")
        .select(
            *alias_columns(
                period_start=F.col("extract_date"),
                seen_next=next_value("extract_date"),
                started=mrr,
                ended=F.when(next_mrr.isNull(), mrr),
                lowered=F.when(
                    next_value("downgrade_flag") & (next_mrr < mrr), mrr - next_mrr
                ),
            )
        )
        .groupBy("period_start", "seen_next")
        .agg(*[F.sum(name).alias(name) for name in ("started", "ended", "lowered")])
    )
    descending_window = global_window().orderBy(F.unix_date("period_start").desc())
    later_extracts_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_in_next_extract = F.equal_null("seen_next", "period_end")
    lost_mrr = F.col("churned_mrr") + F.col("downgrade_mrr")
    return (
        transitions.withColumn(
            "period_end", F.min("period_start").over(later_extracts_window)
        )
        .filter(F.col("period_end").isNotNull())
        .groupBy("period_start", "period_end")
        .agg(
            *alias_columns(
                starting_mrr=total("started"),
                churned_mrr=sum_if(is_in_next_extract, "ended"),
                downgrade_mrr=sum_if(is_in_next_extract, "lowered"),
                missing_mrr=sum_if(~is_in_next_extract, "started"),
            )
        )
        .withColumn("revenue_churn_rate", F.try_divide(lost_mrr, "starting_mrr"))
    )


def _build_mrr_bridge(changes: DataFrame, by: list[str], as_of: date) -> DataFrame:
    """Build each group's MRR bridge, from its first month with revenue through the ``as_of`` month."""
    monthly_totals = changes.groupBy(*by, "month").agg(
        *alias_columns(
            net_mrr=F.sum("mrr_change"), net_accounts=F.sum(paying_accounts_change())
        ),
        *[
            sum_if(F.col("movement") == movement, F.abs("mrr_change")).alias(column)
            for movement, column in BRIDGE_COLUMNS.items()
        ],
    )
    retained_mrr = F.col("ending_mrr") - F.col("new_mrr") - F.col("reactivation_mrr")
    return (
        fill_gaps(monthly_totals, by, "month", month_number(as_of))
        .withColumns(
            {
                "base_accounts": opening_total("net_accounts", by, "month"),
                "starting_mrr": opening_total("net_mrr", by, "month"),
                "ending_mrr": cumulative_total("net_mrr", by, "month"),
            }
        )
        .withColumns(
            {
                "month": month_start("month"),
                "nrr": F.try_divide(retained_mrr, "starting_mrr"),
            }
        )
    )
