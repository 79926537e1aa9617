"""Examples for churn models: one row per customer and cutoff date, with point-in-time features."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, indicator, total
from holdfast.functions.business import is_running_on
from holdfast.functions.dates import days_between, month_number, month_start
from holdfast.models.churn import with_next_cancellation
from holdfast.models.usage import aggregate_per_account
from holdfast.operators.periods import level_changes, forward_fill, cumulative_total
from holdfast.sources.raw import RawTables
from holdfast.sources.schemas import USAGE_MEASURES

# The prediction horizon, the feature lookback window, and the trailing part of it used for ``recent_*`` features.
HORIZON_DAYS = 30
LOOKBACK_DAYS = 30
RECENT_DAYS = 14

EXAMPLE_KEY = ["account_id", "cutoff_date"]

# Feature columns available for training.
CATEGORICAL_FEATURES = ("plan_tier", "industry", "country", "referral_source")
NUMERIC_FEATURES = (
    "seats",
    "tenure_days",
    "events",
    "usage_count",
    "usage_duration_secs",
    "error_count",
    "recent_events",
    "recent_usage_count",
    "recent_usage_duration_secs",
    "recent_error_count",
    "recent_usage_share",
    "days_since_use",
    "uses_per_event",
    "errors_per_use",
    "tickets",
    "escalations",
    "urgent_tickets",
    "recent_tickets",
    "recent_escalations",
    "avg_satisfaction_score",
)

# Takes events and their date column, and emits each event once per ``cutoff_date`` whose lookback may contain it.
WithCutoffs = Callable[[DataFrame, str], DataFrame]


def month_end_examples(raw: RawTables, last_cutoff: date) -> DataFrame:
    """Build an example for each known account with an active subscription at each month end up to ``last_cutoff``.

    ``label`` is 1 if the account cancelled within the prediction horizon, otherwise 0.
    """
    last_month = month_number(last_cutoff + timedelta(1)) - 1
    changes = level_changes(
        raw.subscriptions,
        ["account_id"],
        month_number("start_date"),
        month_number("end_date"),
        F.lit(1),
    ).filter(F.col("period") <= last_month)
    active_counts = changes.withColumn(
        "running", cumulative_total("change", ["account_id"], "period")
    )
    customers = (
        forward_fill(active_counts, ["account_id"], "period", last_month)
        .filter("running > 0")
        .select("account_id", F.last_day(month_start("period")).alias("cutoff_date"))
    )
    labelled = with_next_cancellation(
        customers, "cutoff_date", raw.churn_events, HORIZON_DAYS
    ).select(*EXAMPLE_KEY, indicator(F.isnotnull("churn_date")).alias("label"))

    def with_month_ends(events: DataFrame, date_col: str) -> DataFrame:
        # February is shorter than the lookback window, so its window also includes the last days of January.
        month_ends = F.array(
            F.last_day(date_col), F.last_day(F.add_months(date_col, 1))
        )
        return events.filter(F.col(date_col) <= last_cutoff).withColumn(
            "cutoff_date", F.explode(month_ends)
        )

    return _add_features(labelled, raw, with_month_ends)


def build_scoring_examples(raw: RawTables, cutoff: date) -> DataFrame:
    """Build an example for each known account with subscriptions active on ``cutoff``, with their total ``mrr``."""
    customers = (
        raw.subscriptions.filter(is_running_on(cutoff))
        .groupBy("account_id")
        .agg(*alias_columns(cutoff_date=F.lit(cutoff), mrr=total("mrr_amount")))
    )

    def with_cutoff(events: DataFrame, date_col: str) -> DataFrame:
        in_lookback = F.col(date_col).between(
            cutoff - timedelta(LOOKBACK_DAYS - 1), cutoff
        )
        return events.filter(in_lookback).withColumn("cutoff_date", F.lit(cutoff))

    return _add_features(customers, raw, with_cutoff)


def _add_features(
    customers: DataFrame, raw: RawTables, with_cutoffs: WithCutoffs
) -> DataFrame:
    """Add account attributes, plus usage and ticket aggregates over the lookback and recent windows."""
    usage_measures = _with_recent_measures(
        {"events": F.lit(1), **{name: F.col(name) for name in USAGE_MEASURES}}
    )
    usage_measures["beta_events"] = indicator("is_beta_feature")
    usage_features = aggregate_per_account(
        _assign_lookback_windows(
            raw.feature_usage, "usage_date", with_cutoffs
        ).withColumns(usage_measures),
        raw.subscriptions,
        "cutoff_date",
        days_ago=F.min,
        **dict.fromkeys(usage_measures, F.sum),
    )
    ticket_measures = _with_recent_measures(
        {"tickets": F.lit(1), "escalations": indicator("escalation_flag")}
    )
    ticket_measures |= {
        f"{level}_tickets": indicator(F.col("priority") == level)
        for level in ("urgent", "high")
    }
    ticket_features = (
        _assign_lookback_windows(raw.support_tickets, "submitted_at", with_cutoffs)
        .groupBy(EXAMPLE_KEY)
        .agg(
            F.avg("satisfaction_score").alias("avg_satisfaction_score"),
            *[F.sum(measure).alias(name) for name, measure in ticket_measures.items()],
        )
    )
    tenure = days_between("signup_date", "cutoff_date")
    return (
        customers.join(
            raw.accounts.select(
                "account_id", "signup_date", "seats", *CATEGORICAL_FEATURES
            ),
            "account_id",
        )
        .join(usage_features, EXAMPLE_KEY, "left")
        .join(ticket_features, EXAMPLE_KEY, "left")
        .fillna(0, subset=[*usage_measures, *ticket_measures])
        .withColumns(
            {
                "tenure_days": F.when(tenure >= 0, tenure),
                "days_since_use": F.coalesce("days_ago", F.lit(LOOKBACK_DAYS)),
                "recent_usage_share": F.try_divide("recent_usage_count", "usage_count"),
                "uses_per_event": F.try_divide("usage_count", "events"),
                "errors_per_use": F.try_divide("error_count", "usage_count"),
            }
        )
        .drop("signup_date", "days_ago")
    )


def _assign_lookback_windows(
    events: DataFrame, date_col: str, with_cutoffs: WithCutoffs
) -> DataFrame:
    """Return each event once per ``cutoff_date`` whose lookback window contains it, adding ``days_ago``."""
    return (
        with_cutoffs(events, date_col)
        .withColumn("days_ago", days_between(date_col, "cutoff_date"))
        .filter(F.col("days_ago").between(0, LOOKBACK_DAYS - 1))
    )


def _with_recent_measures(measures: Mapping[str, Column]) -> dict[str, Column]:
    is_recent = F.col("days_ago") < RECENT_DAYS
    return {
        **measures,
        **{
            f"recent_{name}": F.when(is_recent, measure)
            for name, measure in measures.items()
        },
    }
