"""Reports on support workload, support performance and support-related churn.

All reports deduplicate tickets, so each ticket is counted once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import (
    alias_columns,
    indicator,
    coalesce_zero,
    share_of,
    total,
)
from holdfast.functions.bitsets import as_bitset
from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.functions.dates import (
    day_number,
    month_number,
    date_from_day_number,
    utc_date,
)
from holdfast.models.churn import with_next_cancellation
from holdfast.models.staging import distinct_tickets
from holdfast.models.usage import filter_valid_usage, aggregate_per_account
from holdfast.operators.dedupe import keep_first
from holdfast.operators.joins import lookup_join
from holdfast.operators.periods import fill_gaps, cumulative_total
from holdfast.operators.reshape import stack
from holdfast.operators.running import exact_percentiles, running_totals
from holdfast.operators.skew import detect_hot_keys
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.scratch import materialize

HIGH_PRIORITIES = ("high", "urgent")

# Exclusive upper bounds on seat count for small and medium accounts.
SMALL_SEATS, MEDIUM_SEATS = 10, 50

_HOURS = "resolution_time_hours"
_MINUTES = "first_response_time_minutes"
_SCORE = "satisfaction_score"


def support_health_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean resolution time, first response time and CSAT by plan tier, industry and priority."""
    segment_columns = ["plan_tier", "industry"]
    tickets = _tickets_with_account(
        RawTables(spark, source),
        ["priority", _HOURS, _MINUTES, _SCORE],
        segment_columns,
    )
    return tickets.groupBy(*segment_columns, "priority").agg(
        *alias_columns(
            ticket_count=F.count("*"),
            scored_tickets=F.count(_SCORE),
            mttr_hours=F.avg(_HOURS),
            avg_first_response_minutes=F.avg(_MINUTES),
            csat=F.avg(_SCORE),
        )
    )


def support_tipping_point(
    spark: SparkSession, source: Source, min_csat: float = 3.0, max_escalations: int = 2
) -> DataFrame:
    """Return each account's trigger ticket and whether the account churned within 60 days of it.

    The trigger is the first ticket at which the running mean satisfaction score is below ``min_csat``
    or the running escalation count exceeds ``max_escalations``.
    """
    raw = RawTables(spark, source)
    order_columns = ["submitted_at", "ticket_id"]
    # Tickets with neither a score nor an escalation don't affect the running totals, so can't be the trigger.
    candidates = raw.support_tickets.filter(
        "account_id IS NOT NULL AND submitted_at IS NOT NULL"
    ).filter(F.col(_SCORE).isNotNull() | F.col("escalation_flag"))
    tickets = distinct_tickets(
        candidates, "account_id", "submitted_at", _SCORE, "escalation_flag"
    )
    measures = {
        "points": F.col(_SCORE),
        "scores": indicator(F.isnotnull(_SCORE)),
        "escalations": indicator("escalation_flag"),
    }
    cumulative = running_totals(
        tickets,
        ["account_id"],
        order_columns,
        measures,
        detect_hot_keys(candidates, ["account_id"]),
    )
    has_low_csat = F.try_divide("points", "scores") < min_csat
    exceeds_max_escalations = F.col("escalations") > max_escalations
    cause = (
        F.when(has_low_csat & exceeds_max_escalations, "both")
        .when(has_low_csat, "low_csat")
        .otherwise("escalations")
    )
    triggers = keep_first(
        cumulative.filter(has_low_csat | exceeds_max_escalations),
        ["account_id"],
        order_columns,
    ).select(
        "account_id",
        F.col("ticket_id").alias("trigger_ticket_id"),
        F.col("submitted_at").alias("trigger_date"),
        cause.alias("cause"),
    )
    triggers_with_churn = with_next_cancellation(
        triggers, "trigger_date", raw.churn_events, within_days=60
    )
    return triggers_with_churn.withColumn(
        "churned_within_60_days", F.col("churn_date").isNotNull()
    )


def high_priority_ticket_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each segment's share of high and urgent tickets with its share of accounts."""
    raw = RawTables(spark, source)
    segment_columns = ["industry", "plan_tier"]
    high_priority_counts = (
        raw.support_tickets.filter(F.col("priority").isin(*HIGH_PRIORITIES))
        .groupBy("account_id")
        .agg(F.count_distinct("ticket_id").alias("tickets"))
    )
    return (
        raw.accounts.join(high_priority_counts, "account_id", "left")
        .groupBy(segment_columns)
        .agg(
            *alias_columns(
                account_count=F.count("*"), pressing_tickets=total("tickets")
            )
        )
        .select(
            *segment_columns,
            "account_count",
            share_of("account_count").alias("account_share"),
            "pressing_tickets",
            share_of("pressing_tickets").alias("ticket_share"),
        )
        .withColumn("load_index", F.col("ticket_share") / F.col("account_share"))
    )


def support_latency_by_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return support latency by seat band and plan tier, with exact p50 and p90 resolution times."""
    seats = F.col("seats")
    seat_band = (
        F.when(seats.isNull(), "unknown")
        .when(seats < SMALL_SEATS, "small")
        .when(seats < MEDIUM_SEATS, "medium")
        .otherwise("large")
    )
    tickets = _tickets_with_account(
        RawTables(spark, source), [_HOURS, _MINUTES], ["seats", "plan_tier"]
    )
    histogram = tickets.groupBy(
        F.struct(seat_band.alias("seat_band"), "plan_tier").alias("segment"), _HOURS
    ).agg(
        *alias_columns(
            tickets=F.count("*"), responses=F.count(_MINUTES), minutes=F.sum(_MINUTES)
        )
    )
    histogram = materialize(histogram, "resolution-times")
    resolved_count = F.when(F.col(_HOURS).isNotNull(), F.col("tickets"))
    means = histogram.groupBy("segment").agg(
        *alias_columns(
            ticket_count=F.sum("tickets"),
            avg_resolution_hours=F.sum(F.col(_HOURS) * resolved_count)
            / F.sum(resolved_count),
            avg_first_response_minutes=F.try_divide(
                F.sum("minutes"), F.sum("responses")
            ),
        )
    )
    percentile_levels = {"p50_resolution_hours": 50, "p90_resolution_hours": 90}
    percentiles = exact_percentiles(
        histogram, "segment", _HOURS, "tickets", percentile_levels
    )
    return means.join(percentiles, "segment", "left").select(
        "segment.*",
        "ticket_count",
        "avg_resolution_hours",
        *percentile_levels,
        "avg_first_response_minutes",
    )


def support_workload_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets, escalations and hours by month and priority, with the month-over-month ticket change."""
    dated_tickets = RawTables(spark, source).support_tickets.filter(
        F.col("submitted_at").isNotNull()
    )
    previous_month_window = (
        Window.partitionBy("priority")
        .orderBy(month_number("month"))
        .rangeBetween(-1, -1)
    )
    previous_count = coalesce_zero(F.sum("ticket_count").over(previous_month_window))
    return (
        distinct_tickets(
            dated_tickets,
            "account_id",
            "submitted_at",
            "priority",
            "escalation_flag",
            _HOURS,
        )
        .groupBy(F.trunc("submitted_at", "month").alias("month"), "priority")
        .agg(
            *alias_columns(
                ticket_count=F.count("*"),
                account_count=F.count_distinct("account_id"),
                escalated_tickets=F.count_if("escalation_flag"),
                resolution_hours=total(_HOURS),
            )
        )
        .withColumn("ticket_change", F.col("ticket_count") - previous_count)
    )


def support_backlog_daily(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily counts of opened, closed and still-open tickets.

    A close date earlier than the submission date is clamped to the submission date.
    """
    submitted_tickets = RawTables(spark, source).support_tickets.filter(
        F.col("submitted_at") <= as_of
    )
    closed_date = F.when(
        F.col("closed_at").isNotNull(),
        F.greatest(utc_date("closed_at"), "submitted_at"),
    )
    ticket_events = stack(
        [
            {"day": day_number("submitted_at"), "opened": 1, "closed": 0},
            {"day": day_number(closed_date), "opened": 0, "closed": 1},
        ]
    )
    daily_counts = (
        distinct_tickets(submitted_tickets, "submitted_at", "closed_at")
        .select(ticket_events)
        .groupBy("day")
        .agg(*alias_columns(opened=F.sum("opened"), closed=F.sum("closed")))
    )
    return fill_gaps(daily_counts, [], "day", day_number(as_of)).select(
        date_from_day_number("day").alias("report_date"),
        "opened",
        "closed",
        cumulative_total(F.col("opened") - F.col("closed"), [], "day").alias("backlog"),
    )


def support_load_by_feature_errors(
    spark: SparkSession, source: Source, within_days: int = 7
) -> DataFrame:
    """Compare, per feature, how often a ticket follows an account's error days versus its error-free days.

    Days are encoded as bitsets, so an account has one row per feature and nine-week block regardless of
    usage volume.
    """
    raw = RawTables(spark, source)
    usage = filter_valid_usage(raw.feature_usage).select(
        "*", *as_bitset(day_number("usage_date"))
    )
    usage = usage.withColumn(
        "error_bits", F.when(F.col("error_count") > 0, F.col("bits")).otherwise(0)
    )
    submitted_day = day_number("submitted_at")
    lookback_bitsets = (
        raw.support_tickets.select(
            "account_id",
            F.explode(F.sequence(submitted_day - within_days, submitted_day)),
        )
        .select("account_id", *as_bitset(F.col("col")))
        .groupBy("account_id", "block")
        .agg(F.bit_or("bits").alias("followed_bits"))
    )
    day_masks = {
        "error": F.col("error_bits"),
        "clean": F.col("bits") - F.col("error_bits"),
    }
    counts = {}
    for day_type, mask in day_masks.items():
        counts[f"{day_type}_days"] = total(F.bit_count(mask))
        counts[f"{day_type}_days_followed"] = total(
            F.bit_count(mask.bitwiseAND(F.col("followed_bits")))
        )
    rates = {
        f"{day_type}_ticket_rate": F.try_divide(
            f"{day_type}_days_followed", f"{day_type}_days"
        )
        for day_type in day_masks
    }
    return (
        aggregate_per_account(
            usage,
            raw.subscriptions,
            "feature_name",
            "block",
            bits=F.bit_or,
            error_bits=F.bit_or,
        )
        .join(raw.accounts.select("account_id"), "account_id", "left_semi")
        .join(lookback_bitsets, ["account_id", "block"], "left")
        .groupBy("feature_name")
        .agg(*alias_columns(**counts))
        .withColumns(rates)
        .withColumn("lift", F.try_divide("error_ticket_rate", "clean_ticket_rate"))
    )


def _tickets_with_account(
    raw: RawTables, ticket_columns: list[str], account_columns: list[str]
) -> DataFrame:
    """Inner-join deduplicated tickets to accounts, selecting the given columns from each side."""
    tickets = distinct_tickets(raw.support_tickets, "account_id", *ticket_columns)
    accounts = raw.accounts.select("account_id", *account_columns)
    return lookup_join(tickets, accounts, "account_id", skewed_like=raw.support_tickets)
