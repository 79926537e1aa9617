"""Test reports with hand-calculated boundary cases and non-default parameters."""

from __future__ import annotations

import inspect
from datetime import UTC, datetime, timedelta

import pytest

from holdfast.jobs import JOBS
from holdfast.reports.beta import beta_usage_spikes
from holdfast.reports.engagement import (
    daily_weekly_active_accounts,
    usage_decline_watchlist,
)
from holdfast.reports.retention import account_survival_curve, logo_churn_monthly
from holdfast.reports.revenue_movements import revenue_churn_monthly
from holdfast.reports.support import support_backlog_daily, support_tipping_point
from tests.helpers import assert_same_rows, connect_duckdb, day, make_rows

CHURN_COLUMNS = "churn_event_id account_id churn_date is_reactivation"
DATED_JOBS = [
    name for name, job in JOBS.items() if "as_of" in inspect.signature(job).parameters
]


def may_date(day_number: int):
    return day("2024-04-30") + timedelta(day_number)


def test_survival_curve_right_censors_recent_accounts(spark, tables):
    signups = [
        ("early", may_date(1)),
        ("late", may_date(1)),
        ("loyal", may_date(1)),
        ("young", may_date(26)),
    ]
    events = [
        ("c1", "early", may_date(3), False),
        ("c2", "late", may_date(11), False),
        ("c3", "loyal", may_date(0), False),
    ]
    source = tables(
        accounts=make_rows("account_id signup_date", *signups),
        churn_events=make_rows(CHURN_COLUMNS, *events),
    )
    curve = account_survival_curve(spark, source, as_of=may_date(31))
    assert_same_rows(curve, [(None, 2, 4, 1, 0.75), (None, 10, 2, 1, 0.375)])


def test_logo_churn_counts_each_account_in_opening_base_once(spark, tables):
    subscriptions = make_rows(
        "subscription_id account_id start_date end_date mrr_amount",
        ("s1", "leaves", may_date(0), may_date(1), 10),
        ("s2", "stays", may_date(0), None, 10),
        ("s3", "free", may_date(0), None, 0),
        ("s4", "new", may_date(1), None, 10),
    )
    cancellations = enumerate(["leaves", "leaves", "free", "new"])
    events = make_rows(
        CHURN_COLUMNS,
        *[(f"c{i}", account_id, may_date(9), False) for i, account_id in cancellations],
    )
    report = logo_churn_monthly(
        spark, tables(subscriptions=subscriptions, churn_events=events), may_date(31)
    )
    assert_same_rows(report, [(may_date(1), 2, 1, 0.5)])


def test_revenue_churn_excludes_subscriptions_missing_from_extract(spark, tables):
    before = [
        (subscription_id, may_date(1), 100, False, False)
        for subscription_id in ("ends", "lowers", "raises", "vanishes")
    ]
    after = [
        ("ends", 100, True, False),
        ("lowers", 60, False, True),
        ("raises", 150, False, True),
    ]
    extracts = make_rows(
        "subscription_id extract_date mrr_amount churn_flag downgrade_flag",
        *before,
        *[(subscription_id, may_date(32), *state) for subscription_id, *state in after],
    )
    report = revenue_churn_monthly(spark, tables(subscription_extracts=extracts))
    assert_same_rows(report, [(may_date(1), may_date(32), 400, 100, 40, 100, 0.35)])


def test_account_is_weekly_active_for_seven_days(spark, tables):
    source = tables(
        subscriptions=make_rows(
            "subscription_id account_id", ("s1", "a"), ("s2", "b"), ("s3", "b")
        ),
        feature_usage=make_rows(
            "subscription_id usage_date",
            ("s1", may_date(1)),
            ("s2", may_date(7)),
            ("s3", may_date(7)),
            ("s2", may_date(8)),
        ),
    )
    expected = [
        (may_date(1), 1, 1, 1.0),
        (may_date(7), 1, 2, 0.5),
        (may_date(8), 1, 1, 1.0),
    ]
    assert_same_rows(daily_weekly_active_accounts(spark, source), expected)


def test_watchlist_includes_usage_decline_of_exactly_half(spark, tables):
    earlier_usage = [
        ("a", may_date(6), 99),
        ("a", may_date(7), 4),
        ("b", may_date(8), 4),
    ]
    later_usage = [
        ("a", may_date(9), 2),
        ("b", may_date(10), 3),
        ("a", may_date(11), 99),
    ]
    source = tables(
        accounts=make_rows("account_id", ["a"], ["b"]),
        subscriptions=make_rows(
            "subscription_id account_id mrr_amount churn_flag",
            ("a", "a", 10, False),
            ("b", "b", 10, False),
        ),
        feature_usage=make_rows(
            "subscription_id usage_date usage_count", *earlier_usage, *later_usage
        ),
    )
    watchlist = usage_decline_watchlist(
        spark, source, as_of=may_date(10), period_days=2
    )
    assert_same_rows(watchlist, [("a", 10, 4, 2, 0.5)])


def test_usage_spike_must_exceed_min_ratio(spark, tables):
    event_counts = {may_date(1): 2, may_date(2): 2, may_date(4): 3}
    usage = [
        ("search", usage_date, True)
        for usage_date, count in event_counts.items()
        for _ in range(count)
    ]
    source = tables(
        feature_usage=make_rows("feature_name usage_date is_beta_feature", *usage)
    )
    spikes = beta_usage_spikes(
        spark, source, lookback_days=2, min_events=2, min_ratio=2.0
    )
    assert_same_rows(
        spikes,
        [("search", may_date(1), 2, 0, None), ("search", may_date(4), 3, 2, 3.0)],
    )


def test_tipping_point_is_first_ticket_to_cross_threshold(spark, tables):
    tickets = make_rows(
        "ticket_id account_id submitted_at satisfaction_score escalation_flag",
        ("t1", "a", may_date(1), 5.0, True),
        ("t1", "a", may_date(1), 5.0, True),
        ("t2", "a", may_date(2), 1.0, True),
        ("t3", "a", may_date(2), 2.0, None),
    )
    events = make_rows(
        CHURN_COLUMNS, ("c1", "a", may_date(2), False), ("c2", "a", may_date(62), False)
    )
    source = tables(support_tickets=tickets, churn_events=events)
    assert_same_rows(
        support_tipping_point(spark, source),
        [("a", "t3", may_date(2), "low_csat", may_date(62), True)],
    )
    strict_report = support_tipping_point(
        spark, source, min_csat=3.5, max_escalations=1
    )
    assert_same_rows(
        strict_report, [("a", "t2", may_date(2), "both", may_date(62), True)]
    )


def test_backlog_covers_every_day_and_is_never_negative(spark, tables):
    tickets = make_rows(
        "ticket_id submitted_at closed_at",
        ("backwards", may_date(1), datetime(2024, 4, 1, tzinfo=UTC)),
        ("closed", may_date(1), datetime(2024, 5, 3, 23, 59, tzinfo=UTC)),
        ("open", may_date(3), None),
    )
    backlog = support_backlog_daily(
        spark, tables(support_tickets=tickets), as_of=may_date(4)
    )
    assert_same_rows(
        backlog,
        [
            (may_date(1), 2, 1, 1),
            (may_date(2), 0, 0, 1),
            (may_date(3), 1, 1, 1),
            (may_date(4), 0, 0, 1),
        ],
    )
