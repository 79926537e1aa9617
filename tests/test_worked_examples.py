"""Test jobs on small inputs against expected results calculated by hand from their definitions."""

from __future__ import annotations

from itertools import product

import pytest

from holdfast.jobs import JOBS
from holdfast.sources.warehouse import QUARANTINE, Warehouse
from tests.helpers import assert_same_rows, index_by, day, make_rows

JAN, FEB, MAR, OCT, NOV, DEC = (
    day(f"2024-{month:02}-01") for month in (1, 2, 3, 10, 11, 12)
)
CHURN_COLUMNS = "churn_event_id account_id churn_date is_reactivation"
USAGE_COLUMNS = "usage_id subscription_id usage_date feature_name usage_count error_count is_beta_feature"


@pytest.fixture
def run(spark, tables):
    return lambda job, **rows: JOBS[job](spark, tables(**rows))


def accounts(*account_ids: str) -> list[dict]:
    return make_rows("account_id", *zip(account_ids))


def test_churn_status_reports_all_conflicts_per_account(run):
    churn_flags = {
        "loyal": False,
        "twice": False,
        "prospect": None,
        "silent": True,
        "back": True,
        "ghost": True,
    }
    status_df = run(
        "account_churn_status",
        accounts=make_rows("account_id churn_flag", *churn_flags.items()),
        subscriptions=make_rows(
            "account_id end_date churn_flag",
            *[(name, None, False) for name in ("loyal", "twice", "back")],
            ("silent", FEB, True),
        ),
        churn_events=make_rows(
            CHURN_COLUMNS,
            *[(name, name, JAN, False) for name in ("twice", "back", "ghost")],
            ("c", "back", FEB, True),
        ),
    )
    conflict_columns = status_df.columns[
        status_df.columns.index("flag_without_cancellation") :
    ]
    assert {
        name: (
            row.status,
            row.currently_active_corrected,
            [column for column in conflict_columns if row[column]],
        )
        for name, row in index_by("account_id", status_df).items()
    } == {
        "loyal": ("customer", True, []),
        "back": ("customer", True, []),
        "twice": (
            "cancelled",
            False,
            ["cancellation_without_flag", "billed_after_cancellation"],
        ),
        "silent": (
            "lapsed",
            False,
            ["flag_without_cancellation", "ended_without_cancellation"],
        ),
        "prospect": ("never_subscribed", False, []),
        "ghost": ("never_subscribed", False, ["cancellation_without_subscription"]),
    }


def test_inactive_trials_do_not_inflate_neutral_feature_lift(run):
    # Three of four trials convert with "magic" and one of four with "dull", with or without "neutral".
    groups = {"magic": 3, "magic neutral": 3, "dull": 1, "dull neutral": 1, "": 0}
    trials = [
        (f"{group}{i}", group.split(), i < conversions)
        for group, conversions in groups.items()
        for i in range(4)
    ]
    source_rows = {
        "accounts": accounts(*[name for name, _, _ in trials]),
        "subscriptions": make_rows(
            "subscription_id account_id start_date is_trial",
            *[(name, name, JAN, True) for name, _, _ in trials],
            *[
                (f"paid {name}", name, MAR, False)
                for name, _, is_converted in trials
                if is_converted
            ],
        ),
        "feature_usage": make_rows(
            "subscription_id usage_date feature_name",
            *[
                (name, FEB, feature)
                for name, features, _ in trials
                for feature in features
            ],
            ("magic0", MAR, "too late"),
        ),
    }
    assert_same_rows(
        run("trial_conversion_by_feature", **source_rows),
        [
            ("magic", 8, 6, 0.75, 8, 0.25, 3.0),
            ("dull", 8, 2, 0.25, 8, 0.75, 1 / 3),
            ("neutral", 8, 4, 0.5, 8, 0.5, 1.0),
        ],
    )
    assert_same_rows(
        run("trial_conversion_rate", **source_rows), [(None, 20, 8, 0.4, 60.0)]
    )


def test_training_table_lookback_and_label_window_boundaries(run):
    first_date = day("2024-11-02")
    middle_date = day("2024-11-17")
    last_date = day("2024-12-02")
    train_df = run(
        "churn_training_table",
        accounts=accounts("a"),
        subscriptions=make_rows("subscription_id account_id", ("s", "a")),
        feature_usage=make_rows(
            "subscription_id usage_date usage_count",
            ("s", first_date, 14),
            ("s", DEC, 28),
        ),
        support_tickets=make_rows(
            "account_id submitted_at satisfaction_score escalation_flag",
            ("a", middle_date, 2.0, True),
            ("a", last_date, None, None),
        ),
        churn_events=make_rows(
            CHURN_COLUMNS,
            ("c1", "a", day("2024-12-17"), False),
            ("c2", "a", middle_date, True),
        ),
    )
    columns = "activity_date avg_usage_14d usage_count_30d escalations_30d csat_30d ticket_trend_30d label"
    assert_same_rows(
        train_df.select(columns.split()),
        [
            (first_date, 1.0, 14, 0, None, 0, 0),
            (middle_date, 0.0, 14, 1, 2.0, 1, 1),
            (DEC, 2.0, 42, 1, 2.0, 1, 1),
            (last_date, 2.0, 28, 1, 2.0, 0, None),
        ],
    )


def test_nrr_counts_only_accounts_with_prior_month_mrr(run):
    terms = [
        ("up", OCT, None, 100),
        ("up", DEC, None, 50),
        ("down", NOV, None, 60),
        ("down", NOV, DEC, 20),
    ]
    retention_df = run(
        "nrr_by_segment",
        accounts=accounts("up", "down", "gone", "new"),
        subscriptions=make_rows(
            "account_id start_date end_date mrr_amount",
            *terms,
            ("gone", NOV, DEC, 20),
            ("new", DEC, None, 999),
        ),
    )
    assert_same_rows(
        retention_df.drop("plan_tier", "industry"),
        [(NOV, 1, 100, 0, 0, 0, 1.0), (DEC, 3, 200, 50, 20, 20, 1.05)],
    )


@pytest.fixture
def small_business() -> dict[str, list[dict]]:
    """Return rows for a customer with two subscriptions, a churned customer and a prospect, plus orphan rows."""
    duplicate_usage = ("u1", "s1", NOV, "search", 4, 1, True)
    return {
        "accounts": make_rows(
            "account_id plan_tier signup_date seats churn_flag",
            ("a", "Pro", OCT, 10, False),
            ("b", "Pro", OCT, 1, True),
            ("c", " pro", None, None, None),
        ),
        "subscriptions": make_rows(
            "subscription_id account_id start_date end_date mrr_amount billing_frequency "
            "churn_flag is_trial upgrade_flag downgrade_flag auto_renew_flag",
            ("s1", "a", OCT, None, 100, "monthly", False, False, True, None, True),
            ("s2", "a", NOV, None, 20, "monthly", False, True, None, None, True),
            ("s3", "b", JAN, NOV, 10, "annual", True, False, None, True, False),
            ("s4", "unknown", DEC, NOV, 7, None, True, None, None, None, None),
        ),
        "subscription_extracts": make_rows(
            "subscription_id extract_date plan_tier",
            ("s1", NOV, "Basic"),
            ("s1", DEC, "Pro"),
        ),
        "feature_usage": make_rows(
            USAGE_COLUMNS,
            *[duplicate_usage] * 2,
            ("u1", "s1", NOV, "export", 6, None, None),
            ("u0", "s2", DEC, "search", 0, 0, False),
            ("u0", None, DEC, "print", 1, 1, False),
        ),
        "support_tickets": make_rows(
            "ticket_id account_id submitted_at priority resolution_time_hours satisfaction_score escalation_flag",
            *[("t1", "a", day("2024-11-08"), "urgent", 2.0, 1.0, True)] * 2,
            ("t2", "a", day("2024-12-09"), "low", 6.0, 4.0, None),
        ),
        "churn_events": make_rows(
            f"{CHURN_COLUMNS} reason_code refund_amount_usd preceding_downgrade_flag",
            ("c1", "b", NOV, False, "budget", 30.0, True),
            ("c2", "b", DEC, False, None, None, None),
        ),
    }


SMALL_BUSINESS_RESULTS = {
    "account_health": [
        ("a", 2, 1, 2.5, 14, 2, DEC, 220, 120, "active"),
        ("b", 0, 0, None, 0, 0, None, 100, 0, "inactive"),
        ("c", 0, 0, None, 0, 0, None, 0, 0, "never_subscribed"),
    ],
    "usage_daily_fct": [
        ("s1", NOV, "a", 2, 1, 2, 10, 0, 1, 0.1),
        ("s2", DEC, "a", 1, 0, 1, 0, 0, 0, None),
    ],
    "arpu_by_segment": [("Pro", None, 1, 120, 120.0)],
    "ltv_by_plan_tier": [("Pro", 2, 120.0, 6.0, 720.0), (" pro", 0, None, None, None)],
    "time_to_churn_by_cohort": [(OCT, 2, 1, 31.0, 31.0)],
    "feature_adoption_rate": [
        ("search", 1, 1 / 3, 1),
        ("export", 1, 1 / 3, 1),
        ("print", 0, 0.0, 3),
    ],
    "feature_error_ratio": [
        ("search", True, 2, 8, 2, 0.25),
        ("search", False, 1, 0, 0, None),
        ("export", None, 1, 6, 0, 0.0),
        ("print", False, 1, 1, 1, 1.0),
    ],
    "support_load_by_feature_errors": [
        ("search", 1, 1, 1, 0, 1.0, 0.0, None),
        ("export", 0, 0, 1, 1, None, 1.0, None),
    ],
    "orphan_rows_report": [
        ("subscriptions", "s4", "unknown", "no_parent", 1),
        ("feature_usage", "u0", None, "null_key", 1),
    ],
    "timeline_order_check": [
        ("start_before_signup", "s3", "b", 274),
        ("end_before_start", "s4", "unknown", 30),
    ],
    "category_value_check": [("accounts", "plan_tier", " pro", 1, "Pro")],
    "revenue_dashboard_rollup": [
        (*grouping_flags, None, None, None, 3, 2, 120, 320)
        for grouping_flags in product([True, False], repeat=3)
    ],
    "revenue_cohorts_by_referral": [
        (OCT, None, 0, 2, 2, 110, 55.0),
        (OCT, None, 1, 2, 1, 120, 115.0),
        (OCT, None, 2, 2, 1, 120, 175.0),
    ],
    "customer_ltv_before_churn": [("b", NOV, 1, 100)],
    "reactivation_effectiveness": [
        ("churned", 1, 0, 100, 100.0),
        ("never_churned", 2, 0, 220, 110.0),
    ],
    "downgrade_share_by_billing_frequency": [
        ("monthly", 2, 0, 0.0, 1, 0),
        ("annual", 1, 1, 1.0, 1, 1),
        (None, 1, 0, 0.0, 1, 0),
    ],
    "upgrade_funnel_by_industry": [
        (None, "Pro", 2, 2, 2, 1, 1, 0.5),
        (None, " pro", 1, 0, 0, 0, 0, None),
    ],
    "usage_by_plan_at_the_time": [
        (NOV, True, "Basic", 3, 1, 14),
        (DEC, False, None, 2, 1, 1),
    ],
    "cohort_usage_retention": [
        (OCT, 0, 2, 0, 0.0),
        (OCT, 1, 2, 1, 0.5),
        (OCT, 2, 2, 1, 0.5),
    ],
    "churn_reason_by_plan_tier": [
        ("Pro", "budget", 1, 0.5, 1.0, 1),
        ("Pro", None, 1, 0.5, 1.0, 1),
    ],
    "churn_by_preceding_plan_change": [
        (None, True, 1, 0.5, 30.0),
        (None, None, 1, 0.5, None),
    ],
    "plan_change_churn_lead": [
        (True, None, 1, 0, 0.0, None),
        (None, True, 1, 0, 0.0, None),
    ],
    "churn_reason_by_auto_renew": [("budget", "off", 1, 0.5), (None, "off", 1, 0.5)],
    "active_usage_days": [
        ("s1", "a", 1, 1, NOV, 2),
        ("s2", "a", 1, 1, DEC, 2),
        ("s3", "b", 0, 0, None, 0),
        ("s4", "unknown", 0, 0, None, 0),
    ],
    "early_usage_threshold": [
        (metric, 0, 2, 1, 0.5, 0.5, None)
        for metric in ("usage_count", "usage_duration_secs")
    ],
    "beta_use_outcomes": [("high", 1, 1, 2.5, 1, 1.0)],
    "beta_use_correlation": [("csat", 1, None), ("upgraded", 1, None)],
    "support_health_by_segment": [
        ("Pro", None, "urgent", 1, 1, 2.0, None, 1.0),
        ("Pro", None, "low", 1, 1, 6.0, None, 4.0),
    ],
    "high_priority_ticket_share": [
        (None, "Pro", 2, 2 / 3, 1, 1.0, 1.5),
        (None, " pro", 1, 1 / 3, 0, 0.0, 0.0),
    ],
    "support_latency_by_seats": [("medium", "Pro", 2, 4.0, 2.0, 6.0, None)],
    "support_workload_monthly": [
        (NOV, "urgent", 1, 1, 1, 2.0, 1),
        (DEC, "low", 1, 1, 0, 6.0, 1),
    ],
    "churn_category_encoding": [
        ("a", 0.5, 0.5, 0, 1, 0),
        ("b", 0.5, 0.5, 0, 1, 0),
        ("c", 0.5, 0.5, 0, 0, 0),
    ],
    "downgrade_flag_leak_audit": [("c1", "b", "unsupported", None)],
}


@pytest.mark.parametrize("job", SMALL_BUSINESS_RESULTS)
def test_small_business_results_match_expected(run, small_business, job):
    assert_same_rows(run(job, **small_business), SMALL_BUSINESS_RESULTS[job])


def test_model_test_failures_report_account_without_subscriptions(run, small_business):
    failures_df = run("model_test_failures", **small_business).drop(
        "test_name", "column_name"
    )
    models = ("int_subscription_accounts", "revenue_fct")
    assert_same_rows(
        failures_df, [(model, "not_null", None, "c", 1) for model in models]
    )


def test_staging_failures_before_and_after_repair(run, small_business):
    assert_same_rows(
        run("staging_test_failures", **small_business).select(
            "model", "test", "row_count"
        ),
        [
            ("stg_subscriptions", "relationships", 1),
            ("stg_feature_usage", "unique", 3),
            ("stg_feature_usage", "not_null", 1),
            ("stg_support_tickets", "unique", 2),
        ],
    )
    assert_same_rows(
        run("warehouse_repaired_build", **small_business).filter(
            "status != 'passed' OR removed_rows > 0"
        ),
        [
            ("stg_subscriptions", "warned", 1, 4, 0, None),
            ("stg_feature_usage", "passed", 0, 2, 3, None),
            ("stg_support_tickets", "passed", 0, 2, 1, None),
            ("int_subscription_accounts", "warned", 1, 4, 0, None),
            ("revenue_fct", "warned", 1, 4, 0, 320),
        ],
    )


def test_signal_present_only_in_negative_example_scores_below_chance(
    run, small_business
):
    # Of the 12 month-end examples, one precedes a cancellation and another has the two urgent ticket rows.
    signals = index_by("signal", run("churn_signal_screening", **small_business))
    assert signals["urgent_tickets"][1:] == pytest.approx(
        (12, 1, 11 / 12, 0, 2 / 11, 5 / 11)
    )
    assert signals["high_tickets"][1:] == pytest.approx((12, 1, 1, 0, 0, 0.5))


def test_duplicate_usage_ids_are_sorted_by_count_descending(run, small_business):
    assert run("duplicate_usage_id_report", **small_business).collect() == [
        ("u1", 3),
        ("u0", 2),
    ]


def test_all_rows_with_duplicate_usage_ids_are_quarantined(
    spark, tables, small_business, warehouse
):
    duplicate_rows = small_business["feature_usage"]
    source = tables(feature_usage=[*duplicate_rows, {"usage_id": "single"}])
    check_results_df = JOBS["usage_key_severity_check"](spark, source, warehouse).drop(
        "candidate_key"
    )
    assert_same_rows(
        check_results_df, [("warn", 3, 2, 5, "warn"), *[("error", 4, 1, 3, "fail")] * 2]
    )
    quarantined_df = (
        Warehouse(spark, warehouse).table(QUARANTINE, "repeated_usage").read()
    )
    assert_same_rows(
        quarantined_df.select(USAGE_COLUMNS.split()),
        [tuple(row.values()) for row in duplicate_rows],
    )


def test_mrr_change_is_decomposed_by_driver(run):
    extracts = [
        *[("grown", OCT, "Basic", 10, 100), ("grown", NOV, "Pro", 15, 300)] * 2,
        *[("shrunk", OCT, "Pro", 3, 100), ("shrunk", NOV, None, 2, 60)],
        *[("lost", OCT, "Pro", 1, 25), ("gained", NOV, "Pro", 1, 5)],
    ]
    columns = (
        "subscription_id extract_date plan_tier seats mrr_amount account_id churn_flag"
    )
    breakdown_df = run(
        "mrr_change_by_seats_and_tier",
        subscription_extracts=make_rows(
            columns, *[(*row, "a", False) for row in extracts]
        ),
    )
    assert_same_rows(
        breakdown_df, [("a", OCT, NOV, "expansion", 140, 50 - 33, 150, -7, -20)]
    )


def test_plan_tier_transitions_handle_missing_extract(run):
    extracts = [
        ("a", OCT, "Basic", 1),
        ("a", DEC, "Pro", 4),
        ("b", NOV, "Basic", 2),
        ("b", DEC, "Basic", None),
    ]
    transitions_df = run(
        "plan_tier_transitions",
        account_extracts=make_rows(
            "account_id extract_date plan_tier seats", *extracts
        ),
    )
    assert_same_rows(
        transitions_df,
        [(DEC, "Basic", "Pro", 1, 0.5, 3), (DEC, "Basic", "Basic", 1, 0.5, 0)],
    )
