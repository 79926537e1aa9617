"""Tests for the documented model conventions, using small hand-computed examples."""

from __future__ import annotations

import pytest

from holdfast.models.graph import MODELS, ModelRegistry, get_upstream_models
from holdfast.models.mrr import mrr_movements_fct
from holdfast.sources.raw import RawTables
from tests.helpers import assert_same_rows, index_by, day, make_rows

ACCOUNTS = make_rows("account_id plan_tier", ("busy", "Basic"), ("quiet", "Pro"))
MAY_1 = day("2024-05-01")
MAY_2 = day("2024-05-02")
MAY_3 = day("2024-05-03")


def test_models_are_in_topological_order():
    names = list(MODELS)
    assert all(
        names.index(upstream) < names.index(name)
        for name in names
        for upstream in get_upstream_models(name)
    )


def test_revenue_accrues_until_as_of_date_and_keeps_accounts_without_subscriptions(
    spark, tables
):
    subscriptions = make_rows(
        "subscription_id account_id plan_tier start_date end_date mrr_amount",
        ("ended", "busy", "Pro", day("2024-01-31"), day("2024-02-01"), 10),
        ("running", "busy", "Pro", day("2024-01-15"), None, 10),
        ("backwards", "busy", None, day("2024-03-01"), day("2024-02-29"), 10),
        ("orphan", "gone", "Pro", MAY_1, None, 10),
    )
    models = ModelRegistry(
        spark, tables(accounts=ACCOUNTS, subscriptions=subscriptions), as_of=MAY_1
    )
    measures = ["total_months_subscribed", "lifetime_value", "time_to_churn_days"]
    assert_same_rows(
        models["revenue_fct"].select(
            "account_id", "subscription_id", "plan_tier", *measures
        ),
        [
            ("busy", "ended", "Pro", 1, 10, 1),
            ("busy", "running", "Pro", 4, 40, None),
            ("busy", "backwards", None, -1, -10, -1),
            ("quiet", None, None, None, None, None),
        ],
    )


def test_churn_table_conventions(spark, tables):
    events = make_rows(
        "churn_event_id account_id churn_date is_reactivation refund_amount_usd feedback_text",
        ("c1", "busy", MAY_2, False, 30.0, "too expensive"),
        ("c2", "busy", MAY_2, True, 0.0, "Too expensive"),
        ("c3", "busy", None, False, None, ""),
    )
    table = ModelRegistry(spark, tables(accounts=ACCOUNTS, churn_events=events))[
        "churn_events_fct"
    ]
    with_events, without_events = map(
        index_by("account_id", table).get, ["busy", "quiet"]
    )
    assert (with_events.currently_active, with_events.last_churn_event_date) == (
        1,
        MAY_2,
    )
    assert (with_events.total_refunds, with_events.average_refund_amount) == (2, 15.0)
    assert (
        with_events.total_feedback_to_expensive,
        with_events.total_feedback_not_given,
    ) == (1, 0)
    assert (
        without_events.currently_active,
        without_events.total_feedback_not_given,
    ) == (0, 1)
    assert (
        without_events.total_churn_events,
        without_events.total_refund_amount_usd,
    ) == (0, None)


def test_support_table_sums_all_rows_but_divides_by_distinct_tickets(spark, tables):
    tickets = make_rows(
        "ticket_id account_id resolution_time_hours satisfaction_score escalation_flag",
        ("t1", "busy", 6.0, 5.0, True),
        ("t1", "busy", 6.0, 5.0, True),
        ("t2", "busy", None, 2.0, None),
        ("t3", "busy", 3.0, None, False),
    )
    table = ModelRegistry(spark, tables(accounts=ACCOUNTS, support_tickets=tickets))[
        "support_tickets_fct"
    ]
    with_tickets, without_tickets = map(
        index_by("account_id", table).get, ["busy", "quiet"]
    )
    assert (
        with_tickets.total_support_tickets,
        with_tickets.average_resolution_time_hours,
    ) == (3, 5.0)
    assert (
        with_tickets.total_satisfaction_scores,
        with_tickets.average_satisfaction_score,
    ) == (3, 4.0)
    assert (
        with_tickets.total_escalated_tickets,
        with_tickets.total_unescalated_tickets,
    ) == (2, 1)
    assert (
        without_tickets.total_support_tickets,
        without_tickets.average_resolution_time_hours,
    ) == (0, None)


def test_activity_table_conventions(spark, tables):
    source = tables(
        accounts=ACCOUNTS,
        subscriptions=make_rows(
            "subscription_id account_id", ("s1", "busy"), ("s2", "busy"), ("s3", None)
        ),
        feature_usage=make_rows(
            "usage_id subscription_id usage_date feature_name usage_count is_beta_feature",
            ("u1", "s1", MAY_1, "search", 1, True),
            ("u2", "s2", MAY_1, "search", 2, True),
            ("u3", "s2", MAY_1, None, 4, None),
            ("u4", "s1", None, "search", 8, True),
            ("u5", "s3", MAY_1, "search", 16, True),
            ("u6", "unknown", MAY_3, "search", 32, True),
        ),
        support_tickets=make_rows(
            "ticket_id account_id submitted_at", ("t1", "gone", MAY_1)
        ),
        churn_events=make_rows(
            "churn_event_id account_id churn_date is_reactivation reason_code",
            ("c1", "busy", MAY_2, False, "support"),
            ("c2", "busy", MAY_2, False, "budget"),
            ("c3", "busy", None, False, "pricing"),
            ("c4", "busy", MAY_3, True, "pricing"),
            ("c5", "quiet", MAY_3, None, "pricing"),
        ),
    )
    usage_columns = [
        "total_features_used",
        "total_beta_features_used",
        "total_usage_count",
    ]
    other_columns = ["total_tickets", "churn_reason_code", "churned_today"]
    table = ModelRegistry(spark, source)["account_activity_fct"]
    assert_same_rows(
        table.select(
            "account_id", "activity_date", "plan_tier", *usage_columns, *other_columns
        ),
        [
            ("busy", MAY_1, "Basic", 1, 2, 7, 0, None, False),
            ("busy", MAY_2, "Basic", 0, 0, 0, 0, "budget, support", True),
            ("busy", None, "Basic", 0, 0, 0, 0, None, False),
            (None, MAY_1, None, 0, 0, 0, 0, None, False),
            ("gone", MAY_1, None, 0, 0, 0, 1, None, False),
        ],
    )


def test_mrr_movements_classifies_every_movement_type(spark, tables):
    subscriptions = make_rows(
        "subscription_id account_id start_date end_date mrr_amount",
        ("s1", "a", day("2024-01-31"), day("2024-05-31"), 100),
        ("s2", "a", day("2024-03-01"), day("2024-04-01"), 50),
        ("s3", "a", day("2024-07-04"), day("2025-01-01"), 20),
        ("s4", "a", day("2024-01-01"), None, -5),
    )
    raw = RawTables(spark, tables(subscriptions=subscriptions))
    movements = mrr_movements_fct(raw.subscriptions, day("2024-08-31"))
    assert [
        (row.month.month, row.mrr, row.movement)
        for row in movements.orderBy("month").collect()
    ] == [
        (1, 100, "new"),
        (2, 100, "flat"),
        (3, 150, "expansion"),
        (4, 100, "contraction"),
        (5, 0, "churn"),
        (7, 20, "reactivation"),
        (8, 20, "flat"),
    ]


@pytest.mark.parametrize("name", ["churn_events_fct", "account_activity_fct"])
def test_output_is_independent_of_input_order_and_partitioning(spark, awkward, name):
    models = ModelRegistry(spark, awkward)
    source_tables = [
        table
        for model in MODELS.values()
        for table in model.reads
        if table not in MODELS
    ]
    repartitioned = {table: models[table].repartition(7) for table in source_tables}
    assert_same_rows(ModelRegistry(spark, repartitioned)[name], models[name].collect())
