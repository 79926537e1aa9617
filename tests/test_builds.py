"""Tests for the published output and crash recovery of warehouse builds."""

from __future__ import annotations

import pytest
from holdfast.plans.monthly_close import warehouse_monthly_close
from holdfast.plans.refresh import staging_views_refresh, warehouse_full_refresh
from holdfast.plans.tables import account_dim
from holdfast.plans.tested_build import warehouse_tested_build
from holdfast.quality.audits import mart_reconciliation
from holdfast.quality.suites import warehouse_data_tests
from holdfast.session import session_settings
from holdfast.sources.views import CATALOG_SETTING
from holdfast.sources.warehouse import AUDIT, Warehouse
from tests.helpers import (
    assert_same_rows,
    index_by,
    day,
    make_csv_lines,
    make_rows,
    crash_before_publish,
)

VALID_TABLES = {
    "accounts": make_rows("account_id", ["a1"]),
    "subscriptions": make_rows("subscription_id account_id", ("s1", "a1")),
    "feature_usage": make_rows(
        "usage_id subscription_id usage_date feature_name",
        ("u1", "s1", day("2024-05-01"), "search"),
    ),
    "support_tickets": make_rows("ticket_id account_id", ("t1", "a1")),
    "churn_events": make_rows("churn_event_id account_id", ("c1", "a1")),
}


@pytest.fixture
def flawed(tables) -> str:
    """Return a source with a duplicate ticket and an account that has no subscription."""
    accounts = make_rows("account_id", ["a1"], ["a2"])
    return tables(
        **{
            **VALID_TABLES,
            "accounts": accounts,
            "support_tickets": VALID_TABLES["support_tickets"] * 2,
        }
    )


def non_passing_statuses(statuses) -> dict[str, str]:
    return {
        name: row.status
        for name, row in index_by("model", statuses).items()
        if row.status != "passed"
    }


def test_warnings_are_recorded_without_blocking_downstream_models(
    spark, flawed, warehouse
):
    warn_only_tests = [
        "unique_stg_support_tickets_ticket_id",
        "not_null_int_subscription_accounts_subscription_id",
    ]
    statuses = warehouse_tested_build(
        spark, flawed, warehouse, warn_only=warn_only_tests
    )
    assert non_passing_statuses(statuses) == {"revenue_fct": "failed"}
    results = Warehouse(spark, warehouse).table(AUDIT, "test_results").read()
    assert set(index_by("test_name", results.filter("status = 'warn'"))) == set(
        warn_only_tests
    )


def test_deduplication_resolves_usage_and_ticket_uniqueness_failures(
    spark, tables, warehouse
):
    corrected = {**VALID_TABLES["feature_usage"][0], "usage_date": day("2024-05-02")}
    duplicates = {
        "feature_usage": [corrected, *VALID_TABLES["feature_usage"]],
        "support_tickets": VALID_TABLES["support_tickets"] * 2,
    }
    source = tables(**{**VALID_TABLES, **duplicates})
    assert (
        non_passing_statuses(warehouse_tested_build(spark, source, warn_on_keys=True))[
            "stg_feature_usage"
        ]
        == "failed"
    )
    with session_settings(spark, {CATALOG_SETTING: "spark_catalog"}):
        assert (
            non_passing_statuses(
                warehouse_tested_build(spark, source, warehouse, deduplicate=True)
            )
            == {}
        )
    assert_same_rows(
        spark.table("staging.stg_feature_usage").select("usage_date"),
        [(day("2024-05-02"),)],
    )


def test_monthly_close_reports_same_change_counts_after_crash_and_rerun(
    spark, tables, warehouse
):
    subscriptions = make_rows(
        "subscription_id account_id start_date mrr_amount",
        ("s1", "a1", day("2024-10-01"), 10),
    )
    delivery = [
        *make_csv_lines("accounts", "accounts.csv", 0, "a2,,,,,,,5,,"),
        *make_csv_lines(
            "feature_usage", "usage.csv", 10, "u1,s1,2025-01-05,search,3,,,", "broken"
        ),
    ]
    source = tables(
        **{**VALID_TABLES, "subscriptions": subscriptions}, csv_lines=delivery
    )
    with crash_before_publish("analytics/revenue_fct"):
        warehouse_monthly_close(spark, source, warehouse)
    # The new account has no subscription. The existing one has a third month of revenue and an updated usage date.
    expected = [
        ("account_dim", 1, 0, 0, 1, 2, 5, 0),
        ("subscription_dim", 0, 0, 0, 1, 1, 10, 0),
        ("revenue_fct", 1, 1, 0, 0, 2, 30, 1),
        ("churn_events_fct", 1, 0, 0, 1, 2, 1, 0),
        ("support_tickets_fct", 1, 0, 0, 1, 2, 1, 0),
        ("feature_usage_fct", 0, 1, 0, 0, 1, 3, 0),
        ("account_activity_fct", 1, 0, 1, 1, 2, 3, 0),
    ]
    for _ in range(2):
        assert_same_rows(warehouse_monthly_close(spark, source, warehouse), expected)
