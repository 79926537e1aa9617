"""Check that snapshot histories converge to the same result regardless of extract order and batching."""

from __future__ import annotations

import pytest

from holdfast.plans.snapshots import (
    account_snapshot_history,
    subscription_snapshot_history,
)
from holdfast.sources.warehouse import SNAPSHOTS, Warehouse
from tests.awkward import EXTRACT_DATES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_rows,
    crash_before_publish,
)

HISTORY_JOBS = {
    "accounts": account_snapshot_history,
    "subscriptions": subscription_snapshot_history,
}


@pytest.fixture
def extracts_of(tables, awkward_rows):
    def build_source(*extract_dates) -> str:
        extracts = {
            name: [
                row
                for row in awkward_rows[name]
                if row["extract_date"] in extract_dates
            ]
            for name in ("account_extracts", "subscription_extracts")
        }
        return tables(**extracts)

    return build_source


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_incremental_load_recovers_from_crash_and_is_idempotent(
    spark, awkward, extracts_of, warehouse, name
):
    job, (*earlier_dates, last_date) = HISTORY_JOBS[name], EXTRACT_DATES
    for extract_date in earlier_dates:
        job(spark, extracts_of(extract_date), warehouse)
    with crash_before_publish(f"snapshots/{name}"):
        job(spark, extracts_of(last_date), warehouse)
    assert_matches_sql(
        job(spark, extracts_of(last_date), warehouse), job.__name__, awkward
    )

    paths_before = Warehouse(spark, warehouse).table(SNAPSHOTS, name).paths()
    job(spark, awkward, warehouse)
    assert Warehouse(spark, warehouse).table(SNAPSHOTS, name).paths() == paths_before


@pytest.mark.parametrize("name", HISTORY_JOBS)
def test_late_extract_rebuilds_history_or_is_rejected(
    spark, awkward, extracts_of, warehouse, name
):
    job, (first_date, late_date, *other_dates) = HISTORY_JOBS[name], EXTRACT_DATES
    job(spark, extracts_of(first_date, *other_dates), warehouse)
    with pytest.raises(ValueError, match="is late"):
        job(spark, extracts_of(late_date), warehouse)
    assert_matches_sql(job(spark, awkward, warehouse), job.__name__, awkward)


def test_missing_record_expires_subscription_but_not_account(spark, tables):
    first_date, second_date, third_date, _ = EXTRACT_DATES
    extract_rows = [("x", first_date), ("other", second_date), ("x", third_date)]
    source = tables(
        account_extracts=make_rows("account_id extract_date", *extract_rows),
        subscription_extracts=make_rows("subscription_id extract_date", *extract_rows),
    )
    accounts = account_snapshot_history(spark, source).filter("account_id = 'x'")
    subscriptions = subscription_snapshot_history(spark, source).filter(
        "subscription_id = 'x'"
    )
    assert_same_rows(accounts.select("valid_from", "valid_to"), [(first_date, None)])
    assert_same_rows(
        subscriptions.select("valid_from", "valid_to"),
        [(first_date, second_date), (third_date, None)],
    )
