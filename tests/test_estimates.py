"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from holdfast.reports.estimates import (
    DURATION_QUANTILES,
    approx_feature_reach,
    approx_rolling_active_accounts,
    approx_usage_duration_percentiles,
)
from tests.helpers import index_by, connect_duckdb, run_reference_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def source(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    """Assert that all estimates are within 15% (or 3) of the exact count, and at least 95% are within 5% (or 2)."""
    assert all(
        abs(estimate - exact) <= max(3, 0.15 * exact) for estimate, exact in pairs
    )
    num_within_tolerance = sum(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    )
    assert num_within_tolerance >= 0.95 * len(pairs)


def test_feature_reach(spark, source):
    estimated = sorted(approx_feature_reach(spark, source).collect())
    exact = sorted(run_reference_sql("feature_reach", source))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close_counts(
        [(row.approx_accounts, expected[3]) for row, expected in zip(estimated, exact)]
    )


def test_rolling_active_accounts(spark, source):
    estimated = index_by("activity_date", approx_rolling_active_accounts(spark, source))
    exact = run_reference_sql("rolling_active_accounts", source)
    assert set(estimated) == {day for day, *_ in exact}
    assert_close_counts([(estimated[day].approx_wau, wau) for day, _, wau, _ in exact])
    assert_close_counts([(estimated[day].approx_mau, mau) for day, _, _, mau in exact])


def test_duration_percentiles(spark, source):
    estimated = index_by(
        "feature_name", approx_usage_duration_percentiles(spark, source)
    )
    with connect_duckdb(source) as connection:
        exact = connection.sql(
            "SELECT feature_name, list_sort(list(usage_duration_secs)) FROM feature_usage "
            "WHERE feature_name IS NOT NULL AND usage_duration_secs IS NOT NULL GROUP BY 1"
        ).fetchall()
    assert {name: row.events for name, row in estimated.items()} == {
        name: len(durations) for name, durations in exact
    }
    for name, durations in exact:
        for column, quantile in DURATION_QUANTILES.items():
            value = estimated[name][column]
            assert value in durations
            assert bisect_right(durations, value) >= (quantile - 0.005) * len(durations)
            assert bisect_left(durations, value) <= (quantile + 0.005) * len(durations)
