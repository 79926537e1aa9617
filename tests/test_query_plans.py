"""Check physical plans for scalability problems that results on small tables would not reveal."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.jobs import JOBS
from holdfast.models.graph import MODELS, ModelRegistry
from holdfast.operators.skew import HOT_KEY_ROWS_SETTING, SALT_COLUMN
from holdfast.session import session_settings
from holdfast.sources.warehouse import ANALYTICS, MONTHLY_TABLES, Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    assert_scalable_plan,
    day,
    explain_plan,
    make_rows,
    shuffles_of_writes,
    written_plans,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def operators(plan: str, name: str) -> list[str]:
    """Return the detail section of each plan operator with the given name."""
    return re.findall(
        rf"^\(\d+\) {name}\b.*?\n\n", plan, flags=re.MULTILINE | re.DOTALL
    )


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        scan for scan in operators(plan, "Scan parquet") if f"{table}.parquet" in scan
    ]


@pytest.fixture
def without_hot_keys(spark):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1000000"}):
        yield


def test_models_avoid_cartesian_joins_and_python_udfs(spark, awkward):
    models = ModelRegistry(spark, awkward)
    for name in MODELS:
        assert_scalable_plan(models[name])
        assert "SinglePartition" not in explain_plan(models[name])


def test_activity_table_scans_each_source_once_with_pruning_and_pushdown(
    spark, awkward, without_hot_keys
):
    plan = explain_plan(ModelRegistry(spark, awkward)["account_activity_fct"])
    assert len(operators(plan, "Scan parquet")) == 5
    assert (
        "ReadSchema: struct<subscription_id:string,account_id:string>"
        in find_table_scans(plan, "subscriptions")[0]
    )
    assert "usage_id" not in find_table_scans(plan, "feature_usage")[0]
    assert re.search(
        r"PushedFilters: .*EqualTo\(is_reactivation",
        find_table_scans(plan, "churn_events")[0],
    )
    assert len(operators(plan, "Exchange")) == 6


def test_hot_keys_add_no_scans_or_shuffles_to_activity_table(spark, awkward):
    plan = explain_plan(ModelRegistry(spark, awkward)["account_activity_fct"])
    assert SALT_COLUMN in plan
    assert len(operators(plan, "Scan parquet")) == 5
    assert "usage_id" not in find_table_scans(plan, "feature_usage")[0]
    assert len(operators(plan, "Exchange")) == 6
    assert sum("usage" in exchange for exchange in operators(plan, "Exchange")) == 2


def test_hot_account_is_distributed_across_all_partitions(spark, tables):
    # No single subscription is a hot key; the skew appears only at the account level.
    usage_dates = [day("2024-01-01") + timedelta(offset) for offset in range(60)]
    source = tables(
        accounts=make_rows("account_id", ["giant"]),
        subscriptions=make_rows(
            "subscription_id account_id",
            *[(str(date), "giant") for date in usage_dates],
        ),
        feature_usage=make_rows(
            "subscription_id usage_date", *[(str(date), date) for date in usage_dates]
        ),
    )
    activity = ModelRegistry(spark, source)["account_activity_fct"]
    assert [
        size for _, size in activity.groupBy(F.spark_partition_id()).count().collect()
    ] == [20, 20, 20]


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("account_activity_fct", 1),
        ("churn_training_table", 1),
        ("warehouse_data_tests", 2),
        ("warehouse_full_refresh", 2),
        ("mart_reconciliation", 3),
        ("model_test_failures", 3),
        ("data_test_results", 4),
    ],
)
def test_usage_is_scanned_at_most_once_per_dependent_model(spark, awkward, job, most):
    with written_plans() as plans:
        plans.append(explain_plan(JOBS[job](spark, awkward)))
    unsampled_plans = [plan for plan in plans if not operators(plan, "Sample")]
    assert len(plans) - len(unsampled_plans) <= 1
    assert (
        1
        <= sum(len(find_table_scans(plan, "feature_usage")) for plan in unsampled_plans)
        <= most
    )


@pytest.mark.parametrize(("name", "column"), MONTHLY_TABLES.items())
def test_daily_table_can_be_read_by_month_partition(
    spark, awkward, warehouse, name, column
):
    expected = JOBS[name](spark, awkward, warehouse).filter(
        F.trunc(column, "month") == day("2024-11-01")
    )
    november_partition = (
        Warehouse(spark, warehouse).table(ANALYTICS, name).read(["202411"])
    )
    assert not november_partition.isEmpty()
    assert_same_rows(november_partition, expected.collect())


def test_data_test_suite_runs_in_single_pass_without_joins(spark, awkward):
    plan = explain_plan(JOBS["staging_data_tests"](spark, awkward))
    assert len(operators(plan, "Scan parquet")) == 5
    assert len(operators(plan, "Exchange")) == 2
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    ["feature_usage_delivery_upsert", "stream_usage_ingest", "stream_account_activity"],
)
def test_wide_shuffle_writes_one_file_per_month_partition(
    spark, awkward, warehouse, monkeypatch, job
):
    monkeypatch.setattr("holdfast.operators.merges.MAX_SCATTERED_WRITERS", 2)
    assert_matches_sql(JOBS[job](spark, awkward, warehouse), job, awkward)
    partition_dirs = Path(warehouse).glob("*/*/data/*/part=*")
    assert {
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    } == {1}


def test_keep_latest_applies_partial_window_limit_before_shuffle(spark, awkward):
    limits = operators(
        explain_plan(JOBS["feature_usage_dedupe_latest"](spark, awkward)),
        "WindowGroupLimit",
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (
            "usage_decline_watchlist",
            "feature_usage",
            "GreaterThan(usage_date,2024-11-01)",
        ),
        ("beta_adoption_monthly", "feature_usage", "EqualTo(is_beta_feature,true)"),
        (
            "subscription_change_set",
            "subscription_extracts",
            "EqualTo(extract_date,2024-12-01)",
        ),
        ("mrr_arr_summary", "subscriptions", "IsNull(end_date)"),
    ],
)
def test_filters_are_pushed_down_to_scans(spark, awkward, job, table, pushed):
    scans = find_table_scans(explain_plan(JOBS[job](spark, awkward)), table)
    assert scans and all(pushed in scan for scan in scans)


def test_deduplication_shuffles_only_candidate_duplicates(spark, tables, warehouse):
    usage = [(f"u{i}", day("2024-05-01"), "x" * 1_000) for i in range(2_000)]
    latest = [("u0", day("2024-05-02"), "search"), (None, day("2024-05-02"), "search")]
    duplicates = [usage[1], (None, None, "search"), *latest]
    models = ModelRegistry(
        spark,
        tables(
            feature_usage=make_rows(
                "usage_id usage_date feature_name", *usage, *duplicates
            )
        ),
    )
    with shuffles_of_writes() as shuffle_sizes:
        models.deduplicate("feature_usage", Warehouse(spark, warehouse))
    assert_same_rows(
        models["feature_usage"].select("usage_id", "usage_date", "feature_name"),
        [*usage[1:], *latest],
    )
    assert 0 < sum(shuffle_sizes) < 200 * len(usage)
