"""Data test definitions for all models, and the jobs that run them for each layer."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.graph import MODELS, ModelRegistry, get_layer_models
from holdfast.quality.data_tests import (
    NOT_NULL,
    WARN,
    DataTest,
    find_failing_accounts,
    find_failing_values,
    foreign_key_tests,
    primary_key_tests,
    run_tests,
)
from holdfast.session import run_concurrently
from holdfast.sources.raw import Source
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import ANALYTICS, INTERMEDIATE, STAGING

DATA_TESTS = (
    *primary_key_tests("stg_accounts", "account_id"),
    *primary_key_tests("stg_subscriptions", "subscription_id"),
    *foreign_key_tests("stg_subscriptions", "account_id", "stg_accounts"),
    *primary_key_tests("stg_feature_usage", "feature_usage_pk"),
    DataTest(NOT_NULL, "stg_feature_usage", "usage_id"),
    *foreign_key_tests("stg_feature_usage", "subscription_id", "stg_subscriptions"),
    *primary_key_tests("stg_support_tickets", "ticket_id"),
    *foreign_key_tests("stg_support_tickets", "account_id", "stg_accounts"),
    *primary_key_tests("stg_churn_events", "churn_event_id"),
    *foreign_key_tests("stg_churn_events", "account_id", "stg_accounts"),
    *primary_key_tests("int_subscription_accounts", "account_subscription_pk"),
    DataTest(NOT_NULL, "int_subscription_accounts", "account_id"),
    DataTest(NOT_NULL, "int_subscription_accounts", "subscription_id"),
    *primary_key_tests("int_features", "feature_pk"),
    *primary_key_tests(
        "int_subscription_feature_usage", "subscription_feature_usage_pk"
    ),
    *foreign_key_tests(
        "int_subscription_feature_usage", "subscription_id", "stg_subscriptions"
    ),
    *foreign_key_tests(
        "int_subscription_feature_usage", "feature_fk", "int_features", "feature_pk"
    ),
    *primary_key_tests("int_account_support_tickets", "account_id"),
    *primary_key_tests("int_account_churn_events", "account_id"),
    *primary_key_tests("account_dim", "account_id"),
    *primary_key_tests("subscription_dim", "subscription_id"),
    *primary_key_tests("revenue_fct", "subscription_id"),
    *primary_key_tests("churn_events_fct", "account_id"),
    *primary_key_tests("support_tickets_fct", "account_id"),
    *primary_key_tests("feature_usage_fct", "subscription_feature_usage_pk"),
    *primary_key_tests("account_activity_fct", "account_date_pk"),
    *foreign_key_tests("account_activity_fct", "account_id", "account_dim"),
)


def get_declared_tests(
    models: Collection[str], warn_only: Collection[str] = ()
) -> list[DataTest]:
    """Return the tests for ``models``, downgrading those named in ``warn_only`` to WARN severity."""
    if unknown_tests := set(warn_only) - {test.name for test in DATA_TESTS}:
        raise ValueError(f"No data test is named {', '.join(sorted(unknown_tests))}")
    tests = [test for test in DATA_TESTS if test.model in models]
    return [
        replace(test, severity=WARN) if test.name in warn_only else test
        for test in tests
    ]


def staging_data_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test the primary and foreign keys of the five staging models."""
    return run_tests(
        ModelRegistry(spark, source), get_declared_tests(get_layer_models(STAGING))
    )


def intermediate_data_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Build the five intermediate models and test their primary and foreign keys."""
    return run_tests(
        ModelRegistry(spark, source), get_declared_tests(get_layer_models(INTERMEDIATE))
    )


def warehouse_data_tests(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Test the keys of the seven analytics tables, read from ``warehouse`` if given or built from the source."""
    return run_tests(
        ModelRegistry(spark, source).stored_in(warehouse),
        get_declared_tests(get_layer_models(ANALYTICS)),
    )


def data_test_results(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    warn_only: Collection[str] = (),
) -> DataFrame:
    """Run the tests for all three layers together to report every failure that would block a test-gated build.

    Analytics tables are read from ``warehouse`` if given, and otherwise built from the source.
    """
    return run_tests(
        _materialize_shared_models(spark, source, warehouse),
        get_declared_tests(MODELS, warn_only),
    )


def staging_test_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return every value that fails a staging test, with its row count, for reporting upstream."""
    return find_failing_values(
        ModelRegistry(spark, source), get_declared_tests(get_layer_models(STAGING))
    )


def model_test_failures(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Return the failing values and affected accounts for tests in the intermediate and analytics layers."""
    tests = get_declared_tests(
        [*get_layer_models(INTERMEDIATE), *get_layer_models(ANALYTICS)]
    )
    return find_failing_accounts(
        _materialize_shared_models(spark, source, warehouse), tests
    )


def _materialize_shared_models(
    spark: SparkSession, source: Source, warehouse: str | None
) -> ModelRegistry:
    """Return the registry, materializing intermediate models that are both tested and used to build other tables."""
    models = ModelRegistry(spark, source).stored_in(warehouse)
    if not warehouse:
        dependencies = {
            name
            for table in get_layer_models(ANALYTICS)
            for name in MODELS[table].reads
        }
        shared = [
            name for name in get_layer_models(INTERMEDIATE) if name in dependencies
        ]
        models.update(
            zip(
                shared,
                run_concurrently(
                    spark, lambda name: materialize(models[name], name), shared
                ),
            )
        )
    return models
