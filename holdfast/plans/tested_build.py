"""Test-gated build: when a model fails its tests, all downstream models are skipped."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import total
from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.models.graph import MODELS, ModelRegistry, get_upstream_models
from holdfast.models.staging import DEDUP_ORDER_COLUMNS
from holdfast.plans.refresh import CONTROL_COLUMNS, publish
from holdfast.quality.data_tests import FAIL, RESULT_SCHEMA, UNIQUE, run_tests
from holdfast.quality.suites import DATA_TESTS, get_declared_tests
from holdfast.session import run_concurrently
from holdfast.sources.literals import literal_rows
from holdfast.sources.raw import Source
from holdfast.sources.scratch import Store, workspace
from holdfast.sources.warehouse import (
    AUDIT,
    COMPACT_CODEC,
    INTERMEDIATE,
    STAGING,
    Warehouse,
)

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"

# Tests that check for null or orphaned keys.
KEY_TESTS = tuple(test.name for test in DATA_TESTS if test.kind != UNIQUE)

_STATUS_SCHEMA = "model string, layer string, status string, failed_tests bigint"
_REPAIR_SCHEMA = "model string, status string, failures bigint, row_count bigint, removed_rows bigint, control_total bigint"

# Test results for each built model, keyed by model name.
ResultsByModel = dict[str, list[Row]]


def warehouse_tested_build(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    warn_only: Collection[str] = (),
    deduplicate: bool = False,
    warn_on_keys: bool = False,
) -> DataFrame:
    """Build and test the models in dependency order, skipping any with a failed or skipped upstream model.

    Skipped tables keep their previous version. Tests named in ``warn_only`` are non-blocking, as are the null
    and orphaned key tests when ``warn_on_keys`` is set. ``deduplicate`` stages one row per usage id and ticket
    id without modifying the raw tables. Returns one status per model. The audit layer stores the statuses in
    ``build_status`` and the individual test results in ``test_results``.
    """
    store = Warehouse(spark, warehouse)
    warn_only_tests = [*warn_only, *(KEY_TESTS if warn_on_keys else ())]
    with workspace(COMPACT_CODEC) as scratch:
        _build_and_test_models(
            ModelRegistry(spark, source, as_of),
            store,
            scratch,
            warn_only_tests,
            deduplicate,
        )
    return store.table(AUDIT, "build_status").read()


def warehouse_repaired_build(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the test-gated build with deduplication and non-blocking key tests, and report the effect per model."""
    models = ModelRegistry(spark, source, as_of)
    with workspace(COMPACT_CODEC) as scratch:
        results_by_model = _build_and_test_models(
            models, Warehouse(spark, warehouse), scratch, KEY_TESTS, deduplicate=True
        )

        def summarize_model(name: str) -> tuple:
            if name not in results_by_model:
                return name, SKIPPED, None, None, None, None
            failures = sum(result.failures for result in results_by_model[name])
            status = (
                FAILED
                if _count_failed_tests(results_by_model, name)
                else WARNED if failures else PASSED
            )
            control_agg = (
                total(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
            )
            row_count, control_total = (
                models[name].agg(F.count("*"), control_agg).first()
            )
            raw_count = (
                models.raw.table(*MODELS[name].reads).count()
                if MODELS[name].layer == STAGING
                else row_count
            )
            return (
                name,
                status,
                failures,
                row_count,
                raw_count - row_count,
                control_total,
            )

        return literal_rows(
            spark, run_concurrently(spark, summarize_model, MODELS), _REPAIR_SCHEMA
        )


def _build_and_test_models(
    models: ModelRegistry,
    store: Warehouse,
    scratch: Store,
    warn_only: Collection[str],
    deduplicate: bool,
) -> ResultsByModel:
    """Build each model once, materializing intermediate models in ``scratch`` for tests and downstream tables."""
    spark = store.spark
    tests = get_declared_tests(MODELS, warn_only)
    results_by_model = {}
    if deduplicate:
        run_concurrently(
            spark, lambda table: models.deduplicate(table, store), DEDUP_ORDER_COLUMNS
        )
    while ready := _get_ready_models(results_by_model):
        intermediate = [name for name in ready if MODELS[name].layer == INTERMEDIATE]
        models.update(
            zip(
                intermediate,
                run_concurrently(
                    spark, lambda name: scratch(models[name], name), intermediate
                ),
            )
        )
        publish(models, ready, store)
        results = run_tests(
            models, [test for test in tests if test.model in ready], stored=True
        ).collect()
        results_by_model.update(
            {
                name: [result for result in results if result.model == name]
                for name in ready
            }
        )

    results = [
        result
        for model_results in results_by_model.values()
        for result in model_results
    ]
    failed_test_counts = {
        name: _count_failed_tests(results_by_model, name) for name in MODELS
    }
    statuses = [
        (name, MODELS[name].layer, _model_status(count), count)
        for name, count in failed_test_counts.items()
    ]
    store.table(AUDIT, "test_results").replace(
        literal_rows(spark, results, RESULT_SCHEMA)
    )
    store.table(AUDIT, "build_status").replace(
        literal_rows(spark, statuses, _STATUS_SCHEMA)
    )
    return results_by_model


def _count_failed_tests(results_by_model: ResultsByModel, name: str) -> int | None:
    return (
        sum(result.status == FAIL for result in results_by_model[name])
        if name in results_by_model
        else None
    )


def _get_ready_models(results_by_model: ResultsByModel) -> list[str]:
    """Return the untested models whose upstream models have all passed."""
    untested = [name for name in MODELS if name not in results_by_model]
    return [
        name
        for name in untested
        if all(
            _count_failed_tests(results_by_model, upstream) == 0
            for upstream in get_upstream_models(name)
        )
    ]


def _model_status(failed_tests: int | None) -> str:
    if failed_tests is None:
        return SKIPPED
    return FAILED if failed_tests else PASSED
