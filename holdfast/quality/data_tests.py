"""Declarative tests for model keys: uniqueness, not-null and referential integrity.

All tests share one scan per model and one shuffle. Tested values are aggregated together with their parent
keys, which avoids joins and lets partial aggregation reduce a hot key to one row per task.
Materialized models are cheap to rescan, so their unique keys are prefiltered to duplicate candidates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, indicator, total
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import stack, union_all
from holdfast.operators.sieves import split_duplicate_candidates
from holdfast.operators.skew import fits_in_memory
from holdfast.session import run_concurrently
from holdfast.sources.literals import literal_rows
from holdfast.sources.scratch import materialize

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"

# Severities and statuses. Failures of a test with severity WARN are reported but do not block the build.
ERROR, WARN = "error", "warn"
PASS, FAIL = "pass", "fail"

_TEST_SCHEMA = "test_name string, model string, column_name string, test string"
RESULT_SCHEMA = f"{_TEST_SCHEMA}, failures bigint, status string"


@dataclass(frozen=True)
class DataTest:
    """A constraint on one model column. ``parent`` is the (model, column) that a relationships test references."""

    kind: str
    model: str
    column: str
    parent: tuple[str, str] | None = None
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.kind not in (UNIQUE, NOT_NULL, RELATIONSHIPS) or self.severity not in (
            ERROR,
            WARN,
        ):
            raise ValueError(f"Unknown kind or severity in {self}")
        if (self.kind == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError(
                f"Relationships tests, and only they, need a parent: {self}"
            )

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"

    @property
    def target(self) -> tuple[str, str]:
        return self.model, self.column


def primary_key_tests(model: str, column: str) -> list[DataTest]:
    return [DataTest(UNIQUE, model, column), DataTest(NOT_NULL, model, column)]


def foreign_key_tests(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> list[DataTest]:
    parent_key = (parent, parent_column or column)
    return [
        DataTest(NOT_NULL, model, column),
        DataTest(RELATIONSHIPS, model, column, parent_key),
    ]


def status_from_failures(failures: Column, only_warns: Column | bool) -> Column:
    return F.when(failures == 0, PASS).when(F.lit(only_warns), WARN).otherwise(FAIL)


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest], stored: bool = False
) -> DataFrame:
    """Return one row per test with its failure count and status. A failure never stops other tests.

    Failures are counted as duplicated non-null values (unique), rows with a null value (not_null), or rows
    whose non-null value is missing from the parent (relationships). Set ``stored`` when the models are
    materialized to reduce the shuffle size.
    """
    failing_values = find_failing_values(models, tests, stored)
    test_metadata = [(test.name, test.model, test.column, test.kind) for test in tests]
    declared_tests = literal_rows(
        failing_values.sparkSession, test_metadata, _TEST_SCHEMA
    )
    failures = F.when(F.col("test") == UNIQUE, 1).otherwise(F.col("row_count"))
    is_warn_only = F.col("test_name").isin(
        [test.name for test in tests if test.severity == WARN]
    )
    return (
        union_all([declared_tests, failing_values.withColumn("failures", failures)])
        .groupBy(declared_tests.columns)
        .agg(total("failures").alias("failures"))
        .withColumn("status", status_from_failures(F.col("failures"), is_warn_only))
    )


def find_failing_values(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest], stored: bool = False
) -> DataFrame:
    """Return one row per test and failing ``value`` (cast to string), with its row count."""
    if len({test.name for test in tests}) < len(tests):
        raise ValueError("A column can have only one test of each kind.")
    # Shuffled rows identify their column by its index in this list rather than by name.
    targets = list(dict.fromkeys(test.target for test in tests))
    is_null = F.isnull("value")
    failure_conditions = {
        UNIQUE: ~is_null & (F.col("row_count") > 1),
        NOT_NULL: is_null & (F.col("row_count") > 0),
        RELATIONSHIPS: ~is_null & ~F.col("in_parent"),
    }

    def has_test(kind: str) -> Column:
        return F.col("target").isin(
            [targets.index(test.target) for test in tests if test.kind == kind]
        )

    failed_kinds = [
        F.when(has_test(kind) & condition, kind)
        for kind, condition in failure_conditions.items()
    ]
    model, column = (F.get(F.lit(list(names)), "target") for names in zip(*targets))
    return (
        _count_values(models, tests, targets, stored)
        .filter(F.coalesce(*failed_kinds).isNotNull())
        .withColumn("test", F.explode(F.array(*failed_kinds)))
        .filter(F.col("test").isNotNull())
        .select(
            *alias_columns(
                test_name=F.concat_ws("_", "test", model, column),
                model=model,
                column_name=column,
            ),
            "test",
            "value",
            "row_count",
        )
    )


def find_failing_accounts(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Break down the results of ``find_failing_values`` by ``account_id`` (null for models without that column).

    The required columns are materialized first, so each model is computed once even though it is read twice.
    """
    columns_by_model = defaultdict(set)
    for model, column in [
        target for test in tests for target in (test.target, test.parent) if target
    ]:
        columns_by_model[model].add(column)

    def store(model: str) -> DataFrame:
        account_id = (
            F.col("account_id")
            if "account_id" in models[model].columns
            else F.lit(None).cast("string")
        )
        return materialize(
            models[model].select(*columns_by_model[model], account_id.alias("owner")),
            model,
        )

    stored = dict(
        zip(
            columns_by_model,
            run_concurrently(
                models[tests[0].model].sparkSession, store, columns_by_model
            ),
        )
    )
    unpivoted_values = union_all(
        stored[model].select(
            stack({"model": model, "column_name": n, "value": F.col(n)} for n in names),
            "owner",
        )
        for model, names in columns_by_model.items()
    )
    # Use a struct join key so that null values match.
    join_key = F.struct(
        "model", "column_name", F.col("value").cast("string").alias("value")
    ).alias("key")
    failing_values = (
        find_failing_values(stored, tests)
        .groupBy(join_key)
        .agg(F.collect_list("test").alias("tests"))
    )
    failure_counts = (
        lookup_join(
            unpivoted_values.select(join_key, "owner"),
            materialize(failing_values, "failing-values"),
            "key",
        )
        .select("key.*", "owner", F.explode("tests").alias("test"))
        .groupBy(
            "model",
            "column_name",
            "test",
            *alias_columns(failing_value=F.col("value"), account_id=F.col("owner")),
        )
        .agg(F.count("*").alias("row_count"))
    )
    return failure_counts.select(
        F.concat_ws("_", "test", "model", "column_name").alias("test_name"), "*"
    )


def _count_values(
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    targets: list[tuple[str, str]],
    stored: bool,
) -> DataFrame:
    """Compute ``row_count`` and the ``in_parent`` flag for each tested column and value."""
    projections, candidate_dfs = defaultdict(list), []

    def add_projection(
        model: str,
        column: str,
        target_index: int,
        row_count: Column | int,
        in_parent: bool,
    ) -> None:
        value = F.col(column).cast("string")
        projection = {
            "target": target_index,
            "value": value,
            "row_count": row_count,
            "in_parent": in_parent,
        }
        projections[model].append(projection)

    for i, (model, column) in enumerate(targets):
        kinds = {test.kind for test in tests if test.target == (model, column)}
        use_prefilter = (
            stored
            and kinds - {NOT_NULL} == {UNIQUE}
            and not fits_in_memory(models[model])
        )
        if use_prefilter:
            values = (
                models[model]
                .select(F.col(column).cast("string").alias("value"))
                .filter("value IS NOT NULL")
            )
            candidates, _ = split_duplicate_candidates(values, "value")
            candidate_dfs.append(
                candidates.selectExpr(
                    f"{i} AS target", "value", "1 AS row_count", "false AS in_parent"
                )
            )
        count_nulls_only = use_prefilter or kinds == {NOT_NULL}
        add_projection(
            model,
            column,
            i,
            indicator(F.isnull(column)) if count_nulls_only else 1,
            in_parent=False,
        )
    for test in tests:
        if test.parent:
            add_projection(
                *test.parent, targets.index(test.target), row_count=0, in_parent=True
            )
    return (
        union_all(
            [
                *(
                    models[model].select(stack(records))
                    for model, records in projections.items()
                ),
                *candidate_dfs,
            ]
        )
        .filter("row_count > 0 OR in_parent")
        .groupBy("target", "value")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"), in_parent=F.bool_or("in_parent")
            )
        )
    )
