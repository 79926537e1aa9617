"""Tests for how each kind of data test counts failures."""

from __future__ import annotations

from collections import Counter

import pytest

from holdfast.models.graph import MODELS
from holdfast.quality.data_tests import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    DataTest,
    find_failing_values,
    foreign_key_tests,
    primary_key_tests,
    run_tests,
)
from holdfast.quality.suites import get_declared_tests
from holdfast.sources.literals import literal_rows
from tests.helpers import assert_same_rows

TESTS = [
    *primary_key_tests("child", "id"),
    *foreign_key_tests("child", "parent_id", "parent", "id"),
    DataTest(NOT_NULL, "child", "note", severity=WARN),
    *primary_key_tests("nothing", "id"),
]


@pytest.fixture
def models(spark):
    child_rows = [
        (1, 7, "a"),
        (1, 7, "a"),
        (1, 9, None),
        (2, 9, "a"),
        (None, None, "a"),
        (None, 9, "a"),
    ]
    return {
        "child": literal_rows(spark, child_rows, "id int, parent_id int, note string"),
        "parent": literal_rows(spark, [(7,), (7,), (8,), (None,)], "id bigint"),
        "nothing": literal_rows(spark, [], "id int"),
    }


def test_unique_counts_duplicated_values_and_other_tests_count_rows(models):
    assert_same_rows(
        run_tests(models, TESTS).select("test_name", "failures", "status"),
        [
            ("unique_child_id", 1, "fail"),
            ("not_null_child_id", 2, "fail"),
            ("not_null_child_parent_id", 1, "fail"),
            ("relationships_child_parent_id", 3, "fail"),
            ("not_null_child_note", 1, "warn"),
            ("unique_nothing_id", 0, "pass"),
            ("not_null_nothing_id", 0, "pass"),
        ],
    )


def test_reports_failing_values_with_row_counts(models):
    assert_same_rows(
        find_failing_values(models, TESTS).select("test_name", "value", "row_count"),
        [
            ("unique_child_id", "1", 3),
            ("not_null_child_id", None, 2),
            ("not_null_child_parent_id", None, 1),
            ("relationships_child_parent_id", "9", 3),
            ("not_null_child_note", None, 1),
        ],
    )


def test_every_model_has_one_uniqueness_test():
    tests = get_declared_tests(MODELS)
    assert Counter(test.kind for test in tests) == {
        UNIQUE: 17,
        NOT_NULL: 27,
        RELATIONSHIPS: 7,
    }
    assert {test.model for test in tests if test.kind == UNIQUE} == set(MODELS)


def test_rejects_invalid_test_declarations(models):
    with pytest.raises(ValueError, match="Unknown kind"):
        DataTest("positive", "child", "id")
    with pytest.raises(ValueError, match="need a parent"):
        DataTest(RELATIONSHIPS, "child", "id")
    with pytest.raises(ValueError, match="only one test"):
        run_tests(models, TESTS * 2)
    with pytest.raises(ValueError, match="No data test is named typo"):
        get_declared_tests(MODELS, warn_only=["typo"])
