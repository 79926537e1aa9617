"""Feature values per training task stay bounded regardless of row count and category cardinality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdfast.prediction import churn, classifiers, training
from tests.helpers import day, make_rows

ACCOUNTS, VALUES_PER_TASK = 1_200, 15_000


@pytest.fixture
def many_countries(tables) -> str:
    accounts = [(f"a{i}", f"country {i % 300}") for i in range(ACCOUNTS)]
    subscriptions = [
        (name, day("2024-06-01"), day("2024-07-01") if name != "a0" else None)
        for name, _ in accounts
    ]
    return tables(
        accounts=make_rows("account_id country", *accounts),
        subscriptions=make_rows("account_id start_date end_date", *subscriptions),
    )


@pytest.fixture
def loads(monkeypatch) -> list[float]:
    """Record the value count of each fit's largest partition as a multiple of VALUES_PER_TASK.

    The limit applies to the mean partition size, so the largest partition may exceed it.
    """
    load_ratios = []

    def training_set_spy(*args):
        train_df = training.training_set(*args)
        max_rows = max(
            row_count
            for _, row_count in train_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        load_ratios.append(max_rows * train_df.first().features.size / VALUES_PER_TASK)
        return train_df

    monkeypatch.setattr(training, "VALUES_PER_TASK", VALUES_PER_TASK)
    monkeypatch.setattr(classifiers, "training_set", training_set_spy)
    return load_ratios


def test_boosted_trees_limit_partition_size_for_wide_vectors(
    spark, many_countries, loads
):
    assert churn.churn_model_boosted_trees(spark, many_countries).count() == 5
    assert len(loads) == 1 and max(loads) < 1.6


def test_evaluation_limits_partition_size_for_both_models(spark, many_countries, loads):
    assert [
        row.examples
        for row in churn.churn_model_evaluation(spark, many_countries).collect()
    ] == [5, 5]
    assert len(loads) == 2 and max(loads) < 1.6


def test_risk_ranking_limits_partition_size_for_saved_model(
    spark, many_countries, loads
):
    assert churn.churn_risk_ranking(spark, many_countries).first().account_id == "a0"
    assert len(loads) == 1 and max(loads) < 1.6


def test_feature_importance_limits_partition_size_for_narrower_vectors(
    spark, many_countries, loads
):
    assert churn.churn_feature_importance(spark, many_countries).count() == len(
        churn.FEATURE_GROUPS
    )
    assert len(loads) == 1 and max(loads) < 1.6
