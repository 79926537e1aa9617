"""Check ML model inputs against reference SQL, and their results on held-out months or against NumPy."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.prediction import churn
from holdfast.prediction.churn import (
    DEFAULT_LAST_CUTOFF,
    DEFAULT_TRAIN_THROUGH,
    FEATURE_GROUPS,
)
from holdfast.prediction.examples import (
    EXAMPLE_KEY,
    HORIZON_DAYS,
    build_scoring_examples,
    month_end_examples,
)
from holdfast.prediction.odds import FACTORS, RIDGE_PENALTY, churn_odds_by_factor
from holdfast.prediction.segments import account_usage_segments, usage_profiles
from holdfast.prediction.workload import support_workload_forecast
from holdfast.sources.raw import RawTables
from holdfast.sources.schemas import BUSINESS_TABLES
from holdfast.sources.warehouse import ANALYTICS, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    day,
    make_rows,
    run_reference_sql,
)


def area_under_roc(labels: list[int], scores: list[float]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def labels_after(after_date: date, source: str) -> dict[tuple, int]:
    examples = run_reference_sql("month_end_examples", source)
    return {
        (account_id, cutoff): label
        for account_id, cutoff, label, *_ in examples
        if cutoff > after_date
    }


def raw_tables(spark, source: str) -> dict:
    return {name: RawTables(spark, source).table(name) for name in BUSINESS_TABLES}


def test_examples_match_reference_sql(spark, awkward, as_if_large):
    examples = month_end_examples(RawTables(spark, awkward), DEFAULT_LAST_CUTOFF)
    compared_columns = [
        "label",
        "usage_count",
        "recent_usage_count",
        "tickets",
        "avg_satisfaction_score",
    ]
    assert_matches_sql(
        examples.select(*EXAMPLE_KEY, *compared_columns), "month_end_examples", awkward
    )


def test_scoring_features_match_training_features(spark, awkward):
    raw = RawTables(spark, awkward)
    cutoff = day("2024-02-29")
    scoring_examples = build_scoring_examples(raw, cutoff).drop("mrr")
    training_examples = month_end_examples(raw, DEFAULT_LAST_CUTOFF).filter(
        F.col("cutoff_date") == cutoff
    )
    assert_same_rows(
        scoring_examples, training_examples.select(scoring_examples.columns).collect()
    )


@pytest.mark.parametrize(
    "job", [churn.churn_model_boosted_trees, churn.churn_model_random_forest]
)
def test_models_predict_churn_in_held_out_months(spark, large_sample, job):
    predictions = job(spark, large_sample).collect()
    held_out_labels = labels_after(DEFAULT_TRAIN_THROUGH, large_sample)
    assert len(predictions) == len(held_out_labels)
    assert {
        (row.account_id, row.cutoff_date): row.label for row in predictions
    } == held_out_labels
    probabilities = [row.churn_probability for row in predictions]
    assert 0 <= min(probabilities) < max(probabilities) <= 1
    assert area_under_roc([row.label for row in predictions], probabilities) >= 0.8


def test_model_is_independent_of_held_out_labels_and_input_partitioning(spark, sample):
    tables = {name: df.repartition(3) for name, df in raw_tables(spark, sample).items()}
    label_window_end = DEFAULT_TRAIN_THROUGH + timedelta(HORIZON_DAYS)
    tables["churn_events"] = tables["churn_events"].filter(
        F.col("churn_date") <= label_window_end
    )
    for name in ("accounts", "subscriptions"):
        tables[name] = tables[name].withColumn("churn_flag", F.lit(False))
    without_future, with_future = (
        churn.churn_model_random_forest(spark, source) for source in (tables, sample)
    )
    assert_same_rows(without_future.drop("label"), with_future.drop("label").collect())


def test_evaluation_reports_held_out_metrics(spark, sample):
    predictions = churn.churn_model_random_forest(spark, sample).collect()
    labels = [row.label for row in predictions]
    probabilities = [row.churn_probability for row in predictions]
    metrics = index_by("model", churn.churn_model_evaluation(spark, sample))
    assert {(row.examples, row.cancellations) for row in metrics.values()} == {
        (len(labels), sum(labels))
    }
    forest_metrics = metrics["random_forest"]
    assert forest_metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, probabilities)
    )
    assert forest_metrics.brier_score == pytest.approx(
        np.mean(np.subtract(labels, probabilities) ** 2)
    )
    assert metrics["boosted_trees"].area_under_pr > np.mean(labels)


def test_most_important_feature_separates_classes(spark, large_sample):
    ranked = (
        churn.churn_feature_importance(spark, large_sample)
        .orderBy(F.desc("importance"))
        .collect()
    )
    assert {row.feature: row.feature_group for row in ranked} == FEATURE_GROUPS
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    examples = month_end_examples(RawTables(spark, large_sample), DEFAULT_LAST_CUTOFF)
    labels, values = zip(
        *examples.select("label", ranked[0].feature).fillna(0).collect()
    )
    assert abs(area_under_roc(labels, values) - 0.5) > 0.1


def test_top_risk_quintile_captures_at_least_half_of_churn(spark, large_sample):
    ranked = (
        churn.churn_risk_ranking(spark, large_sample).orderBy("risk_rank").collect()
    )
    labels = {
        key[0]: label
        for key, label in labels_after(day("2024-10-31"), large_sample).items()
    }
    assert [row.risk_rank for row in ranked] == list(range(1, len(labels) + 1))
    assert ranked == sorted(
        ranked, key=lambda row: (-row.churn_probability, row.account_id)
    )
    assert all(row.mrr_at_risk == row.mrr * row.churn_probability for row in ranked)
    assert sum(
        labels[row.account_id] for row in ranked[: len(ranked) // 5]
    ) >= 0.5 * sum(labels.values())


def test_rerun_reuses_saved_model_and_overwrites_only_its_date(
    spark, awkward, warehouse, monkeypatch
):
    october_count = churn.churn_risk_ranking(
        spark, awkward, warehouse, day("2024-10-31")
    ).count()
    november_rows = churn.churn_risk_ranking(spark, awkward, warehouse).collect()
    monkeypatch.setattr(churn, "fit", lambda *_: pytest.fail("trained again"))
    assert_same_rows(churn.churn_risk_ranking(spark, awkward, warehouse), november_rows)
    stored_scores = Warehouse(spark, warehouse).table(ANALYTICS, "churn_risk").read()
    assert stored_scores.count() == october_count + len(november_rows)


def test_scores_customers_without_training_data(spark, tables, warehouse):
    subscriptions = make_rows(
        "subscription_id account_id start_date", ("s", "a", day("2024-11-20"))
    )
    source = tables(
        accounts=make_rows("account_id", ["a"]), subscriptions=subscriptions
    )
    assert_same_rows(
        churn.churn_risk_ranking(spark, source, warehouse), [("a", 0, 0.0, 0.0, 1)]
    )
    assert not Path(warehouse, "models").exists()
    assert (
        churn.churn_model_boosted_trees(spark, source).first().churn_probability < 0.1
    )
    assert {
        row.importance
        for row in churn.churn_feature_importance(spark, source).collect()
    } == {0.0}


def test_trains_on_single_example(spark, tables):
    subscriptions = make_rows(
        "subscription_id account_id start_date", ("s", "a", day("2024-06-20"))
    )
    source = tables(
        accounts=make_rows("account_id country", ("a", "NA")),
        subscriptions=subscriptions,
    )
    assert [
        row.churn_probability
        for row in churn.churn_model_random_forest(spark, source).collect()
    ] == [0.0] * 5


@pytest.mark.parametrize(
    "job", [churn.churn_model_boosted_trees, churn.churn_model_random_forest]
)
def test_models_distinguish_rare_countries_with_adjacent_frequency_ranks(
    spark, tables, job
):
    accounts = [
        (f"{rank}-{i}", f"country {rank}")
        for rank in range(1, 21)
        for i in range(60 - rank)
    ]
    cancellations = [
        (account_id, day("2024-07-10"), False)
        for account_id, country in accounts
        if country == "country 15"
    ]
    source = tables(
        accounts=make_rows("account_id country", *accounts),
        subscriptions=make_rows(
            "account_id start_date",
            *[(account_id, day("2024-06-01")) for account_id, _ in accounts],
        ),
        churn_events=make_rows("account_id churn_date is_reactivation", *cancellations),
    )
    risk = {
        row.account_id: row.churn_probability for row in job(spark, source).collect()
    }
    assert risk["15-0"] > 0.5 and risk["16-0"] < 0.1


@pytest.mark.parametrize("tables_name", ["sample", "awkward"])
def test_odds_match_l2_regularized_logistic_regression(spark, request, tables_name):
    source = request.getfixturevalue(tables_name)
    accounts = np.array(run_reference_sql("churn_factors", source), dtype=float)
    labels = accounts[:, 0]
    design_matrix = np.column_stack([np.ones(len(accounts)), accounts[:, 1:]])
    penalty = np.diag([0] + [2 * RIDGE_PENALTY] * len(FACTORS))
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (probabilities - labels) / len(labels)
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix / len(labels) + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    expected = dict(zip(["intercept", *FACTORS], np.exp(coefficients)))
    assert dict(churn_odds_by_factor(spark, source).collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_odds_are_empty_for_single_class(spark, tables):
    source = tables(
        accounts=make_rows("account_id churn_flag", ("a", True), ("b", None))
    )
    assert churn_odds_by_factor(spark, source).collect() == []


@pytest.mark.parametrize("tables_name", ["sample", "awkward"])
def test_accounts_are_assigned_to_nearest_centroid(spark, request, tables_name):
    source = request.getfixturevalue(tables_name)
    min_events = 20 if tables_name == "sample" else 5
    segments = index_by(
        "account_id", account_usage_segments(spark, source, min_events=min_events)
    )
    profiles = [
        row
        for row in run_reference_sql("usage_profiles", source)
        if row[1] >= min_events
    ]
    assert {account_id: row.events for account_id, row in segments.items()} == {
        row[0]: row[1] for row in profiles
    }

    shares = np.array([profile for *_, profile in profiles])
    assignments = np.array(
        [segments[account_id].segment for account_id, *_ in profiles]
    )
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [shares[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((shares[:, None, :] - centroids) ** 2).sum(axis=2)
    reported_distances = [segments[account_id].distance for account_id, *_ in profiles]
    assert reported_distances == pytest.approx(
        distances[np.arange(len(profiles)), assignments]
    )
    assert reported_distances == pytest.approx(distances.min(axis=1))
    assert sum(reported_distances) <= 0.75 * ((shares - shares.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("profiles", [0, 1, 5, 6])
def test_segment_count_is_distinct_profile_count_capped_at_five(
    spark, tables, profiles
):
    # Most accounts share the first profile, and the others differ from it only slightly.
    export_counts = (
        {f"a{i}": max(0, i - 30) for i in range(30 + profiles)} if profiles else {}
    )
    usage = [
        (account_id, feature)
        for account_id, count in export_counts.items()
        for feature in ["search"] * 13
        + ["share"] * 7
        + ["print"] * 3
        + ["export"] * count
    ]
    source = tables(
        accounts=make_rows("account_id", *zip(export_counts)),
        subscriptions=make_rows(
            "subscription_id account_id", *zip(export_counts, export_counts)
        ),
        feature_usage=make_rows("subscription_id feature_name", *usage),
    )
    segments = account_usage_segments(spark, source).collect()
    assert len(segments) == len(export_counts)
    assert len({row.segment for row in segments}) == min(5, profiles)


def test_profiles_retain_high_cardinality_features_and_stay_sparse(spark, tables):
    account_ids = [f"a{i}" for i in range(600)]
    usage = [
        (account_id, feature)
        for i, account_id in enumerate(account_ids)
        for feature in [f"main {i % 5}"] * 15
        + [f"typo {i} {typo}" for typo in range(5)]
    ]
    source = tables(
        accounts=make_rows("account_id", *zip(account_ids)),
        subscriptions=make_rows(
            "subscription_id account_id", *zip(account_ids, account_ids)
        ),
        feature_usage=make_rows("subscription_id feature_name", *usage),
    )
    profiles = usage_profiles(RawTables(spark, source), 20).collect()
    assert {(row.features.size, len(row.features.indices)) for row in profiles} == {
        (3005, 6)
    }
    segments = account_usage_segments(spark, source).collect()
    assert len({(int(row.account_id[1:]) % 5, row.segment) for row in segments}) == 5
    # Each of a segment's 120 accounts has five features unique to it, each with a usage share of 1/20.
    assert [row.distance for row in segments] == pytest.approx(
        [5 / 20**2 * (1 - 1 / 120)] * 600
    )


def test_small_mixed_usage_input_yields_one_segment_per_account(spark, tables):
    segments = account_usage_segments(
        spark, tables(**generate_edge_case_tables(seed=5))
    )
    assert_same_rows(segments.select("segment", "distance"), [(0, 0.0), (1, 0.0)])


@pytest.mark.parametrize("tables_name", ["sample", "large_sample"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables_name):
    source = request.getfixturevalue(tables_name)
    forecast = support_workload_forecast(spark, source)
    assert_matches_sql(forecast.drop("forecast_tickets"), "observed_workload", source)
    actual, baseline, predicted = np.array(
        forecast.drop("priority", "forecast_date").collect()
    ).T
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


@pytest.mark.parametrize("days", [7, 14, 17, 56])
def test_short_constant_history_yields_constant_forecast(spark, tables, days):
    tickets = [
        (f"{age}-{n}", day("2024-12-03") - timedelta(age), "low")
        for age in range(days)
        for n in range(10)
    ]
    source = tables(
        support_tickets=make_rows("ticket_id submitted_at priority", *tickets)
    )
    forecast = (
        support_workload_forecast(spark, source).filter("priority = 'low'").collect()
    )
    assert [row.forecast_tickets for row in forecast] == pytest.approx([10] * 28)


def test_forecast_beats_baseline_with_two_weeks_of_history(spark, large_sample):
    recent_tickets = RawTables(spark, large_sample).support_tickets.filter(
        F.col("submitted_at") >= day("2024-11-20")
    )
    forecast = support_workload_forecast(spark, {"support_tickets": recent_tickets})
    actual, baseline, predicted = np.array(
        forecast.drop("priority", "forecast_date").collect()
    ).T
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_future_tickets_do_not_leak_into_forecast(spark, awkward):
    past_tickets = RawTables(spark, awkward).support_tickets.filter(
        F.col("submitted_at") <= day("2024-12-03")
    )
    without_future = support_workload_forecast(spark, {"support_tickets": past_tickets})
    with_future = support_workload_forecast(spark, awkward)
    assert_matches_sql(
        with_future.drop("forecast_tickets"), "observed_workload", awkward
    )
    assert_same_rows(
        without_future.drop("actual_tickets"),
        with_future.drop("actual_tickets").collect(),
    )


def test_forecast_is_zero_without_tickets(spark, empty):
    assert [
        row.forecast_tickets
        for row in support_workload_forecast(spark, empty).collect()
    ] == [0.0] * 112
