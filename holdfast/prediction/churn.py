"""Predict which customers will cancel within 30 days."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import total
from holdfast.operators.running import distributed_running_totals
from holdfast.prediction.classifiers import (
    boosted_trees,
    fit,
    get_feature_importances,
    random_forest,
    with_churn_probability,
)
from holdfast.prediction.examples import (
    CATEGORICAL_FEATURES,
    EXAMPLE_KEY,
    HORIZON_DAYS,
    NUMERIC_FEATURES,
    build_scoring_examples,
    month_end_examples,
)
from holdfast.session import run_concurrently
from holdfast.sources.files import Folder
from holdfast.sources.literals import literal_rows
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.scratch import materialize, materialized
from holdfast.sources.warehouse import ANALYTICS, Warehouse

# The last training cutoff for evaluations, and the last cutoff whose label is known within the reporting period.
DEFAULT_TRAIN_THROUGH = date(2024, 6, 30)
DEFAULT_LAST_CUTOFF = date(2024, 11, 30)

FEATURE_GROUPS = {
    "usage_count": "usage",
    "usage_duration_secs": "usage",
    "error_count": "usage",
    "tickets": "support",
    "escalations": "support",
    "avg_satisfaction_score": "support",
    "seats": "account",
    "plan_tier": "account",
    "industry": "account",
    "country": "account",
}

_EVALUATION_SCHEMA = (
    "model string, examples bigint, cancellations bigint, "
    "brier_score double, area_under_roc double, area_under_pr double"
)


def churn_model_boosted_trees(
    spark: SparkSession,
    source: Source,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    last_cutoff: date = DEFAULT_LAST_CUTOFF,
) -> DataFrame:
    """Train gradient-boosted trees on month ends up to ``train_through`` and score the later ones."""
    examples = materialize(
        month_end_examples(RawTables(spark, source), last_cutoff), "churn-examples"
    )
    return _score_holdout(boosted_trees(), examples, train_through)


def churn_model_random_forest(
    spark: SparkSession,
    source: Source,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    last_cutoff: date = DEFAULT_LAST_CUTOFF,
) -> DataFrame:
    """Train the random forest baseline on month ends up to ``train_through`` and score the later ones."""
    examples = materialize(
        month_end_examples(RawTables(spark, source), last_cutoff), "churn-examples"
    )
    return _score_holdout(random_forest(), examples, train_through)


def churn_model_evaluation(
    spark: SparkSession,
    source: Source,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    last_cutoff: date = DEFAULT_LAST_CUTOFF,
) -> DataFrame:
    """Compare boosted trees with the random forest baseline on the holdout month ends.

    The Brier score is the mean squared error of the probabilities. The areas under the ROC and
    precision-recall curves are null unless both classes are present.
    """
    classifiers = {"boosted_trees": boosted_trees(), "random_forest": random_forest()}
    all_examples = month_end_examples(RawTables(spark, source), last_cutoff)
    with materialized(all_examples, "churn-examples") as examples:

        def evaluate(name: str) -> tuple:
            with materialized(
                _score_holdout(classifiers[name], examples, train_through), "scores"
            ) as scores:
                return name, *_compute_metrics(scores)

        return literal_rows(
            spark, run_concurrently(spark, evaluate, classifiers), _EVALUATION_SCHEMA
        )


def churn_feature_importance(
    spark: SparkSession, source: Source, last_cutoff: date = DEFAULT_LAST_CUTOFF
) -> DataFrame:
    """Return the importance of the usage, support and account features in a random forest churn model."""
    numeric_cols = [name for name in FEATURE_GROUPS if name in NUMERIC_FEATURES]
    categorical_cols = [name for name in FEATURE_GROUPS if name in CATEGORICAL_FEATURES]
    all_examples = month_end_examples(RawTables(spark, source), last_cutoff)
    with materialized(
        all_examples.select(*EXAMPLE_KEY, "label", *FEATURE_GROUPS), "churn-examples"
    ) as examples:
        model = fit(random_forest(), examples, numeric_cols, categorical_cols)
    importances = get_feature_importances(model) if model else {}
    rows = [
        (name, group, importances.get(name, 0.0))
        for name, group in FEATURE_GROUPS.items()
    ]
    return literal_rows(
        spark, rows, "feature string, feature_group string, importance double"
    )


def churn_risk_ranking(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_LAST_CUTOFF,
) -> DataFrame:
    """Rank active customers by churn probability and store the ranking with their MRR at risk.

    The first run for an as-of date trains and saves a model; every run scores with that saved model. If there
    is no training data, no model is saved and every churn probability is 0.
    """
    raw = RawTables(spark, source)
    store = Warehouse(spark, warehouse)
    table = store.table(ANALYTICS, "churn_risk")
    run_partition = as_of.isoformat()
    scored = (
        with_churn_probability(
            load_or_train_model(raw, store, as_of), build_scoring_examples(raw, as_of)
        )
        .select("account_id", "mrr", "churn_probability")
        .withColumn("mrr_at_risk", F.col("mrr") * F.col("churn_probability"))
    )
    with materialized(scored, "scores") as scores:
        sort_order = [F.desc("churn_probability"), "account_id"]
        ranked = distributed_running_totals(
            scores, [], sort_order, {"risk_rank": F.lit(1)}
        )
        table.replace_partitions(
            ranked.withColumn("as_of", F.lit(as_of)),
            run_partition,
            replaced=[run_partition],
        )
    return table.read([run_partition]).drop("as_of")


def load_or_train_model(
    raw: RawTables, store: Warehouse, as_of: date
) -> PipelineModel | None:
    """Load the model for ``as_of``. If none is saved, first train one on the labels known by that date."""
    model_dir = Folder(
        store.spark, f"{store.path}/models/churn_risk/{as_of.isoformat()}"
    )
    if not model_dir.has("published"):
        labelled = month_end_examples(raw, as_of - timedelta(HORIZON_DAYS))
        with materialized(labelled, "churn-examples") as examples:
            model = fit(random_forest(), examples)
        if model is None:
            return None
        attempt_id = uuid.uuid4().hex
        model.save(f"{model_dir.path}/{attempt_id}")
        model_dir.create_text("published", attempt_id)
    return PipelineModel.load(f"{model_dir.path}/{model_dir.read_text('published')}")


def _score_holdout(
    classifier: Estimator, examples: DataFrame, train_through: date
) -> DataFrame:
    is_training = F.col("cutoff_date") <= train_through
    model = fit(classifier, examples.filter(is_training))
    scored = with_churn_probability(model, examples.filter(~is_training))
    return scored.select(*EXAMPLE_KEY, "label", "churn_probability")


def _compute_metrics(scores: DataFrame) -> tuple:
    squared_error = F.pow(F.col("churn_probability") - F.col("label"), 2)
    summary = scores.agg(F.count("*"), total("label"), F.avg(squared_error))
    example_count, positive_count, brier_score = summary.first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    )
    auc_scores = [
        (
            evaluator.setMetricName(metric).evaluate(scores)
            if 0 < positive_count < example_count
            else None
        )
        for metric in ("areaUnderROC", "areaUnderPR")
    ]
    return example_count, positive_count, brier_score, *auc_scores
