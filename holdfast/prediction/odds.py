"""Odds ratios for account churn factors, estimated with logistic regression."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import indicator
from holdfast.models.staging import distinct_tickets
from holdfast.models.usage import early_usage
from holdfast.sources.literals import literal_rows
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.scratch import materialized

FACTORS = [
    "early_usage",
    "low_score_share",
    "escalation_share",
    "annual_share",
    "had_trial",
]
EARLY_DAYS = 30
LOW_SCORE_BELOW = 3

# L2 regularization strength: loss = mean log loss + RIDGE_PENALTY * sum of squared factor coefficients.
RIDGE_PENALTY = 0.0005


def churn_odds_by_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a logistic regression on the account churn flag and return the odds ratio of each factor.

    Factors are not standardized, so each ratio is per unit of its factor. The result is empty unless both
    classes are present.
    """
    with materialized(
        churn_factors(RawTables(spark, source)), "churn-factors"
    ) as accounts:
        has_both_classes = accounts.select("label").distinct().count() == 2
        coefficients = _fit_coefficients(accounts) if has_both_classes else {}
    odds_ratios = [
        (term, math.exp(coefficient)) for term, coefficient in coefficients.items()
    ]
    return literal_rows(spark, odds_ratios, "term string, odds_ratio double")


def churn_factors(raw: RawTables) -> DataFrame:
    """Return the ``label`` and factors for each account with a non-null churn flag. Missing factors default to 0."""
    early_events = early_usage(
        raw.feature_usage, raw.subscriptions, raw.accounts, EARLY_DAYS
    )
    usage_factors = early_events.groupBy("account_id").agg(
        F.log1p(F.count("*")).alias("early_usage")
    )
    tickets = distinct_tickets(
        raw.support_tickets, "account_id", "satisfaction_score", "escalation_flag"
    )
    support_factors = tickets.groupBy("account_id").agg(
        F.avg((F.col("satisfaction_score") < LOW_SCORE_BELOW).cast("int")).alias(
            "low_score_share"
        ),
        F.avg(indicator("escalation_flag")).alias("escalation_share"),
    )
    subscription_factors = raw.subscriptions.groupBy("account_id").agg(
        F.avg(indicator(F.col("billing_frequency") == "annual")).alias("annual_share"),
        F.max(indicator("is_trial")).alias("had_trial"),
    )
    return (
        raw.accounts.filter(F.col("churn_flag").isNotNull())
        .join(usage_factors, "account_id", "left")
        .join(support_factors, "account_id", "left")
        .join(subscription_factors, "account_id", "left")
        .select(indicator("churn_flag").alias("label"), *FACTORS)
        .fillna(0)
    )


def _fit_coefficients(accounts: DataFrame) -> dict[str, float]:
    # MLlib scales the L2 penalty by 1/2, so double regParam to compensate.
    regression = LogisticRegression(
        regParam=2 * RIDGE_PENALTY, standardization=False, tol=1e-9, maxIter=500
    )
    model = regression.fit(
        VectorAssembler(inputCols=FACTORS, outputCol="features").transform(accounts)
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FACTORS, model.coefficients.toArray(), strict=True)),
    }
