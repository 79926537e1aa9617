"""Intermediate models: staged tables joined and aggregated to the grain of an analytics table.

Events are aggregated before being joined to their account or subscription, so even a very large customer
contributes only one row to the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, indicator
from holdfast.functions.keys import surrogate_key
from holdfast.operators.joins import with_join_hint, lookup_join
from holdfast.sources.schemas import PRIORITIES, REASON_CODES, USAGE_MEASURES

# Predefined answers on the cancellation form, keyed by the output column that counts them.
STANDARD_FEEDBACK = {
    "total_feedback_missing_features": "missing features",
    "total_feedback_switched_to_competitor": "switched to competitor",
    "total_feedback_to_expensive": "too expensive",
}


def subscription_accounts(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscription of a known account, and one per account without subscriptions.

    This is equivalent to a left join from accounts, but Spark cannot split a hot key on the nullable side of a
    join. Instead, subscriptions are inner-joined to accounts and unioned with the unmatched accounts.
    """
    account_attributes = accounts.select(
        "account_id",
        "account_name",
        "industry",
        "country",
        F.col("signup_date").alias("account_signup_date"),
        "referral_source",
    )
    matched = lookup_join(subscriptions, account_attributes, "account_id")
    unmatched = account_attributes.join(
        subscriptions.select("account_id").distinct(), "account_id", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        surrogate_key("account_id", "subscription_id").alias("account_subscription_pk"),
        "account_id",
        "subscription_id",
        *account_attributes.drop("account_id").columns,
        "plan_tier",
        "number_of_seats",
        "is_trial",
        "churn_flag",
        F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"),
        "mrr_amount",
        "arr_amount",
        "upgrade_flag",
        "downgrade_flag",
        "billing_frequency",
        "auto_renew_flag",
    )


def features(usage: DataFrame) -> DataFrame:
    """Return each distinct feature name as spelled in the source, including null, with its surrogate key."""
    names = usage.select("feature_name").distinct()
    return names.select(
        surrogate_key("feature_name").alias("feature_pk"), "feature_name"
    )


def subscription_feature_usage(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """Return usage totals per known subscription and non-null feature, with all subscription columns.

    The feature key is derived from the feature name, so no join to the features table is needed.
    """
    totals = (
        usage.filter(F.col("feature_name").isNotNull())
        .groupBy("subscription_id", "feature_name")
        .agg(*[F.sum(measure).alias(f"total_{measure}") for measure in USAGE_MEASURES])
    )
    return (
        totals.join(with_join_hint(subscriptions), "subscription_id")
        .withColumn("feature_fk", surrogate_key("feature_name"))
        .select(
            surrogate_key("subscription_id", "feature_fk").alias(
                "subscription_feature_usage_pk"
            ),
            "subscription_id",
            "account_id",
            "feature_fk",
            "feature_name",
            *subscriptions.drop("subscription_id", "account_id").columns,
            *[f"total_{measure}" for measure in USAGE_MEASURES],
        )
    )


def account_support_tickets(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each account with its ticket totals.

    Only ``total_support_tickets`` deduplicates tickets. Average times use that count as the denominator, so
    tickets with a null time lower them; the average score uses the number of non-null scores.
    """
    denominators = {
        "resolution_time_hours": "total_support_tickets",
        "first_response_time_minutes": "total_support_tickets",
        "satisfaction_score": "total_satisfaction_scores",
    }
    sums = {f"total_{measure}": F.sum(measure) for measure in denominators}
    totals = {
        "total_satisfaction_scores": F.count("satisfaction_score"),
        "total_support_tickets": F.count_distinct("ticket_id"),
        **sums,
        "total_escalated_tickets": F.count_if("escalation_flag"),
        "total_unescalated_tickets": F.count_if(~F.col("escalation_flag")),
        **{
            f"total_{level}_priority": F.count_if(F.col("priority") == level)
            for level in sorted(PRIORITIES)
        },
    }
    averages = {
        f"average_{name}": F.try_divide(f"total_{name}", count)
        for name, count in denominators.items()
    }
    return _with_event_totals(
        accounts, tickets, totals, {name: None for name in sums}
    ).withColumns(averages)


def account_churn_events(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Return each account with its cancellation and reactivation totals.

    Two output conventions may be unexpected: an account without events has ``currently_active`` 0, because the
    column means "reactivated after churning", and ``total_feedback_not_given`` 1.
    """
    feedback = F.col("feedback_text")
    reactivation_flag = indicator("is_reactivation").cast("long")
    totals = {
        "total_churn_events": F.count("*"),
        "total_refunds": F.count("refund_amount_usd"),
        "total_reactivations": F.count_if("is_reactivation"),
        "total_refund_amount_usd": F.sum("refund_amount_usd"),
        "total_preceding_downgrade_flags": F.count_if("preceding_downgrade_flag"),
        "total_preceding_upgrade_flags": F.count_if("preceding_upgrade_flag"),
        **{
            f"total_{code}_reason_code": F.count_if(F.col("reason_code") == code)
            for code in REASON_CODES
        },
        **{
            name: F.count_if(feedback == text)
            for name, text in STANDARD_FEEDBACK.items()
        },
        "total_feedback_not_given": F.count_if(feedback.isNull()),
        "average_refund_amount": F.avg("refund_amount_usd"),
        "last_churn_event_date": F.max("churn_date"),
        "currently_active": F.max_by(
            reactivation_flag, F.struct("churn_date", "churn_event_id")
        ),
    }
    defaults = {
        "total_feedback_not_given": 1,
        "total_refund_amount_usd": None,
        "average_refund_amount": None,
        "last_churn_event_date": None,
    }
    return _with_event_totals(accounts, churn_events, totals, defaults)


def _with_event_totals(
    accounts: DataFrame,
    events: DataFrame,
    totals: Mapping[str, Column],
    defaults: Mapping[str, int | None],
) -> DataFrame:
    """Add event aggregates to each account, filling nulls from ``defaults``, or with 0 for unlisted columns."""
    fill_values = {name: defaults.get(name, 0) for name in totals}
    joined = accounts.join(
        events.groupBy("account_id").agg(*alias_columns(**totals)), "account_id", "left"
    )
    return joined.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )
