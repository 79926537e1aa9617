"""The daily activity fact table: usage, support and churn measures per account and active day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions.aggregates import concat_distinct, alias_columns, coalesce_zero
from holdfast.functions.business import is_cancellation
from holdfast.functions.dates import day_number
from holdfast.functions.keys import surrogate_key
from holdfast.operators.joins import with_join_hint, join_presalted, salted_join
from holdfast.operators.reshape import union_all
from holdfast.operators.skew import (
    SALT_COLUMN,
    fits_in_memory,
    detect_hot_keys_in_sample,
    repartition_with_salt,
    sampled_counts,
)
from holdfast.sources.schemas import PRIORITIES, USAGE_MEASURES
from holdfast.sources.scratch import materialized

ACCOUNT_DAY_KEYS = ["account_id", "activity_date"]

_ACCOUNT = ["account_id"]
_SUBSCRIPTION = ["subscription_id"]
_USAGE_SUMS = ("beta_events", *USAGE_MEASURES)


def account_activity_fct(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    churn_events: DataFrame,
) -> DataFrame:
    """Return one row per account and day with usage, a ticket or a cancellation; numeric measures default to 0.

    Activity with a null account or date keeps a row, so that data quality tests can report it, but has no
    measures.

    Usage is scanned once and shuffled at most twice: by subscription, then by account. The second shuffle
    also combines the three sources and partitions them for the join to account attributes. Hot accounts
    are salted by day to distribute them across all tasks.
    """
    account_lookup = subscriptions.select("subscription_id", "account_id")
    is_hot_subscription, is_hot_account = _detect_hot_usage_keys(usage, account_lookup)
    account_usage = salted_join(
        _usage_events(usage),
        account_lookup,
        _SUBSCRIPTION,
        "inner",
        is_hot_subscription,
    )
    if is_hot_account is not None:
        # Pre-aggregation only helps when usage is dense. After a shuffle join it needs no extra shuffle.
        account_usage = account_usage.groupBy(
            account_usage.drop(*_USAGE_SUMS).columns
        ).agg(*[F.sum(n).alias(n) for n in _USAGE_SUMS])
    events = union_all(
        [
            account_usage.drop("subscription_id", SALT_COLUMN),
            _daily_support(tickets),
            _daily_churn(churn_events),
        ]
    )

    account_attributes = accounts.drop("churn_flag")
    if is_hot_account is None:
        daily_activity = _aggregate_by_day(events.repartition(*_ACCOUNT)).join(
            with_join_hint(account_attributes), _ACCOUNT, "left"
        )
    else:
        salted_events = repartition_with_salt(
            events, _ACCOUNT, is_hot_account, day_number("activity_date")
        )
        daily_activity = join_presalted(
            _aggregate_by_day(salted_events, SALT_COLUMN),
            account_attributes,
            _ACCOUNT,
            "left",
            is_hot_account,
        )
    return daily_activity.select(
        surrogate_key(*ACCOUNT_DAY_KEYS).alias("account_date_pk"),
        *ACCOUNT_DAY_KEYS,
        *account_attributes.drop("account_id").columns,
        *[
            measure
            for source in ("support", "usage", "churn")
            for measure in _unpack_measures(daily_activity, source)
        ],
    ).withColumn("churned_today", F.col("total_churn_events") > 0)


def _detect_hot_usage_keys(
    usage: DataFrame, account_lookup: DataFrame
) -> tuple[Column | None, Column | None]:
    """Detect hot subscription and account keys from a single sample of the usage."""
    if fits_in_memory(usage):
        return None, None
    counts = sampled_counts(usage, _SUBSCRIPTION).join(
        with_join_hint(account_lookup), _SUBSCRIPTION, "left"
    )
    with materialized(counts, "usage-sample") as sample:
        return detect_hot_keys_in_sample(
            sample, _SUBSCRIPTION
        ), detect_hot_keys_in_sample(sample, _ACCOUNT)


def _aggregate_by_day(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per account and day, with a struct per source, using a single sort."""
    keys = [*ACCOUNT_DAY_KEYS, *extra_keys]
    previous_feature = F.lag("feature_name").over(
        Window.partitionBy(keys).orderBy("feature_name")
    )
    usage = F.struct(
        F.count(F.nullif("feature_name", "previous_feature")).alias(
            "total_features_used"
        ),
        F.sum("beta_events").alias("total_beta_features_used"),
        *[F.sum(measure).alias(f"total_{measure}") for measure in USAGE_MEASURES],
    )
    daily_structs = [
        F.first(source, ignorenulls=True).alias(source)
        for source in ("support", "churn")
    ]
    return (
        events.withColumn("previous_feature", previous_feature)
        .groupBy(keys)
        .agg(usage.alias("usage"), *daily_structs)
    )


def _has_account_and_date() -> Column:
    return F.expr("account_id IS NOT NULL AND activity_date IS NOT NULL")


def _unpack_measures(daily_activity: DataFrame, source: str) -> list[Column]:
    """Flatten a source's struct into output columns."""
    source_struct = F.when(_has_account_and_date(), F.col(source))
    measures = []
    for field in daily_activity.schema[source].dataType:
        value = source_struct[field.name]
        is_numeric = isinstance(field.dataType, NumericType)
        measures.append(
            (coalesce_zero(value) if is_numeric else value).alias(field.name)
        )
    return measures


def _usage_events(usage: DataFrame) -> DataFrame:
    renamed = alias_columns(
        activity_date=F.col("usage_date"),
        beta_events=F.col("is_beta_feature").cast("long"),
    )
    return usage.select("subscription_id", "feature_name", *renamed, *USAGE_MEASURES)


def _daily_support(tickets: DataFrame) -> DataFrame:
    priority = F.col("priority")
    measures = alias_columns(
        total_resolution_time_hours=F.sum("resolution_time_hours"),
        avg_resolution_time_hours=F.avg("resolution_time_hours"),
        total_first_response_time_minutes=F.sum("first_response_time_minutes"),
        avg_first_response_time_minutes=F.avg("first_response_time_minutes"),
        total_tickets=F.count("ticket_id"),
        **{
            f"total_{level}_priority_tickets": F.count_if(priority == level)
            for level in sorted(PRIORITIES)
        },
        total_escalated_ticket=F.count_if("escalation_flag"),
        total_response_satisfaction_score=F.sum("satisfaction_score"),
        average_response_satisfaction_score=F.avg("satisfaction_score"),
    )
    by_day = tickets.withColumnRenamed("submitted_at", "activity_date").groupBy(
        ACCOUNT_DAY_KEYS
    )
    return by_day.agg(F.struct(*measures).alias("support"))


def _daily_churn(churn_events: DataFrame) -> DataFrame:
    measures = alias_columns(
        total_churn_events=F.count("*"),
        churn_reason_code=concat_distinct("reason_code"),
        refund_amount_usd=F.sum("refund_amount_usd"),
        preceding_upgrade_flag=F.bool_or("preceding_upgrade_flag"),
        preceding_downgrade_flag=F.bool_or("preceding_downgrade_flag"),
        # Many events may have a null account; avoid collecting feedback text that would be dropped anyway.
        churn_feedback_text=concat_distinct(
            F.when(_has_account_and_date(), F.col("feedback_text"))
        ),
    )
    cancellations = churn_events.filter(is_cancellation()).withColumnRenamed(
        "churn_date", "activity_date"
    )
    return cancellations.groupBy(ACCOUNT_DAY_KEYS).agg(
        F.struct(*measures).alias("churn")
    )
