"""The account health table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, coalesce_zero, sum_if
from holdfast.functions.business import is_active, lifetime_value
from holdfast.models.staging import distinct_tickets
from holdfast.models.usage import aggregate_per_account


def account_health(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the support load, usage, spend and status of each account.

    Each source is aggregated to one row per account first, so join fan-out cannot inflate the totals.
    """
    support = (
        distinct_tickets(tickets, "account_id", "escalation_flag", "satisfaction_score")
        .groupBy("account_id")
        .agg(
            *alias_columns(
                tickets=F.count("*"),
                escalations=F.count_if("escalation_flag"),
                avg_satisfaction_score=F.avg("satisfaction_score"),
            )
        )
    )
    account_usage = aggregate_per_account(
        usage, subscriptions, usage_count=F.sum, error_count=F.sum, usage_date=F.max
    )
    billing = subscriptions.groupBy("account_id").agg(
        *alias_columns(
            spend=F.sum(lifetime_value(as_of)),
            mrr=sum_if(is_active(), "mrr_amount"),
            status=F.when(F.bool_or(is_active()), "active").otherwise("inactive"),
        )
    )
    return (
        accounts.join(support, "account_id", "left")
        .join(account_usage, "account_id", "left")
        .join(billing, "account_id", "left")
        .select(
            "account_id",
            coalesce_zero("tickets").alias("total_tickets"),
            coalesce_zero("escalations").alias("escalated_tickets"),
            "avg_satisfaction_score",
            coalesce_zero("usage_count").alias("total_usage_count"),
            coalesce_zero("error_count").alias("total_error_count"),
            F.col("usage_date").alias("last_usage_date"),
            coalesce_zero("spend").alias("lifetime_spend"),
            coalesce_zero("mrr").alias("current_mrr"),
            F.coalesce("status", F.lit("never_subscribed")).alias("status"),
        )
    )
