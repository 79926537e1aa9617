"""Data quality audits of the raw tables, and reconciliation against the analytics tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.business import is_active, is_cancellation
from holdfast.functions.dates import days_between
from holdfast.models.graph import ModelRegistry
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import stack, union_all
from holdfast.sources import schemas
from holdfast.sources.raw import RawTables, Source

# Child table -> (foreign key column, parent table).
FOREIGN_KEYS = {
    "subscriptions": ("account_id", "accounts"),
    "feature_usage": ("subscription_id", "subscriptions"),
    "support_tickets": ("account_id", "accounts"),
    "churn_events": ("account_id", "accounts"),
}

ALLOWED_VALUES = {
    ("accounts", "plan_tier"): schemas.PLAN_TIERS,
    ("accounts", "referral_source"): schemas.REFERRAL_SOURCES,
    ("subscriptions", "plan_tier"): schemas.PLAN_TIERS,
    ("subscriptions", "billing_frequency"): schemas.BILLING_FREQUENCIES,
    ("support_tickets", "priority"): schemas.PRIORITIES,
    ("churn_events", "reason_code"): schemas.REASON_CODES,
}

# Analytics table -> {measure to reconcile: column name}.
RECONCILED_COLUMNS = {
    "revenue_fct": {"mrr_amount": "mrr_amount"},
    "feature_usage_fct": {"usage_count": "total_usage_count"},
    "account_activity_fct": {
        "usage_count": "total_usage_count",
        "ticket_rows": "total_tickets",
    },
    "support_tickets_fct": {"tickets": "total_support_tickets"},
    "churn_events_fct": {"churn_events": "total_churn_events"},
}


def orphan_rows_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows whose foreign key is null or missing from the parent table, so they can be fixed upstream."""
    raw = RawTables(spark, source)

    def find_orphans(child: str, key: str, parent: str) -> DataFrame:
        id_column = schemas.SCHEMAS[child].names[0]
        child_keys = raw.table(child).select(id_column, key)
        return lookup_join(
            child_keys, raw.table(parent).select(key), key, "left_anti"
        ).select(
            *alias_columns(
                child_table=F.lit(child),
                row_id=F.col(id_column),
                missing_key=F.col(key),
                problem=F.when(F.isnull(key), "null_key").otherwise("no_parent"),
            )
        )

    orphans = union_all(
        find_orphans(child, key, parent)
        for child, (key, parent) in FOREIGN_KEYS.items()
    )
    return orphans.groupBy(orphans.columns).agg(F.count("*").alias("row_count"))


def timeline_order_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriptions and churn events that violate the expected date order: signup, subscription, churn."""
    raw = RawTables(spark, source)
    signups = raw.accounts.select("account_id", "signup_date")
    milestones = (
        union_all([signups, raw.subscriptions.select("account_id", "start_date")])
        .groupBy("account_id")
        .agg(
            F.min("signup_date").alias("signup_date"),
            F.min("start_date").alias("first_start_date"),
        )
    )
    subscription_violations = _find_date_order_violations(
        lookup_join(raw.subscriptions, signups, "account_id", "left"),
        "subscription_id",
        start_before_signup=("start_date", "signup_date"),
        end_before_start=("end_date", "start_date"),
    )
    churn_violations = _find_date_order_violations(
        lookup_join(raw.churn_events, milestones, "account_id"),
        "churn_event_id",
        churn_before_signup=("churn_date", "signup_date"),
        churn_before_subscription=("churn_date", "first_start_date"),
    )
    return subscription_violations.unionByName(churn_violations)


def category_value_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report categorical values that are not in ``ALLOWED_VALUES``, with suggested corrections.

    The analytics tables match categories exactly, so these rows are excluded from their per-category counts.
    """
    raw = RawTables(spark, source)
    invalid_values = union_all(
        raw.table(table)
        .filter(~F.col(column).isin(*allowed))
        .select(
            *alias_columns(
                table_name=F.lit(table),
                column_name=F.lit(column),
                bad_value=F.col(column),
                suggestion=_canonical_value(column, allowed),
            )
        )
        for (table, column), allowed in ALLOWED_VALUES.items()
    )
    invalid_counts = invalid_values.groupBy(invalid_values.columns).agg(
        F.count("*").alias("row_count")
    )
    return invalid_counts.select(
        "table_name", "column_name", "bad_value", "row_count", "suggestion"
    )


def mart_reconciliation(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Reconcile raw table totals against the analytics tables, which drop rows with invalid keys.

    Analytics tables are read from ``warehouse`` if given, and otherwise built from the source.
    """
    tables = ModelRegistry(spark, source).stored_in(warehouse)
    raw_totals = union_all(
        [
            _compute_control_totals(
                tables["subscriptions"], mrr_amount=total("mrr_amount")
            ),
            _compute_control_totals(
                tables["feature_usage"], usage_count=total("usage_count")
            ),
            _compute_control_totals(
                tables["support_tickets"],
                ticket_rows=F.count("*"),
                tickets=F.count_distinct("ticket_id"),
            ),
            _compute_control_totals(tables["churn_events"], churn_events=F.count("*")),
        ]
    ).withColumnRenamed("total", "raw_total")
    mart_totals = union_all(
        _compute_control_totals(
            tables[mart],
            **{measure: total(column) for measure, column in columns.items()},
        ).select(
            F.lit(mart).alias("mart"), "measure", F.col("total").alias("mart_total")
        )
        for mart, columns in RECONCILED_COLUMNS.items()
    )
    return mart_totals.join(raw_totals, "measure").select(
        "mart",
        "measure",
        "raw_total",
        "mart_total",
        (F.col("raw_total") - F.col("mart_total")).alias("lost"),
    )


def account_churn_status(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each account's status and report inconsistencies between its churn flag, events and subscriptions.

    ``status`` is the first that applies: ``never_subscribed`` if there are no subscriptions, ``cancelled`` if
    the latest event of a known type is a cancellation, ``lapsed`` if no subscription is active, and otherwise
    ``customer``. ``currently_active_corrected`` is true only for ``customer``. Each inconsistency has its own
    column, as an account can have several.
    """
    raw = RawTables(spark, source)
    churn_summary = (
        raw.churn_events.filter(F.col("is_reactivation").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(is_cancellation()).alias("cancellations"),
            F.max_by("is_reactivation", F.struct("churn_date", "churn_event_id")).alias(
                "is_on_board"
            ),
        )
    )
    subscription_counts = raw.subscriptions.groupBy("account_id").agg(
        *alias_columns(
            subscriptions=F.count("*"), active_subscriptions=F.count_if(is_active())
        )
    )
    has_cancelled, has_subscribed, has_active_subscription = (
        F.col(name) > 0
        for name in ("cancellations", "subscriptions", "active_subscriptions")
    )
    status = (
        F.when(~has_subscribed, "never_subscribed")
        .when(~F.col("is_on_board"), "cancelled")
        .when(~has_active_subscription, "lapsed")
        .otherwise("customer")
    )
    audit_columns = alias_columns(
        status=status,
        currently_active_corrected=status == "customer",
        flag_without_cancellation=F.col("churn_flag").eqNullSafe(True) & ~has_cancelled,
        cancellation_without_flag=F.col("churn_flag").eqNullSafe(False) & has_cancelled,
        billed_after_cancellation=~F.col("is_on_board") & has_active_subscription,
        ended_without_cancellation=status == "lapsed",
        cancellation_without_subscription=has_cancelled & ~has_subscribed,
    )
    return (
        raw.accounts.join(churn_summary, "account_id", "left")
        .join(subscription_counts, "account_id", "left")
        .fillna(
            {
                "cancellations": 0,
                "subscriptions": 0,
                "active_subscriptions": 0,
                "is_on_board": True,
            }
        )
        .select(
            "account_id",
            "churn_flag",
            "cancellations",
            "subscriptions",
            "active_subscriptions",
            *audit_columns,
        )
    )


def _find_date_order_violations(
    df: DataFrame, record_id: str, **rules: tuple[str, str]
) -> DataFrame:
    """Return one row per record and violated rule. A rule is violated if its first date precedes its second."""
    rule_results = stack(
        {
            "rule": rule,
            "record_id": F.col(record_id),
            "account_id": F.col("account_id"),
            "days_early": days_between(date_column, min_date_column).cast("long"),
        }
        for rule, (date_column, min_date_column) in rules.items()
    )
    return df.select(rule_results).filter("days_early > 0")


def _canonical_value(column: str, allowed: Sequence[str]) -> Column:
    """Return the allowed value that matches ``column`` ignoring surrounding spaces and ASCII case, or null."""
    return F.coalesce(
        *[
            F.when(F.col(column).rlike(rf"(?i)\A *\Q{value}\E *\z"), value)
            for value in allowed
        ]
    )


def _compute_control_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    totals = rows.agg(*alias_columns(**aggregates))
    return totals.select(
        stack({"measure": name, "total": F.col(name)} for name in aggregates)
    )
