"""Explicit schemas and documented categorical values for the raw tables. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_extract_schema(schema: StructType) -> StructType:
    key, *attributes = schema.fields
    return StructType([key, StructField("extract_date", DATE), *attributes])


ACCOUNTS = _build_schema(
    account_id=TEXT,
    account_name=TEXT,
    industry=TEXT,
    country=TEXT,
    signup_date=DATE,
    referral_source=TEXT,
    plan_tier=TEXT,
    seats=WHOLE,
    is_trial=FLAG,
    churn_flag=FLAG,
)

SUBSCRIPTIONS = _build_schema(
    subscription_id=TEXT,
    account_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    plan_tier=TEXT,
    seats=WHOLE,
    mrr_amount=WHOLE,
    arr_amount=WHOLE,
    is_trial=FLAG,
    upgrade_flag=FLAG,
    downgrade_flag=FLAG,
    churn_flag=FLAG,
    billing_frequency=TEXT,
    auto_renew_flag=FLAG,
)

FEATURE_USAGE = _build_schema(
    usage_id=TEXT,
    subscription_id=TEXT,
    usage_date=DATE,
    feature_name=TEXT,
    usage_count=WHOLE,
    usage_duration_secs=WHOLE,
    error_count=WHOLE,
    is_beta_feature=FLAG,
)

SUPPORT_TICKETS = _build_schema(
    ticket_id=TEXT,
    account_id=TEXT,
    submitted_at=DATE,
    closed_at=TIMESTAMP,
    resolution_time_hours=NUMBER,
    priority=TEXT,
    first_response_time_minutes=WHOLE,
    satisfaction_score=NUMBER,
    escalation_flag=FLAG,
)

CHURN_EVENTS = _build_schema(
    churn_event_id=TEXT,
    account_id=TEXT,
    churn_date=DATE,
    reason_code=TEXT,
    refund_amount_usd=NUMBER,
    preceding_upgrade_flag=FLAG,
    preceding_downgrade_flag=FLAG,
    is_reactivation=FLAG,
    feedback_text=TEXT,
)

# The five source tables delivered by the business. The first column of each is its ID.
BUSINESS_TABLES = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
}

SCHEMAS = {
    **BUSINESS_TABLES,
    "account_extracts": _build_extract_schema(ACCOUNTS),
    "subscription_extracts": _build_extract_schema(SUBSCRIPTIONS),
    "csv_lines": _build_schema(
        line_id=WHOLE, source_table=TEXT, file_name=TEXT, line=TEXT
    ),
}

# Documented values of the categorical columns. Other spellings occur and are treated as distinct values.
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
REFERRAL_SOURCES = ("organic", "ads", "event", "partner", "other")
BILLING_FREQUENCIES = ("monthly", "annual")
PRIORITIES = ("low", "medium", "high", "urgent")
REASON_CODES = ("budget", "competitor", "features", "pricing", "support", "unknown")

# The additive measures of a usage event.
USAGE_MEASURES = ("usage_count", "usage_duration_secs", "error_count")
