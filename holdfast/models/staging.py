"""Staging models: raw tables with warehouse column names and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from holdfast.functions.keys import surrogate_key_sql
from holdfast.operators.dedupe import keep_latest
from holdfast.operators.sieves import split_duplicate_candidates
from holdfast.operators.skew import fits_in_memory
from holdfast.sources.schemas import BUSINESS_TABLES

RENAMED_COLUMNS = {"seats": "number_of_seats"}

# Usage ids are not unique across subscriptions, so the surrogate key combines both ids.
SURROGATE_KEYS = {"feature_usage": ("usage_id", "subscription_id")}

# Tables with duplicate ids in the source, mapped to the date column that determines the latest row per id.
DEDUP_ORDER_COLUMNS = {"feature_usage": "usage_date", "support_tickets": "submitted_at"}


def staged_columns(table: str) -> list[str]:
    """Return the select list of a raw table's staging model, as SQL so that catalog views can reuse it."""
    columns = [
        f"{name} AS {RENAMED_COLUMNS[name]}" if name in RENAMED_COLUMNS else name
        for name in BUSINESS_TABLES[table].names
    ]
    if table in SURROGATE_KEYS:
        return [f"{surrogate_key_sql(*SURROGATE_KEYS[table])} AS {table}_pk", *columns]
    return columns


def stage(table: str, rows: DataFrame) -> DataFrame:
    """Select the staging columns of a raw table, keeping duplicates and leaving values unchanged."""
    return rows.selectExpr(*staged_columns(table))


def deduplicated(table: str, rows: DataFrame) -> DataFrame:
    """Return the latest raw row per id. The other columns break ties, so input order never matters.

    For large tables, only rows whose id may be duplicated are shuffled.
    """
    id_column = rows.columns[0]
    date_column = DEDUP_ORDER_COLUMNS[table]
    order_by = [date_column, *rows.drop(id_column, date_column).columns]
    if fits_in_memory(rows):
        return keep_latest(rows, [id_column], order_by)
    duplicate_candidates, unique_rows = split_duplicate_candidates(rows, id_column)
    return unique_rows.unionByName(
        keep_latest(duplicate_candidates, [id_column], order_by)
    )


def distinct_tickets(tickets: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``ticket_id`` and ``columns``, dropping duplicate rows from redelivered tickets."""
    return tickets.select("ticket_id", *columns).distinct()
