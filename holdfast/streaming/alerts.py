"""Alerts for accounts with repeated ticket escalations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns
from holdfast.functions.dates import month_partition
from holdfast.operators.dedupe import keep_first
from holdfast.operators.merges import repartition_for_write, filter_new_rows
from holdfast.sources.scratch import materialized
from holdfast.sources.warehouse import LIVE, Warehouse
from holdfast.streaming.live import LiveTable, read_rows_for_batch_dates
from holdfast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume_stream,
    read_stream,
)

# Number of escalated tickets that triggers an alert for an account.
ALERT_THRESHOLD = 3

_TICKET_ORDER = ["submitted_at", "ticket_id"]


def stream_escalation_alerts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain one alert per account with at least three escalated tickets; late tickets may update it.

    One table records processed escalations for deduplication. Another holds each account's escalation
    count and first three escalations, and each batch updates only the accounts it contains.
    """
    store = Warehouse(spark, warehouse)
    by_month = month_partition("submitted_at")
    processed = store.table(LIVE, "escalations")
    alerts = live_alerts_table(store)

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        tickets = df.distinct()
        if processed.exists:
            tickets = filter_new_rows(
                tickets,
                read_rows_for_batch_dates(processed, df, "submitted_at"),
                ["ticket_id"],
            )
        # Mark tickets as processed last, so a batch replayed after a failure finds the same new tickets.
        with materialized(tickets, "escalations") as new_tickets:
            alerts.add(
                _aggregate_by_account(_to_partial_aggregates(new_tickets)), batch_id
            )
            processed.append(repartition_for_write(new_tickets, by_month), by_month)

    escalations = (
        read_stream(spark, source, "support_tickets", pace)
        .filter("escalation_flag")
        .select("ticket_id", "account_id", "submitted_at")
        .dropna()
    )
    consume_stream(escalations, alerts.stored, upsert_batch, pace)
    return (
        alerts.read()
        .filter(F.col("escalated_tickets") >= ALERT_THRESHOLD)
        .drop("earliest")
    )


def live_alerts_table(warehouse: Warehouse) -> LiveTable:
    return LiveTable(
        warehouse.table(LIVE, "escalation_alerts"),
        ["account_id"],
        _aggregate_by_account,
    )


def _to_partial_aggregates(tickets: DataFrame) -> DataFrame:
    """Convert each ticket to a single-ticket partial aggregate for its account."""
    return tickets.select(
        "account_id",
        F.lit(1).alias("escalated_tickets"),
        F.col("submitted_at").alias("last_escalation_date"),
        F.array(F.struct(*_TICKET_ORDER)).alias("earliest"),
    )


def _aggregate_by_account(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per account. Alert columns are null below ``ALERT_THRESHOLD``."""
    earliest_tickets = (
        keep_first(
            tallies.select("account_id", F.inline("earliest")),
            ["account_id"],
            _TICKET_ORDER,
            ALERT_THRESHOLD,
        )
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_TICKET_ORDER))).alias("earliest"))
    )
    totals = tallies.groupBy("account_id").agg(
        F.sum("escalated_tickets").alias("escalated_tickets"),
        F.max("last_escalation_date").alias("last_escalation_date"),
    )
    alert_ticket = F.get("earliest", ALERT_THRESHOLD - 1)
    return totals.join(earliest_tickets, "account_id").select(
        "account_id",
        "escalated_tickets",
        *alias_columns(
            alert_ticket_id=alert_ticket["ticket_id"],
            alert_date=alert_ticket["submitted_at"],
        ),
        "last_escalation_date",
        "earliest",
    )
