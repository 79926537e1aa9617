"""Live monthly recurring revenue (MRR), computed from incoming subscription extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.business import is_active
from holdfast.operators.dedupe import keep_latest
from holdfast.sources.warehouse import LIVE, Warehouse
from holdfast.streaming.live import LiveTable
from holdfast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume_stream,
    read_stream,
)

_KEY = ["subscription_id"]


def stream_current_mrr(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the latest record for each subscription and return active MRR per plan tier.

    The row with the latest extract date is kept, so out-of-order extracts and replayed batches are safe.
    Each batch writes only the subscriptions it contains; tier totals are aggregated on read.
    """
    table = live_subscriptions(Warehouse(spark, warehouse))

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        table.add(_get_latest_subscriptions(df), batch_id)

    consume_stream(
        read_stream(spark, source, "subscription_extracts", pace),
        table.stored,
        upsert_batch,
        pace,
    )
    return mrr_by_tier(table.read())


def live_subscriptions(warehouse: Warehouse) -> LiveTable:
    return LiveTable(
        warehouse.table(LIVE, "subscriptions"), _KEY, _get_latest_subscriptions
    )


def _get_latest_subscriptions(extracts: DataFrame) -> DataFrame:
    return keep_latest(extracts, _KEY, ["extract_date"])


def mrr_by_tier(subscriptions: DataFrame) -> DataFrame:
    measures = alias_columns(
        active_subscriptions=F.count("*"),
        active_accounts=F.count_distinct("account_id"),
        mrr=total("mrr_amount"),
    )
    return subscriptions.filter(is_active()).groupBy("plan_tier").agg(*measures)
