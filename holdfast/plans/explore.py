"""Register temporary views for ad hoc SQL in notebooks and on the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

from holdfast.models.graph import ModelRegistry, get_layer_models
from holdfast.sources.raw import Source
from holdfast.sources.warehouse import ANALYTICS, STAGING, STORED_LAYERS, Warehouse
from holdfast.streaming.activity import live_activity_table
from holdfast.streaming.alerts import live_alerts_table
from holdfast.streaming.mrr import live_subscriptions, mrr_by_tier


def register_source_views(spark: SparkSession, source: Source) -> None:
    """Create the five staging views over the raw tables of ``source``."""
    models = ModelRegistry(spark, source)
    for name in get_layer_models(STAGING):
        models[name].createOrReplaceTempView(name)


def register_warehouse_views(spark: SparkSession, warehouse: str) -> None:
    """Create a temporary view over the current snapshot of every stored table.

    Analytics views use the table name; other views are prefixed with their layer, as in ``snapshots_accounts``.
    Live tables expose their current rows, and ``live_current_mrr`` aggregates live subscription MRR by tier.
    """
    store = Warehouse(spark, warehouse)
    subscriptions = live_subscriptions(store)
    live_tables = {
        table.stored.path: table
        for table in (
            subscriptions,
            live_activity_table(store),
            live_alerts_table(store),
        )
    }
    for layer in STORED_LAYERS:
        for name, table in store.tables_in(layer).items():
            df = live_tables.get(table.path, table).read()
            df.createOrReplaceTempView(
                name if layer == ANALYTICS else f"{layer}_{name}"
            )
    if subscriptions.stored.exists:
        mrr_by_tier(subscriptions.read()).createOrReplaceTempView("live_current_mrr")
