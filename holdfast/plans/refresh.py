"""Monthly full refresh of the staging views over the raw tables and the seven star schema tables.

Staging views are always registered as temporary views. If ``spark.holdfast.catalog`` is set, the views
``staging.<model>`` and ``analytics.<table>`` are also persisted in that catalog for other sessions and dashboards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.models.graph import MODELS, ModelRegistry, get_layer_models
from holdfast.models.staging import staged_columns
from holdfast.operators.reshape import union_all
from holdfast.session import run_concurrently
from holdfast.sources.raw import Source
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.views import build_parquet_query, replace_view, get_view_catalog
from holdfast.sources.warehouse import ANALYTICS, STAGING, Warehouse

# The column summed for each table's control total, used to reconcile runs.
CONTROL_COLUMNS = {
    "account_dim": "number_of_seats",
    "subscription_dim": "mrr_amount",
    "revenue_fct": "lifetime_value",
    "churn_events_fct": "total_churn_events",
    "support_tickets_fct": "total_support_tickets",
    "feature_usage_fct": "total_usage_count",
    "account_activity_fct": "total_usage_count",
}


def staging_views_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the five staging views and return row and null counts for each column."""
    models = ModelRegistry(spark, source)
    for name in get_layer_models(STAGING):
        _publish_view(models, name, get_view_catalog(spark))
    # Profile the DataFrames directly, since a concurrent job in this session may replace the named views.
    return union_all(
        _profile_columns(name, models[name]) for name in get_layer_models(STAGING)
    )


def warehouse_full_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all seven analytics tables and report each stored table's row count and control total.

    Invalid rows do not block publishing; use ``warehouse_tested_build`` to enforce data tests.
    """
    models = ModelRegistry(spark, source, as_of)
    publish_all(models, Warehouse(spark, warehouse))
    return union_all(
        models[name].agg(
            *alias_columns(
                table_name=F.lit(name),
                row_count=F.count("*"),
                control_total=total(column),
            )
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def publish_all(models: ModelRegistry, store: Warehouse) -> None:
    for layer in (STAGING, ANALYTICS):
        publish(models, get_layer_models(layer), store)


def publish(models: ModelRegistry, model_names: list[str], store: Warehouse) -> None:
    """Publish mutually independent models: staging models as views, analytics models as stored tables.

    Updates ``models`` to read from the stored tables. Intermediate models are not published.
    """

    def publish_model(name: str) -> None:
        if MODELS[name].layer == STAGING:
            _publish_view(models, name, store.catalog)
        elif MODELS[name].layer == ANALYTICS:
            models[name] = store.rebuild(name, models[name])

    run_concurrently(store.spark, publish_model, model_names)


def _publish_view(models: ModelRegistry, name: str, catalog: str | None) -> None:
    spark = models[name].sparkSession
    models[name].createOrReplaceTempView(name)
    if catalog:
        (table,) = MODELS[name].reads
        raw_query = build_parquet_query(
            spark, models.staged_paths(table), SCHEMAS[table]
        )
        query = f"SELECT {', '.join(staged_columns(table))} FROM ({raw_query})"
        replace_view(spark, catalog, STAGING, name, query)


def _profile_columns(name: str, view: DataFrame) -> DataFrame:
    non_null_counts = F.array(*[F.count(column) for column in view.columns])
    return (
        view.agg(*alias_columns(row_count=F.count("*"), filled=non_null_counts))
        .select("row_count", F.posexplode("filled").alias("place", "values"))
        .select(
            F.lit(name).alias("view_name"),
            F.get(F.lit(view.columns), "place").alias("column_name"),
            (F.col("place") + 1).alias("position"),
            "row_count",
            (F.col("row_count") - F.col("values")).alias("null_count"),
        )
    )
