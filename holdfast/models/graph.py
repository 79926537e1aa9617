"""Dependency graph of the seventeen models that transform the raw tables into the star schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.business import DEFAULT_AS_OF
from holdfast.models import activity, analytics, intermediate, staging
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import BUSINESS_TABLES
from holdfast.sources.warehouse import ANALYTICS, INTERMEDIATE, STAGING, Warehouse


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. ``build`` takes the models or raw tables in ``reads``, then the as-of date if ``dated``.

    ``refers_to`` lists the models that this one references by foreign key but does not read.
    """

    layer: str
    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    dated: bool = False
    refers_to: tuple[str, ...] = ()


MODELS = {
    **{
        f"stg_{table}": ModelSpec(STAGING, partial(staging.stage, table), (table,))
        for table in BUSINESS_TABLES
    },
    "int_features": ModelSpec(
        INTERMEDIATE, intermediate.features, ("stg_feature_usage",)
    ),
    "int_subscription_accounts": ModelSpec(
        INTERMEDIATE,
        intermediate.subscription_accounts,
        ("stg_accounts", "stg_subscriptions"),
    ),
    "int_subscription_feature_usage": ModelSpec(
        INTERMEDIATE,
        intermediate.subscription_feature_usage,
        ("stg_subscriptions", "stg_feature_usage"),
        refers_to=("int_features",),
    ),
    "int_account_support_tickets": ModelSpec(
        INTERMEDIATE,
        intermediate.account_support_tickets,
        ("stg_accounts", "stg_support_tickets"),
    ),
    "int_account_churn_events": ModelSpec(
        INTERMEDIATE,
        intermediate.account_churn_events,
        ("stg_accounts", "stg_churn_events"),
    ),
    "account_dim": ModelSpec(ANALYTICS, analytics.account_dim, ("stg_accounts",)),
    "subscription_dim": ModelSpec(
        ANALYTICS, analytics.subscription_dim, ("stg_subscriptions",)
    ),
    "revenue_fct": ModelSpec(
        ANALYTICS, analytics.revenue_fct, ("int_subscription_accounts",), dated=True
    ),
    "churn_events_fct": ModelSpec(
        ANALYTICS, analytics.churn_events_fct, ("int_account_churn_events",)
    ),
    "support_tickets_fct": ModelSpec(
        ANALYTICS, analytics.support_tickets_fct, ("int_account_support_tickets",)
    ),
    "feature_usage_fct": ModelSpec(
        ANALYTICS, analytics.feature_usage_fct, ("int_subscription_feature_usage",)
    ),
    "account_activity_fct": ModelSpec(
        ANALYTICS,
        activity.account_activity_fct,
        (
            "stg_accounts",
            "stg_subscriptions",
            "stg_feature_usage",
            "stg_support_tickets",
            "stg_churn_events",
        ),
    ),
}


def get_layer_models(layer: str) -> list[str]:
    return [name for name, model in MODELS.items() if model.layer == layer]


def get_upstream_models(name: str) -> list[str]:
    """Return the models that this model reads or references, on which its validity depends."""
    return [
        upstream
        for upstream in (*MODELS[name].reads, *MODELS[name].refers_to)
        if upstream in MODELS
    ]


class ModelRegistry(dict[str, DataFrame]):
    """The models and raw tables of one source, keyed by name. Each is built lazily on first access."""

    def __init__(
        self, spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
    ) -> None:
        super().__init__()
        self.raw = RawTables(spark, source)
        self._spark = spark
        self._as_of = as_of
        self._repaired_paths: dict[str, list[str]] = {}

    def deduplicate(self, table: str, warehouse: Warehouse) -> None:
        """Write a copy of a raw table deduplicated by id, and stage from it. Call this before using any model."""
        deduplicated_table = warehouse.table(STAGING, f"deduplicated_{table}")
        self[table] = deduplicated_table.replace(
            staging.deduplicated(table, self.raw.table(table))
        )
        self._repaired_paths[table] = deduplicated_table.paths()

    def staged_paths(self, table: str) -> list[str]:
        """Return the Parquet paths from which a raw table is staged."""
        return self._repaired_paths.get(table) or self.raw.parquet_paths(table)

    def stored_in(self, warehouse_path: str | None) -> ModelRegistry:
        """Read the analytics tables from ``warehouse_path``, if given, instead of building them."""
        if warehouse_path:
            warehouse = Warehouse(self._spark, warehouse_path)
            self.update(
                {
                    name: warehouse.table(ANALYTICS, name).read()
                    for name in get_layer_models(ANALYTICS)
                }
            )
        return self

    def __missing__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self.setdefault(name, self.raw.table(name))
        model = MODELS[name]
        inputs = [self[upstream] for upstream in model.reads]
        df = model.build(*inputs, self._as_of) if model.dated else model.build(*inputs)
        return self.setdefault(name, df)
