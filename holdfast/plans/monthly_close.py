"""Monthly close job: merge the delivery, rebuild and test the tables, and report row-level changes."""

from __future__ import annotations

import json
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.models.graph import ModelRegistry
from holdfast.operators.reshape import union_all
from holdfast.operators.sieves import (
    fingerprint,
    build_bitmap_filter,
    split_by_bitmap_filter,
)
from holdfast.operators.skew import fits_in_memory
from holdfast.plans.corrections import merge_delivery
from holdfast.plans.refresh import CONTROL_COLUMNS, publish_all
from holdfast.quality.data_tests import run_tests
from holdfast.quality.suites import get_declared_tests
from holdfast.sources.files import Folder
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.warehouse import ANALYTICS, AUDIT, CURRENT, Warehouse

DEFAULT_CLOSING_DAY = date(2025, 1, 31)

# Join keys used to match each table's rows before and after the close.
ROW_KEYS = {
    "account_dim": ["account_id"],
    "subscription_dim": ["subscription_id"],
    "revenue_fct": ["account_id", "subscription_id"],
    "churn_events_fct": ["account_id"],
    "support_tickets_fct": ["account_id"],
    "feature_usage_fct": ["subscription_feature_usage_pk"],
    "account_activity_fct": ["account_date_pk"],
}

# Absolute tolerance for comparing doubles, whose sums depend on summation order.
_TOLERANCE = 1e-6


def warehouse_monthly_close(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    as_of: date = DEFAULT_CLOSING_DAY,
) -> DataFrame:
    """Close a month: merge its delivery, rebuild and test the analytics tables, and count the changed rows.

    If the analytics tables are missing, they are first built from the raw tables as of the previous month end.
    Test failures do not block publishing. The audit layer stores the test results in ``closing_tests`` and the
    returned rows in ``monthly_close``. Reruns compare against the same pre-close versions as the first run.
    """
    store = Warehouse(spark, warehouse)
    run_partition = as_of.isoformat()
    pre_close_versions = _get_pre_close_versions(store, source, as_of)
    merge_delivery(store, RawTables(spark, source))
    models = ModelRegistry(spark, f"{store.path}/{CURRENT}", as_of)
    publish_all(models, store)

    results_table = store.table(AUDIT, "closing_tests")
    results = run_tests(models, get_declared_tests(ROW_KEYS), stored=True).withColumn(
        "as_of", F.lit(as_of)
    )
    results_table.replace_partitions(results, run_partition, replaced=[run_partition])
    results_by_table = results_table.read([run_partition]).groupBy(
        F.col("model").alias("table_name")
    )
    changes = union_all(
        _count_changes(name, store.table(ANALYTICS, name, version).read(), models[name])
        for name, version in pre_close_versions.items()
    ).join(
        results_by_table.agg(F.count_if(F.col("failures") > 0).alias("failed_tests")),
        "table_name",
    )
    report_table = store.table(AUDIT, "monthly_close")
    report_table.replace_partitions(
        changes.withColumn("as_of", F.lit(as_of)),
        run_partition,
        replaced=[run_partition],
    )
    return report_table.read([run_partition]).drop("as_of")


def _get_pre_close_versions(
    store: Warehouse, source: Source, as_of: date
) -> dict[str, int]:
    """Return each table's version before the ``as_of`` close, as recorded by the first attempt."""
    closes_dir = Folder(store.spark, f"{store.path}/closes")
    file_name = f"{as_of.isoformat()}.json"
    if not closes_dir.has(file_name):
        if not all(store.table(ANALYTICS, name).exists for name in ROW_KEYS):
            publish_all(
                ModelRegistry(store.spark, source, as_of.replace(day=1) - timedelta(1)),
                store,
            )
        closes_dir.create_text(
            file_name,
            json.dumps(
                {name: store.table(ANALYTICS, name).version for name in ROW_KEYS}
            ),
        )
    return json.loads(closes_dir.read_text(file_name))


def _count_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Count a table's row changes. For large tables, only potentially changed rows are shuffled in full."""
    if fits_in_memory(after) or before.dtypes != after.dtypes:
        return _compare_versions(name, before, after)
    mark = fingerprint(*ROW_KEYS[name])
    bitmap = build_bitmap_filter(
        _find_changed_fingerprints(before, after, mark), F.col("mark")
    )
    (old, _), (new, unchanged) = split_by_bitmap_filter(
        before, mark, bitmap
    ), split_by_bitmap_filter(after, mark, bitmap)
    unchanged_aggs = alias_columns(
        unchanged_rows=F.count("*"),
        row_count=F.count("*"),
        control_total=total(CONTROL_COLUMNS[name]),
    )
    subtotals = union_all(
        [
            _compare_versions(name, old, new).drop("table_name"),
            unchanged.agg(*unchanged_aggs),
        ]
    )
    return subtotals.agg(
        *alias_columns(
            table_name=F.lit(name),
            **{column: total(column) for column in subtotals.columns},
        )
    )


def _find_changed_fingerprints(
    before: DataFrame, after: DataFrame, mark: Column
) -> DataFrame:
    """Return all key fingerprints (``mark``) except those with one old and one new row of equal 64-bit digest."""
    # xxhash64 skips nulls, so also hash null flags to detect a value moving to an adjacent column.
    digest = F.xxhash64(*after.columns, *map(F.isnull, after.columns))
    row_digests = union_all(
        df.select(*alias_columns(mark=mark, digest=digest, side=F.lit(side)))
        for df, side in ((before, -1), (after, 1))
    )
    is_unchanged = (
        (F.bit_xor("digest") == 0) & (F.sum("side") == 0) & (F.count("*") == 2)
    )
    return (
        row_digests.groupBy("mark")
        .agg(is_unchanged.alias("is_settled"))
        .filter("NOT is_settled")
    )


def _compare_versions(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(ROW_KEYS[name]).alias("key"), F.struct("*").alias(alias)
        )

    def is_equal(column: str, dtype: str) -> Column:
        is_close = (
            F.abs(old[column] - new[column]) <= _TOLERANCE
            if dtype == "double"
            else F.lit(False)
        )
        return old[column].eqNullSafe(new[column]) | F.coalesce(is_close, F.lit(False))

    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    is_unchanged = reduce(
        and_, [is_equal(column, dtype) for column, dtype in after.dtypes]
    )
    counts = alias_columns(
        table_name=F.lit(name),
        inserted_rows=F.count_if(old.isNull()),
        updated_rows=F.count_if(is_matched & ~is_unchanged),
        deleted_rows=F.count_if(new.isNull()),
        unchanged_rows=F.count_if(is_matched & is_unchanged),
        row_count=F.count(new),
        control_total=total(new[CONTROL_COLUMNS[name]]),
    )
    return (
        to_keyed_struct(before, "old")
        .join(to_keyed_struct(after, "new"), "key", "full")
        .agg(*counts)
    )
