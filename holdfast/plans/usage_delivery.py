"""Incrementally merge the monthly usage delivery into stored tables, rewriting only affected months.

Both jobs initialize their table from the raw usage data on the first run and quarantine invalid lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import total
from holdfast.functions.dates import month_partition
from holdfast.operators.reshape import union_all
from holdfast.plans.corrections import MERGE_KEYS, upsert
from holdfast.plans.csv_load import LINE_KEY, filter_unapplied_lines
from holdfast.sources.csv_records import rejected_lines, parse_valid_lines
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import FEATURE_USAGE
from holdfast.sources.warehouse import (
    ANALYTICS,
    QUARANTINE,
    STAGING,
    StoredTable,
    Warehouse,
)

_USAGE_KEY = MERGE_KEYS["feature_usage"]
_FEATURE_DAY_KEY = ["usage_date", "feature_name"]
_MEASURE_COLUMNS = ("events", "usage_count", "error_count")


def feature_usage_delivery_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Upsert the usage delivery, including late-arriving rows and corrections, into the usage table.

    For each usage ID and subscription ID pair, the latest delivered line replaces all stored rows,
    regardless of merge order. Returns the full table; ``line_id`` identifies delivered rows.
    """
    raw = RawTables(spark, source)
    store = Warehouse(spark, warehouse)
    usage_table = store.table(STAGING, "feature_usage")
    upsert(
        usage_table,
        "feature_usage",
        _parse_and_quarantine(_get_usage_lines(raw), store),
        raw,
    )
    return usage_table.read()


def usage_totals_incremental_refresh(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Add the usage delivery to the stored daily totals per feature and return the affected totals.

    Increments from new lines are first staged as a numbered batch, regardless of file name. The totals
    are committed with the last applied batch number, which makes reruns and restarts idempotent.
    """
    raw = RawTables(spark, source)
    store = Warehouse(spark, warehouse)
    totals = store.table(ANALYTICS, "feature_daily_totals")
    increments = store.table(STAGING, "feature_daily_increments")
    delivery_df = _with_event_count(_parse_and_quarantine(_get_usage_lines(raw), store))
    _append_new_lines(increments, delivery_df)

    partition_col = month_partition("usage_date")
    if not totals.exists:
        totals.replace(
            _merge_daily_totals(_with_event_count(raw.feature_usage)),
            partition_col,
            progress=0,
        )
    batch_count = len(increments.partitions)
    if totals.progress < batch_count:
        pending_df = increments.read(
            [str(batch_id) for batch_id in range(totals.progress + 1, batch_count + 1)]
        )
        totals.merge(
            _aggregate_by_feature_day(pending_df),
            partition_col,
            _merge_daily_totals,
            progress=batch_count,
        )
    return _compute_updated_totals(totals.read(), delivery_df)


def _get_usage_lines(raw: RawTables) -> DataFrame:
    return raw.csv_lines.filter(F.col("source_table") == "feature_usage")


def _parse_and_quarantine(lines_df: DataFrame, store: Warehouse) -> DataFrame:
    """Quarantine invalid lines, skipping those already quarantined, and return the parsed valid rows."""
    quarantine = store.table(QUARANTINE, "usage_lines")
    rejected_df = rejected_lines(
        lines_df, {"feature_usage": FEATURE_USAGE}, required=_USAGE_KEY
    )
    if quarantine.exists:
        rejected_df = rejected_df.join(
            quarantine.read(), ["line_id", "file_name", "line"], "left_anti"
        )
    quarantine.append(rejected_df)
    return parse_valid_lines(lines_df, FEATURE_USAGE, required=_USAGE_KEY)


def _append_new_lines(increments: StoredTable, delivery_df: DataFrame) -> None:
    lines_df = delivery_df.withColumn(
        "digest", F.xxhash64(F.to_json(F.struct(FEATURE_USAGE.names)))
    )
    lines_df = lines_df.select(*LINE_KEY, *_FEATURE_DAY_KEY, *_MEASURE_COLUMNS)
    if increments.exists:
        lines_df = filter_unapplied_lines(lines_df, increments.read())
        if lines_df.isEmpty():
            return
    increments.append(lines_df, str(len(increments.partitions) + 1))


def _with_event_count(usage_df: DataFrame) -> DataFrame:
    return usage_df.withColumn("events", F.lit(1))


def _aggregate_by_feature_day(rows: DataFrame, *extra_group_cols: str) -> DataFrame:
    return rows.groupBy(*extra_group_cols, *_FEATURE_DAY_KEY).agg(*_sum_measures())


def _merge_daily_totals(*parts: DataFrame) -> DataFrame:
    """Sum daily totals across all inputs. Each month is small (days x features), so it gets one file."""
    return _aggregate_by_feature_day(union_all(parts)).repartition(
        month_partition("usage_date")
    )


def _sum_measures() -> list[Column]:
    return [total(name).alias(name) for name in _MEASURE_COLUMNS]


def _compute_updated_totals(
    totals_df: DataFrame, increments_df: DataFrame
) -> DataFrame:
    added_events_df = increments_df.select(
        *_FEATURE_DAY_KEY, F.col("events").alias("added_events")
    )
    action = F.when(F.col("events") > F.col("added_events"), "update").otherwise(
        "insert"
    )
    return (
        union_all([totals_df, added_events_df])
        .groupBy(_FEATURE_DAY_KEY)
        .agg(F.sum("added_events").alias("added_events"), *_sum_measures())
        .filter("added_events > 0")
        .select(
            *_FEATURE_DAY_KEY, action.alias("action"), "added_events", *_MEASURE_COLUMNS
        )
    )
