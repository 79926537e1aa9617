"""Streaming jobs for usage events: a deduplicated staging table and daily totals per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.dates import month_partition
from holdfast.models.staging import stage
from holdfast.operators.merges import repartition_for_write, filter_new_rows
from holdfast.session import get_shuffle_partitions
from holdfast.sources.schemas import USAGE_MEASURES
from holdfast.sources.warehouse import LIVE, Warehouse
from holdfast.streaming.live import read_rows_for_batch_dates
from holdfast.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    consume_stream,
    read_stream,
)

# Spark keeps a state store per shuffle partition and commits each after every batch. The daily totals are small,
# so that overhead would dominate with the thousands of partitions that the batch jobs need.
MAX_STATE_STORES = 16


def stream_usage_ingest(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate incoming usage events and append them to a staging table.

    Batches are deduplicated against the table itself, since ``dropDuplicates`` would keep a second copy of every
    row in streaming state. Duplicates share a date, so each batch is compared only with rows for its own dates.
    """
    table = Warehouse(spark, warehouse).table(LIVE, "feature_usage")
    by_month = month_partition("usage_date")

    def append_new_rows(df: DataFrame, _: int) -> None:
        new_df = df.distinct()
        if table.exists:
            new_df = filter_new_rows(
                new_df, read_rows_for_batch_dates(table, df, "usage_date"), df.columns
            )
        table.append(
            stage("feature_usage", repartition_for_write(new_df, by_month)), by_month
        )

    return consume_stream(
        read_stream(spark, source, "feature_usage", pace), table, append_new_rows, pace
    )


def stream_feature_usage_daily(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain daily usage and error totals per feature. Streaming state holds one row per day and feature."""
    table = Warehouse(spark, warehouse).table(LIVE, "feature_usage_daily")
    key_cols = ["usage_date", "feature_name"]
    by_month = month_partition("usage_date")
    daily_totals = (
        read_stream(spark, source, "feature_usage", pace)
        .dropna(subset=key_cols)
        .groupBy(key_cols)
        .agg(
            *alias_columns(
                events=F.count("*"), beta_events=F.count_if("is_beta_feature")
            ),
            *[total(measure).alias(measure) for measure in USAGE_MEASURES],
        )
        .withColumn("error_ratio", F.try_divide("error_count", "usage_count"))
    )

    def merge_totals(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, key_cols, "left_anti").unionByName(
            changes_df
        )

    def upsert_batch(changes_df: DataFrame, _: int) -> None:
        table.merge(changes_df.repartition(by_month), by_month, merge_totals)

    num_stores = min(MAX_STATE_STORES, get_shuffle_partitions(spark))
    return consume_stream(
        daily_totals,
        table,
        upsert_batch,
        pace,
        {"spark.sql.shuffle.partitions": str(num_stores)},
    )
