"""Data quality jobs that report, deduplicate and quarantine duplicate usage IDs in the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, sum_if
from holdfast.models.staging import deduplicated
from holdfast.operators.dedupe import find_duplicate_keys
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import union_all
from holdfast.quality.data_tests import ERROR, WARN, status_from_failures
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.scratch import materialized
from holdfast.sources.warehouse import QUARANTINE, Warehouse

# Candidate keys for a usage event, mapped to the severity of a uniqueness violation.
CANDIDATE_KEYS = {
    ("usage_id",): WARN,
    ("usage_id", "subscription_id"): ERROR,
    ("usage_id", "subscription_id", "usage_date"): ERROR,
}


def duplicate_usage_id_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate usage IDs, most frequent first."""
    duplicates = find_duplicate_keys(
        RawTables(spark, source).feature_usage, ["usage_id"]
    )
    return duplicates.orderBy(F.desc("n"), "usage_id")


def feature_usage_dedupe_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest row per usage ID, breaking ties deterministically on the remaining columns."""
    return deduplicated("feature_usage", RawTables(spark, source).feature_usage)


def usage_key_severity_check(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Check each candidate key for uniqueness and copy rows with duplicate usage IDs to a quarantine table.

    Every candidate key includes ``usage_id``, so a row with a unique ID is unique under all of them and
    only the quarantined rows need to be rechecked.
    """
    usage = RawTables(spark, source).feature_usage
    quarantine = Warehouse(spark, warehouse).table(QUARANTINE, "repeated_usage")
    with materialized(
        find_duplicate_keys(usage, ["usage_id"]).drop("n"), "repeated-usage-ids"
    ) as duplicate_ids:
        duplicates = quarantine.replace(
            lookup_join(usage, duplicate_ids, "usage_id", "left_semi")
        )
    num_unique = usage.count() - duplicates.count()
    return union_all(
        _check_key_uniqueness(duplicates, num_unique, key, level)
        for key, level in CANDIDATE_KEYS.items()
    )


def _check_key_uniqueness(
    suspects: DataFrame, num_unique: int, key: Sequence[str], severity: str
) -> DataFrame:
    is_duplicate = F.col("count") > 1
    result_columns = alias_columns(
        candidate_key=F.lit(",".join(key)),
        severity=F.lit(severity),
        distinct_keys=F.count("*") + num_unique,
        repeated_keys=F.count_if(is_duplicate),
        affected_rows=sum_if(is_duplicate, "count"),
        status=status_from_failures(
            F.count_if(is_duplicate), only_warns=severity == WARN
        ),
    )
    return suspects.groupBy(*key).count().agg(*result_columns)
