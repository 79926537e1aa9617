"""Load a CSV delivery into the typed tables of the raw layer.

A load adds one partition to each table and to the quarantine, and is committed once the audit log of loaded
files also has that partition. Partial output from an interrupted load is replaced by the next one. Lines are
deduplicated across loads by file name, ID and content hash, so the same file name can be reused every month.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.aggregates import alias_columns, indicator, coalesce_zero, total
from holdfast.operators.merges import filter_new_rows
from holdfast.operators.reshape import union_all
from holdfast.operators.running import distributed_running_totals
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_records
from holdfast.sources.csv_records import is_header, rejected_lines, parse_valid_lines
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import BUSINESS_TABLES, CHURN_EVENTS, TEXT
from holdfast.sources.scratch import materialized, workspace
from holdfast.sources.warehouse import (
    AUDIT,
    COMPACT_CODEC,
    INBOX,
    QUARANTINE,
    RAW,
    Warehouse,
)

LINE_KEY = ["file_name", "line_id", "digest"]

_FILE_KEY = ["source_table", "file_name"]
_FILE_VERSION_KEY = ["file_name", "file_digest"]
_LOAD_PREFIX = "load-"
_LOADED_FILES_TABLE = (AUDIT, "loaded_files")
_LOADED_LINES_TABLE = (AUDIT, "loaded_lines")
_REJECTED_LINES_TABLE = (QUARANTINE, "csv_lines")
_COUNT_COLUMNS = (
    "total_lines",
    "header_lines",
    "loaded_rows",
    "rejected_lines",
    "null_fields",
)


def ingest_csv_files(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Append unparsed records from new CSV files in ``folder`` to the inbox layer's ``csv_lines`` table.

    File names start with the table name, as in ``accounts_2025-01.csv``. A file is skipped only if it was
    already ingested with the same name and content; a changed file is re-ingested in full. Line IDs continue
    from the previous maximum, ordered by file name and position. Returns cumulative record counts per file name.
    """
    inbox = Warehouse(spark, warehouse).table(INBOX, "csv_lines")
    with workspace(COMPACT_CODEC) as checkpoint:
        records = read_records(spark, folder, checkpoint)
        file_stats = alias_columns(
            file_digest=F.bit_xor(F.xxhash64("number", "line")), size=F.count("*")
        )
        files = records.groupBy("file_name").agg(*file_stats)
        last_id = 0
        if inbox.exists:
            ingested = checkpoint(
                inbox.read()
                .groupBy(_FILE_VERSION_KEY)
                .agg(F.max("line_id").alias("last")),
                "files",
            )
            (last_id,) = ingested.agg(coalesce_zero(F.max("last"))).first()
            files = files.join(ingested, _FILE_VERSION_KEY, "left_anti")
        cumulative = distributed_running_totals(
            files, [], ["file_name"], {"so_far": F.col("size")}
        )
        offsets = cumulative.select(
            *_FILE_VERSION_KEY,
            (F.col("so_far") - F.col("size") + last_id).alias("earlier"),
        )
        # Safe to broadcast: one row per file is no larger than the file listing Spark has already built.
        new_records = records.join(
            F.broadcast(checkpoint(offsets, "new-files")), "file_name"
        )
        line_id = (F.col("earlier") + F.col("place")).alias("line_id")
        inbox.append(new_records.select(line_id, *_FILE_KEY, "line", "file_digest"))
    return inbox.read().groupBy(_FILE_KEY).agg(F.count("*").alias("total_lines"))


def load_files(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV files, load them into the raw layer, and profile each resulting table."""
    store = Warehouse(spark, warehouse)
    ingest_csv_files(spark, folder, store.path)
    load_lines(store, store.table(INBOX, "csv_lines").read(), BUSINESS_TABLES)

    def profile_table(name: str, schema: StructType) -> DataFrame:
        combined_text = F.concat_ws(
            "", *[field.name for field in schema if field.dataType == TEXT]
        )
        rejected_count = (
            store.table(*_REJECTED_LINES_TABLE)
            .read()
            .filter(F.col("source_table") == name)
            .count()
        )
        metrics = alias_columns(
            source_table=F.lit(name),
            loaded_rows=F.count("*"),
            rejected_records=F.lit(rejected_count).cast("long"),
            multiline_rows=F.count_if(combined_text.rlike(r"[\r\n]")),
            null_fields=total(_count_null_fields(schema)),
            text_characters=total(F.length(combined_text)),
        )
        return store.table(RAW, name).read().agg(*metrics)

    return union_all(
        profile_table(name, schema) for name, schema in BUSINESS_TABLES.items()
    )


def raw_csv_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load the delivery into five typed raw tables, quarantine invalid lines, and log audit counts per file.

    Returns the audit counts by file name, summed over all deliveries loaded into the warehouse.
    """
    store = Warehouse(spark, warehouse)
    load_lines(store, RawTables(spark, source).csv_lines, BUSINESS_TABLES)
    return _sum_counts_by_file(store.table(*_LOADED_FILES_TABLE).read())


def churn_events_csv_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load only churn events, preserving free text, and return all loaded events with their line IDs."""
    lines = RawTables(spark, source).csv_lines.filter(
        F.col("source_table") == "churn_events"
    )
    store = Warehouse(spark, warehouse)
    load_lines(store, lines, {"churn_events": CHURN_EVENTS})
    return (
        store.table(RAW, "churn_events").read().select("line_id", *CHURN_EVENTS.names)
    )


def load_lines(
    store: Warehouse, lines: DataFrame, schemas: Mapping[str, StructType]
) -> None:
    """Load new lines into the tables in ``schemas``, rejecting lines for any other table."""
    audit_log = store.table(*_LOADED_FILES_TABLE)
    lines = lines.withColumn("digest", F.xxhash64("source_table", "line"))
    if not audit_log.exists:
        _load_batch(store, lines, schemas)
        return
    pending = filter_unapplied_lines(
        lines, store.table(*_LOADED_LINES_TABLE).read(audit_log.partitions)
    )
    with materialized(pending, "new-lines") as new_lines:
        if not new_lines.isEmpty() or not all(
            store.table(RAW, name).exists for name in schemas
        ):
            _load_batch(store, new_lines, schemas)


def _load_batch(
    store: Warehouse, lines: DataFrame, schemas: Mapping[str, StructType]
) -> None:
    audit_log = store.table(*_LOADED_FILES_TABLE)
    load_id = f"{_LOAD_PREFIX}{uuid.uuid4().hex}"
    outputs = {
        _LOADED_LINES_TABLE: lines.select(LINE_KEY),
        _REJECTED_LINES_TABLE: rejected_lines(lines, schemas),
    }
    for name, schema in schemas.items():
        outputs[RAW, name] = parse_valid_lines(
            lines.filter(F.col("source_table") == name), schema
        )

    def write_partition(table_id: tuple[str, str]) -> DataFrame:
        table = store.table(*table_id)
        existing_loads = {
            name for name in table.partitions if name.startswith(_LOAD_PREFIX)
        }
        table.replace_partitions(
            outputs[table_id],
            load_id,
            replaced=existing_loads - set(audit_log.partitions),
        )
        return table.read([load_id])

    _, rejected, *loaded = run_concurrently(store.spark, write_partition, outputs)
    audit_log.append(
        _file_counts(lines, schemas, dict(zip(schemas, loaded)), rejected), load_id
    )


def filter_unapplied_lines(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Return lines whose ``LINE_KEY`` is not in ``applied``, pruning its scan to the incoming ID range."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    applied_in_range = applied.filter(
        F.col("line_id").between(min_id, max_id) | F.col("line_id").isNull()
    )
    return filter_new_rows(lines, applied_in_range.select(LINE_KEY), LINE_KEY)


def _file_counts(
    lines: DataFrame,
    schemas: Mapping[str, StructType],
    loaded: Mapping[str, DataFrame],
    rejected: DataFrame,
) -> DataFrame:
    """Count each file's input lines, and the loaded and rejected rows actually written."""

    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        return df.select(*_FILE_KEY, *alias_columns(**counts))

    one = F.lit(1)
    count_dfs = [
        select_counts(
            lines, total_lines=one, header_lines=indicator(is_header(schemas))
        )
    ]
    count_dfs.append(select_counts(rejected, rejected_lines=one))
    for name, df in loaded.items():
        tagged = df.withColumn("source_table", F.lit(name))
        count_dfs.append(
            select_counts(
                tagged, loaded_rows=one, null_fields=_count_null_fields(schemas[name])
            )
        )
    return _sum_counts_by_file(union_all(count_dfs))


def _count_null_fields(schema: StructType) -> Column:
    return F.expr(" + ".join(f"int({column} IS NULL)" for column in schema.names))


def _sum_counts_by_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_FILE_KEY).agg(
        *[total(column).alias(column) for column in _COUNT_COLUMNS]
    )
