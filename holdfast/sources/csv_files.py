"""Split delivered CSV files into records, including multiline records with quoted line breaks.

Spark's ``multiLine`` mode reads each file in a single task, and one unclosed quote corrupts the records after
it. This module reads files as splittable text instead. Only a line with an odd quote count can start or end a
multiline record. Two such lines and the lines between them are merged only if they form a complete record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns
from holdfast.operators.joins import lookup_join
from holdfast.operators.running import distributed_running_totals
from holdfast.sources.csv_records import closes_quote, has_all_fields, leaves_quote_open
from holdfast.sources.files import resolve_hadoop_path
from holdfast.sources.schemas import BUSINESS_TABLES
from holdfast.sources.scratch import Store

# A quote pair spanning more lines than this is treated as two errors, and its lines are validated individually.
MAX_RECORD_LINES = 100_000

_LINE_KEY = ["file_name", "number"]

# A block is the file split read by one task, identified by its starting byte offset.
_BLOCK_KEY = ["file_name", "block"]


def read_records(spark: SparkSession, directory: str, store: Store) -> DataFrame:
    """Read the ``*.csv`` files or subdirectories in ``directory``, returning one row per record.

    ``line`` is the record without its line ending, and ``file_name`` is relative to ``directory``. ``number``
    is the record's starting line number and ``place`` is its record number within the file. Only blocks that
    may contain multiline records are shuffled.
    """
    lines = spark.read.text(directory, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_block_start").alias("block"),
        *alias_columns(
            file_name=_relative_file_name(spark, directory), line=F.col("value")
        ),
    )
    lines = lines.filter(F.col("file_name").rlike(r"\A[^/]*\.csv(/|\z)"))
    lines = _with_row_numbers(_with_positions(lines, store), "number", store)
    odd_quote_lines = store(
        lines.filter(F.regexp_count("line", F.lit('"')) % 2 == 1), "odd-lines"
    )
    if (
        odd_quote_lines.isEmpty()
        or (
            spans := store(_find_quoted_spans(odd_quote_lines), "quoted-spans")
        ).isEmpty()
    ):
        records = lines.withColumn("place", F.col("number"))
    else:
        spanned_blocks = F.broadcast(
            store(_find_spanned_blocks(lines, spans), "spanned-blocks")
        )
        merged_records = _merge_multiline_records(
            lines.join(spanned_blocks, _BLOCK_KEY, "left_semi"),
            _drop_overlapping_spans(spans),
            store,
        )
        sorted_records = _with_positions(
            merged_records.repartition(*_BLOCK_KEY).sortWithinPartitions(*_LINE_KEY),
            store,
        )
        records = _with_row_numbers(
            lines.join(spanned_blocks, _BLOCK_KEY, "left_anti").unionByName(
                sorted_records
            ),
            "place",
            store,
        )
    return records.select(
        *_LINE_KEY,
        "place",
        *alias_columns(
            source_table=_infer_source_table(), line=_strip_line_ending(F.col("line"))
        ),
    )


def _with_positions(df: DataFrame, store: Store) -> DataFrame:
    """Add a ``position`` that is consecutive within each block, and materialize the result.

    The rows of each block must already be contiguous and in order.
    """
    return store(df.withColumn("position", F.monotonically_increasing_id()), "lines")


def _with_row_numbers(df: DataFrame, output_column: str, store: Store) -> DataFrame:
    """Number each file's rows from 1 without shuffling them, by adding a per-block offset to ``position``."""
    block_stats = df.groupBy(_BLOCK_KEY).agg(
        *alias_columns(size=F.count("*"), last=F.max("position"))
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = store(
        block_stats.select(
            *_BLOCK_KEY, (cumulative_count - F.col("last")).alias("shift")
        ),
        "blocks",
    )
    return (
        df.join(F.broadcast(offsets), _BLOCK_KEY)
        .withColumn(output_column, F.col("position") + F.col("shift"))
        .drop("shift")
    )


def _relative_file_name(spark: SparkSession, directory: str) -> Column:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    depth = fs.makeQualified(hadoop_path).depth()
    return F.regexp_replace(
        "_metadata.file_path", rf"\A[^:]*:(?://[^/]*)?+(?:/[^/]*){{{depth}}}/", ""
    )


def _infer_source_table() -> Column:
    return F.regexp_extract("file_name", rf"\A(?:{'|'.join(BUSINESS_TABLES)})", 0)


def _strip_line_ending(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _find_quoted_spans(odd_quote_lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each span opened by one odd-quote line and closed by the next."""
    line = _strip_line_ending(F.col("line"))
    numbered_lines = distributed_running_totals(
        odd_quote_lines, ["file_name"], ["number"], {"odd_lines": F.lit(1)}
    )
    opening_lines = numbered_lines.filter(leaves_quote_open(line)).selectExpr(
        "file_name", "odd_lines", "number AS first", "block AS first_block"
    )
    closing_lines = numbered_lines.filter(closes_quote(line)).selectExpr(
        "file_name",
        "odd_lines - 1 AS odd_lines",
        "number AS last",
        "block AS last_block",
    )
    spans = opening_lines.join(closing_lines, ["file_name", "odd_lines"])
    return spans.filter(F.col("last") - F.col("first") < MAX_RECORD_LINES)


def _find_spanned_blocks(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the blocks that overlap any quoted span."""
    block_ranges = spans.select(
        F.col("file_name").alias("spanned_file"), "first_block", "last_block"
    ).distinct()
    is_in_range = F.expr(
        "file_name = spanned_file AND block BETWEEN first_block AND last_block"
    )
    return (
        lines.select(_BLOCK_KEY).distinct().join(block_ranges, is_in_range, "left_semi")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep alternate spans in each overlapping chain, since a line cannot end one record and start another."""
    ranked_spans = distributed_running_totals(
        spans, ["file_name"], ["odd_lines"], {"rank": F.lit(1)}
    )
    chained_spans = ranked_spans.withColumn("chain", F.col("odd_lines") - F.col("rank"))
    ranked_in_chain = distributed_running_totals(
        chained_spans, ["file_name", "chain"], ["odd_lines"], {"place": F.lit(1)}
    )
    return ranked_in_chain.filter(F.col("place") % 2 == 1)


def _merge_multiline_records(
    lines: DataFrame, spans: DataFrame, store: Store
) -> DataFrame:
    span_lines = spans.select(
        "file_name", "first", F.explode(F.sequence("first", "last")).alias("number")
    )
    tagged_lines = lookup_join(
        lines, store(span_lines, "quoted-lines"), _LINE_KEY, "left"
    )
    merged_text = F.array_join("parts.line", "\n")
    merged_record = F.array(
        F.struct(
            *alias_columns(
                number=F.col("first"), block=F.get("parts.block", 0), line=merged_text
            )
        )
    )
    is_complete_record = has_all_fields(
        _strip_line_ending(merged_text), BUSINESS_TABLES
    )
    span_records = (
        tagged_lines.filter(F.col("first").isNotNull())
        .groupBy("file_name", "first", _infer_source_table().alias("source_table"))
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "block", "line"))).alias(
                "parts"
            )
        )
        .select(
            "file_name",
            F.inline(
                F.when(is_complete_record, merged_record).otherwise(F.col("parts"))
            ),
        )
    )
    return (
        tagged_lines.filter(F.col("first").isNull())
        .select(span_records.columns)
        .union(span_records)
    )
