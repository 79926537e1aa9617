"""Strict schema validation and parsing of delivered CSV lines.

Spark's CSV reader is permissive in ways that silently corrupt a load: it accepts stray and unclosed quotes,
and formats such as ``1e3`` or ``2025-1-5``. This module uses one regex per table that accepts only RFC 4180
records in the delivery's expected formats. Each line is validated independently; only valid lines are cast,
and only invalid lines are inspected for a rejection reason.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from holdfast.sources.schemas import DATE, FLAG, NUMBER, TEXT, TIMESTAMP, WHOLE

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NOT_EMPTY = r'(?!(?:"")?(?:,|\z))'

# Valid calendar days: 1 to 28 of any month, 29 and 30 outside February, 31 in 31-day months, and leap days.
_NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE_PATTERN = rf"(?!0000)(?:\d{{4}}-(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})-02-29)"

# The accepted format for each non-string data type.
_TYPE_PATTERNS = {
    WHOLE: r"-?\d{1,18}+",
    NUMBER: r"-?\d{1,18}+(?:\.\d++)?",
    FLAG: r"(?i:true|false)",
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def parse_valid_lines(
    lines: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Parse valid lines into the columns of ``schema``, preceded by the source ``line_id`` and ``file_name``.

    Empty fields are null, even if quoted. A line is invalid if any ``required`` column is null.
    """
    valid_lines = lines.filter(_matches_schema(schema, required)).withColumn(
        "_fields", _split_fields(F.col("line"))
    )
    typed_columns = [
        _cast_field(F.get("_fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return valid_lines.select("line_id", "file_name", *typed_columns)


def rejected_lines(
    lines: DataFrame, schemas: Mapping[str, StructType], required: Collection[str] = ()
) -> DataFrame:
    """Return the non-header lines that fail their table's schema validation, with the rejection ``reason``."""
    is_valid = _per_table(schemas, lambda schema: _matches_schema(schema, required))
    column_specs = _per_table(schemas, _names_and_types)
    field_errors = F.zip_with(
        "_fields",
        "_columns",
        lambda field, column_spec: _field_error(field, column_spec, required),
    )
    reason = (
        F.when(F.isnull("_columns"), "unknown table")
        .when(F.isnull("_fields"), "misplaced quote or line break")
        .when(F.size("_fields") < F.size("_columns"), "too few fields")
        .when(F.size("_fields") > F.size("_columns"), "too many fields")
        .otherwise(F.get(F.array_compact(field_errors), 0))
    )
    fields = F.when(_matches(F.col("line"), _RECORD), _split_fields(F.col("line")))
    return (
        lines.filter(~F.coalesce(is_valid | is_header(schemas), F.lit(False)))
        .withColumns({"_fields": fields, "_columns": column_specs})
        .select("line_id", "source_table", "file_name", "line", reason.alias("reason"))
    )


def is_header(schemas: Mapping[str, StructType]) -> Column:
    """Check whether a line is the header row of its source table."""
    return F.col("line") == _per_table(schemas, lambda schema: ",".join(schema.names))


def leaves_quote_open(line: Column) -> Column:
    """Check whether the line could start a multiline record by leaving a quoted field open."""
    return _matches(line, rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}')


def closes_quote(line: Column) -> Column:
    """Check whether the line could end a multiline record by closing an open quoted field."""
    return _matches(line, rf'{_QUOTED_CONTENT}"(?:,{_FIELD})*+')


def has_all_fields(record: Column, schemas: Mapping[str, StructType]) -> Column:
    """Check whether the record has valid quoting and its table's field count, without validating values."""
    return _per_table(
        schemas, lambda schema: _matches(record, ",".join([_FIELD] * len(schema)))
    )


def _per_table(
    schemas: Mapping[str, StructType], build_expr: Callable[[StructType], Column | str]
) -> Column:
    """Return ``build_expr(schema)`` for each line's source table, or null if the table is unknown."""
    source_table = F.col("source_table")
    return F.coalesce(
        *[
            F.when(source_table == table, build_expr(schema))
            for table, schema in schemas.items()
        ]
    )


def _matches_schema(schema: StructType, required: Collection[str]) -> Column:
    patterns = [
        (_NOT_EMPTY if field.name in required else "") + _field_pattern(field.dataType)
        for field in schema
    ]
    return _matches(F.col("line"), ",".join(patterns))


def _field_pattern(data_type: DataType) -> str:
    return (
        _FIELD
        if data_type == TEXT
        else f'(?:{_TYPE_PATTERNS[data_type]}|"(?:{_TYPE_PATTERNS[data_type]})?")?'
    )


def _names_and_types(schema: StructType) -> Column:
    column_specs = [
        {"name": field.name, "type": field.dataType.typeName()} for field in schema
    ]
    return F.from_json(
        F.lit(json.dumps(column_specs)), "array<struct<name: string, type: string>>"
    )


def _field_error(
    field: Column, column_spec: Column, required: Collection[str]
) -> Column:
    """Return the field's validation error message, or null if it is valid."""
    error_prefix = F.when(
        column_spec["name"].isin(list(required)) & field.isin("", '""'), "missing "
    )
    for data_type in _TYPE_PATTERNS:
        is_malformed = (column_spec["type"] == data_type.typeName()) & ~_matches(
            field, _field_pattern(data_type)
        )
        error_prefix = error_prefix.when(is_malformed, "invalid ")
    return F.concat(error_prefix, column_spec["name"])


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _split_fields(record: Column) -> Column:
    """Split a complete record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def _cast_field(field: Column, data_type: DataType) -> Column:
    """Unquote a validated field and cast it to ``data_type``. Empty fields become null."""
    if data_type == TEXT:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )
    unquoted = F.replace(field, F.lit('"'))
    return (
        F.concat(unquoted, F.lit("Z")) if data_type == TIMESTAMP else unquoted
    ).try_cast(data_type)
