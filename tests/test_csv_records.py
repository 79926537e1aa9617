"""Tests for strict CSV parsing and type validation. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import session_settings
from holdfast.sources.csv_records import rejected_lines, parse_valid_lines
from holdfast.sources.literals import literal_rows
from holdfast.sources.schemas import DATE, FLAG, NUMBER, SCHEMAS, TEXT, TIMESTAMP, WHOLE
from tests.helpers import assert_same_rows

ALL_TYPES_SCHEMA = (
    StructType()
    .add("id", TEXT)
    .add("count", WHOLE)
    .add("hours", NUMBER)
    .add("flag", FLAG)
    .add("day", DATE)
    .add("at", TIMESTAMP)
)

REJECTION_CASES = {
    "": "too few fields",
    "a,,,,": "too few fields",
    "a,,,,,,": "too many fields",
    '"a,,,,,': "misplaced quote or line break",
    'a"b,,,,,': "misplaced quote or line break",
    '"a" ,,,,,': "misplaced quote or line break",
    "a,,,,,\n": "misplaced quote or line break",
    ",,,,,": "missing id",
    '"",,,,,': "missing id",
    "a,+1,,,,": "invalid count",
    "a, 1,,,,": "invalid count",
    "a,1.0,,,,": "invalid count",
    "a,１,,,,": "invalid count",
    "a,1234567890123456789,,,,": "invalid count",
    "a,,1e3,,,": "invalid hours",
    "a,,1.,,,": "invalid hours",
    "a,,NaN,,,": "invalid hours",
    "a,,,yes,,": "invalid flag",
    "a,,,falſe,,": "invalid flag",
    "a,,,,2025-1-5,": "invalid day",
    "a,,,,,2025-01-01 24:00:00": "invalid at",
    "a,,,,,2025-01-01": "invalid at",
}


def make_lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [
        (line_id, "things", "things.csv", line) for line_id, line in enumerate(lines)
    ]
    return literal_rows(spark, rows, SCHEMAS["csv_lines"])


def test_parses_all_supported_types(spark):
    lines = [
        " a\\,-007,-1.50,TRUE,2024-02-29,2024-03-10 02:30:00",
        '"x,""y""","999999999999999999","2","fAlse","0001-01-01","2024-12-31 23:59:59"',
        '"",,"",,"",',
    ]
    expected = [
        (
            " a\\",
            -7,
            -1.5,
            True,
            date(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        ),
        (
            'x,"y"',
            10**18 - 1,
            2.0,
            False,
            date(1, 1, 1),
            datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC),
        ),
        (None,) * 6,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(
            parse_valid_lines(make_lines_df(spark, lines), ALL_TYPES_SCHEMA).select(
                ALL_TYPES_SCHEMA.names
            ),
            expected,
        )


def test_rejects_invalid_lines_with_reason_and_keeps_adjacent_lines(spark):
    lines = make_lines_df(
        spark,
        ["id,count,hours,flag,day,at", "first,,,,,", *REJECTION_CASES, '"""",,,,,'],
    )
    rejected = rejected_lines(lines, {"things": ALL_TYPES_SCHEMA}, required=["id"])
    assert_same_rows(rejected.select("line", "reason"), REJECTION_CASES.items())
    assert_same_rows(
        parse_valid_lines(lines, ALL_TYPES_SCHEMA, required=["id"]).select("id"),
        [("first",), ('"',)],
    )


def test_rejects_lines_for_unknown_tables(spark):
    rejected = rejected_lines(
        make_lines_df(spark, ["a,,,,,"]), {"others": ALL_TYPES_SCHEMA}
    )
    assert_same_rows(
        rejected.select("file_name", "reason"), [("things.csv", "unknown table")]
    )


def test_accepts_exactly_the_valid_calendar_dates(spark):
    candidates = {
        (year, month, day)
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    }
    candidates |= {(year, 2, 29) for year in range(10_000)} | {(0, 1, 1)}
    valid_dates = []
    for parts in candidates:
        try:
            valid_dates.append((date(*parts),))
        except ValueError:
            continue
    lines = make_lines_df(
        spark, [f"{year:04}-{month:02}-{day:02}" for year, month, day in candidates]
    )
    assert_same_rows(
        parse_valid_lines(lines, StructType().add("day", DATE)).select("day"),
        valid_dates,
    )


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(5)

    def random_text() -> str | None:
        return "".join(rng.choices('",\\ \n\r\tNé😀', k=rng.randrange(6))) or None

    records = [(random_text(), random_text(), random_text()) for _ in range(500)] + [
        ('",' * 100_000, "x" * 200_000, "end")
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    schema = StructType().add("a", TEXT).add("b", TEXT).add("c", TEXT)
    assert_same_rows(
        parse_valid_lines(make_lines_df(spark, lines), schema).select(schema.names),
        records,
    )
