"""Tests comparing column expressions with values computed by hand or in plain Python."""

from __future__ import annotations

import hashlib
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from holdfast.functions import bitsets
from holdfast.functions.aggregates import correlation, concat_distinct, total
from holdfast.functions.dates import (
    day_number,
    latest_on_or_before,
    month_diff,
    month_number,
    month_start,
    date_from_day_number,
    utc_date,
)
from holdfast.functions.keys import NULL_KEY_PLACEHOLDER, surrogate_key
from holdfast.session import session_settings
from holdfast.sources.literals import literal_rows
from tests.helpers import assert_same_rows, day


def test_surrogate_key_hashes_concatenated_values(spark):
    df = literal_rows(
        spark, [("Ünï ", "2024-02-29"), (None, None)], "name string, day date"
    )
    hash_inputs = ["Ünï -2024-02-29", f"{NULL_KEY_PLACEHOLDER}-{NULL_KEY_PLACEHOLDER}"]
    expected = [(hashlib.md5(text.encode()).hexdigest(),) for text in hash_inputs]
    assert_same_rows(df.select(surrogate_key("name", "day")), expected)


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2024-01-31", "2024-02-01", 1),
        ("2024-01-01", "2024-01-31", 0),
        ("2023-12-31", "2025-01-01", 13),
        ("2024-03-01", "2024-02-29", -1),
    ],
)
def test_month_diff_counts_month_boundaries(spark, start, end, months):
    assert spark.range(1).select(month_diff(day(start), day(end))).first() == (months,)


def test_day_and_month_numbers_round_trip(spark):
    days = [day("1899-12-25") + timedelta(97 * step) for step in range(600)]
    df = literal_rows(spark, [(date.isoformat(),) for date in days], "day date")
    day_index = day_number("day")
    result = df.select(
        date_from_day_number(day_index),
        F.pmod(day_index, 7),
        month_start(month_number("day")),
    )
    assert_same_rows(
        result, [(date, date.weekday(), date.replace(day=1)) for date in days]
    )


def test_utc_date_ignores_the_session_time_zone(spark):
    df = literal_rows(
        spark, [("2024-12-31T23:59:59Z",), ("1969-12-31T23:59:59.5Z",)], "at timestamp"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_same_rows(
            df.select(utc_date("at")), [(day("2024-12-31"),), (day("1969-12-31"),)]
        )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_latest_on_or_before_matches_linear_scan(spark, count):
    boundaries = [day("2024-01-03") + timedelta(3 * step) for step in range(count)]
    days = [day("2024-01-01") + timedelta(step) for step in range(20)]
    df = literal_rows(spark, [(date.isoformat(),) for date in days], "day date")
    expected = [
        (
            date,
            max(
                (boundary for boundary in boundaries if boundary <= date), default=None
            ),
        )
        for date in days
    ]
    assert_same_rows(df.select("day", latest_on_or_before("day", boundaries)), expected)


def test_concat_distinct_sorts_by_code_point_and_returns_null_for_all_nulls(spark):
    values = [(1, text) for text in ("b", "😀", "B", None, "b", "Ａ", "")] + [(2, None)]
    groups = literal_rows(spark, values, "key int, text string").groupBy("key")
    assert_same_rows(
        groups.agg(concat_distinct("text")), [(1, ", B, b, Ａ, 😀"), (2, None)]
    )


def test_total_returns_zero_for_all_nulls(spark):
    assert literal_rows(spark, [(None,)], "amount bigint").agg(
        total("amount")
    ).first() == (0,)


def test_correlation_requires_nonzero_variance(spark):
    linear_rows = [("line", 1, 6), ("line", 2, 4), ("line", 3, 2), ("line", 50, None)]
    degenerate_rows = [
        ("flat", 1, 0.1),
        ("flat", 2, 0.1),
        ("flat", 3, 0.1),
        ("alone", 1, 1),
    ]
    groups = literal_rows(
        spark, linear_rows + degenerate_rows, "name string, x double, y double"
    ).groupBy("name")
    assert_same_rows(
        groups.agg(correlation("x", "y")),
        [("line", -1.0), ("flat", None), ("alone", None)],
    )


def test_bitsets_behave_like_sets(spark):
    periods = [
        *random.Random(3).choices(range(-150, 150), k=90),
        -64,
        -63,
        -1,
        0,
        62,
        63,
    ]
    bitset_df = (
        literal_rows(spark, [(period,) for period in periods], "period int")
        .select(*bitsets.as_bitset(F.col("period")))
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
    )
    assert_same_rows(
        bitsets.explode_bitset(bitset_df, "period"),
        [(period,) for period in set(periods)],
    )
    summary = bitset_df.agg(
        F.sum(bitsets.count_active_weeks("bits")), F.max(bitsets.last_period())
    )
    assert summary.first() == (len({period // 7 for period in periods}), max(periods))
