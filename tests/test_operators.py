"""Check operators against brute-force results on skewed data where one key holds at least a third of the rows."""

from __future__ import annotations

import math
import operator
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators import skew
from holdfast.operators.dedupe import keep_latest, deduplicate_by_day
from holdfast.operators.joins import (
    as_of_join,
    with_join_hint,
    join_and_aggregate,
    lookup_join,
)
from holdfast.operators.merges import merge_by_key, filter_new_rows
from holdfast.operators.periods import fill_gaps, level_changes, cumulative_total
from holdfast.operators.running import exact_percentiles, running_totals
from holdfast.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    aggregate_per_key,
    detect_hot_keys,
)
from holdfast.session import session_settings
from holdfast.sources.literals import literal_rows
from tests.helpers import assert_same_rows, explain_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_pairs(count: int, values: list, seed: int = 0) -> list[tuple]:
    """Generate (key, value) pairs where about a third of the keys are 0 and a third are null."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, None, rng.randrange(1, 30)]), rng.choice(values))
        for _ in range(count)
    ]


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Yield 60,000 rows, a third of them sharing one hot key, with shuffle partitions set to 16."""
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5_000)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "16", HOT_KEY_ROWS_SETTING: "2000"}
    ):
        yield spark.range(60_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    facts = literal_rows(
        spark, make_skewed_pairs(300, [1, 2, None]), "key int, value int"
    )
    lookup = literal_rows(
        spark, [(key, f"n{key}") for key in (None, *range(20))], "key int, name string"
    )
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how).collect()
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        lookup_join(literal_rows(spark, [(1,)], "id int"), spark.range(3), "id")


def test_hot_keys_over_limit_fall_back_to_standard_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts = spark.range(200).select((F.col("id") % 5).alias("key"))
    assert facts.filter(detect_hot_keys(facts, ["key"])).distinct().count() == 2
    assert lookup_join(facts, spark.range(5).toDF("key"), "key").count() == 200


def test_lookup_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup = spark.range(5_000).toDF("key")
    assert largest_partition_share(lopsided.join(lookup, "key")) > 0.33
    assert largest_partition_share(lookup_join(lopsided, lookup, "key")) < 0.1


def test_aggregate_per_key_distributes_hot_key_across_partitions(lopsided):
    result = aggregate_per_key(
        lopsided.union(lopsided), "key", lambda df: df.distinct()
    )
    assert result.count() == 60_000
    assert largest_partition_share(result) < 0.1


def test_running_totals_distribute_hot_key_across_partitions(lopsided):
    result = running_totals(
        lopsided,
        ["key"],
        ["id"],
        {"rank": F.lit(1)},
        detect_hot_keys(lopsided, ["key"]),
    )
    assert largest_partition_share(result.filter("rank > 0")) < 0.15


@pytest.mark.parametrize(
    ("rows", "strategy"),
    [(100, "BroadcastHashJoin"), (300, "ShuffledHashJoin"), (900, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_threshold(spark, rows, strategy):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert strategy in explain_plan(
            spark.range(10_000).join(with_join_hint(spark.range(rows)), "id")
        )


def test_join_and_aggregate_matches_join_then_group_by(spark):
    facts = literal_rows(
        spark, make_skewed_pairs(300, [-1, 5, None]), "key int, value bigint"
    )
    lookup = literal_rows(
        spark, [(key, key % 3 or None) for key in range(20)], "key int, kind int"
    )
    expected = facts.join(lookup, "key").groupBy("kind").sum("value").collect()
    assert_same_rows(
        join_and_aggregate(facts, lookup, "key", ["kind"], {"value": F.sum}), expected
    )


@pytest.mark.parametrize(
    ("forward", "same_day", "matches"),
    [
        (False, True, operator.le),
        (False, False, operator.lt),
        (True, True, operator.ge),
        (True, False, operator.gt),
    ],
)
def test_as_of_join_finds_nearest_match(spark, forward, same_day, matches):
    left_rows = make_skewed_pairs(120, [None, *range(12)])
    right_rows = make_skewed_pairs(60, [None, 2, 3, 7, 9], seed=1)

    def find_nearest_day(key: int | None, left_day: int | None) -> int | None:
        if key is None or left_day is None:
            return None
        days = [
            day
            for right_key, day in right_rows
            if right_key == key and day is not None and matches(day, left_day)
        ]
        return (min if forward else max)(days, default=None)

    left = literal_rows(spark, left_rows, "key int, asked int")
    right = literal_rows(spark, right_rows, "key int, offered int")
    result = as_of_join(
        left, right, "key", "asked", "offered", forward=forward, same_day=same_day
    )
    assert_same_rows(result, [(*row, find_nearest_day(*row)) for row in left_rows])


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_merges_are_null_safe_with_and_without_broadcast(spark, broadcast_limit):
    existing = literal_rows(
        spark, [(1, None), (None, 5), (2, 2), (3, 3)], "key int, amount bigint"
    )
    changes = literal_rows(
        spark, [(1, None), (None, 5), (2, 7), (4, 4)], "key int, amount bigint"
    )

    def sum_amounts(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.union(new).groupBy("key").agg(F.sum("amount").alias("amount"))

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            filter_new_rows(changes, existing, existing.columns), [(2, 7), (4, 4)]
        )
        merged = merge_by_key(existing, changes, ["key"], sum_amounts)
        assert_same_rows(merged, [(1, None), (None, 10), (2, 9), (3, 3), (4, 4)])


def test_running_totals_match_python_loop(spark):
    values = [
        (key, position, amount)
        for position, (key, amount) in enumerate(make_skewed_pairs(300, [-2, 5, None]))
    ]
    sums, expected = Counter(), []
    for key, position, amount in values:
        sums[key] += amount or 0
        expected.append((key, position, amount, sums[key]))
    df = literal_rows(spark, values[::-1], "key int, place int, amount int")
    result = running_totals(
        df, ["key"], ["place"], {"sum": F.col("amount")}, detect_hot_keys(df, ["key"])
    )
    assert_same_rows(result, expected)


def test_exact_percentiles_match_nearest_rank_method(spark):
    pairs = make_skewed_pairs(400, [None, *range(-5, 60)])
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for group in {key for key, value in pairs if key is not None and value is not None}:
        values = sorted(
            value for key, value in pairs if key == group and value is not None
        )
        indices = [
            math.ceil(len(values) * percentile / 100) - 1
            for percentile in percentiles.values()
        ]
        expected.append((group, *[values[index] for index in indices]))
    counts = (
        literal_rows(spark, pairs, "key int, value int").groupBy("key", "value").count()
    )
    assert_same_rows(
        exact_percentiles(counts, "key", "value", "count", percentiles), expected
    )


def test_keep_latest_ranks_null_lowest(spark):
    df = literal_rows(
        spark, [(1, None), (1, -5), (1, -5), (2, None), (None, 3)], "key int, day int"
    )
    assert_same_rows(keep_latest(df, ["key"], ["day"]), [(1, -5), (2, None), (None, 3)])


def test_deduplicate_by_day_removes_duplicates_for_hot_and_regular_keys(spark):
    pairs = make_skewed_pairs(300, [1, 2, 3])
    df = literal_rows(spark, pairs, "key int, day int")
    assert_same_rows(deduplicate_by_day(df, "key", "day"), set(pairs))


def test_cumulative_changes_equal_level_in_each_period(spark):
    intervals = [
        (2, 5, 10),
        (5, 7, 10),
        (3, None, 1),
        (4, 4, 99),
        (6, 1, 99),
        (None, 8, 99),
        (20, None, 99),
    ]
    df = literal_rows(spark, intervals, "first int, end int, amount int")
    changes = level_changes(df, [], F.col("first"), F.col("end"), F.col("amount"))
    periods = fill_gaps(changes, [], "period", F.lit(8))
    levels = periods.select("period", cumulative_total("change", [], "period"))
    assert_same_rows(
        levels, [(2, 10), (3, 11), (4, 11), (5, 11), (6, 11), (7, 1), (8, 1)]
    )


def test_aggregate_per_key_bounds_partition_size_as_input_grows(spark):
    def get_max_partition_rows(row_count: int) -> float:
        result = aggregate_per_key(
            spark.range(row_count), "id", lambda df: df.distinct()
        )
        return largest_partition_share(result) * row_count

    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200000"}):
        assert get_max_partition_rows(4_500_000) < 1.1 * get_max_partition_rows(
            1_500_000
        )


def test_unknown_source_size_falls_back_to_session_shuffle_partitions(spark):
    assert (
        skew.estimate_shuffle_partitions(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "key int")
        )
        == 3
    )
