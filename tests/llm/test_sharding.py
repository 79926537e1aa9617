"""Test virtual-slot sharding: shard balance, slot map versioning and data movement."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from holdfast.llm.queries import document_shards, read_table
from holdfast.llm.sharding import Sharder
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, random_words, with_clashing_columns


def make_corpus(num_docs: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, " ".join(random_words(rng, rng.randrange(1, 40))))
        for doc_id in range(num_docs)
    ]


def shard_skew_ratio(assignments: list) -> float:
    """Return the ratio of the largest shard size to the smallest."""
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return max(sizes.values()) / min(sizes.values())


@pytest.fixture
def sharder(tmp_path) -> Sharder:
    return Sharder(str(tmp_path / "maps"))


def test_sample_shards_are_balanced_with_contiguous_slots(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assignments = document_shards(spark, sample).collect()
    expected = {
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row[:3] for row in assignments} == expected
    counts = Counter(row.shard for row in assignments)
    assert sorted((row.shard, row.slot) for row in assignments) == [
        (s, n) for s in range(24) for n in range(counts[s])
    ]
    assert shard_skew_ratio(assignments) < 1.01
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_rebalancing_writes_new_map_version_and_limits_data_movement(spark, sharder):
    docs = make_df(spark, make_corpus(6000))
    before = sharder.assign(docs, 8).orderBy("doc_id").collect()
    assert_same_rows(sharder.assign(docs.repartition(5), 8), before)
    after = (
        sharder.assign(make_df(spark, make_corpus(6500)), 9).orderBy("doc_id").collect()
    )
    assert shard_skew_ratio(after) < 1.01
    assert {row.map_version for row in after} == {2}
    slot_moves = sharder.slot_map(spark).moves_since(sharder.slot_map(spark, version=1))
    moved_rows = [
        (old, new) for old, new in zip(before, after) if old.shard != new.shard
    ]
    assert all(
        slot_moves[old.virtual_slot] == (old.shard, new.shard)
        for old, new in moved_rows
    )
    assert sum(old.size for old, _ in moved_rows) < 0.13 * sum(
        row.size for row in before
    )
    assert {row.shard for row in sharder.assign(docs, 3).collect()} == {0, 1, 2}


def test_hot_key_is_spread_across_shards(spark, sharder, tmp_path):
    docs = make_df(
        spark,
        [
            (doc_id, text if doc_id % 3 else "copy " * 20)
            for doc_id, text in make_corpus(3000)
        ],
    )
    assignments_df = sharder.assign(docs, 12)
    assert shard_skew_ratio(assignments_df.collect()) < 1.01
    sharder.write(docs, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df,
        docs.join(assignments_df, "doc_id").select(written_df.columns).collect(),
    )


def test_assigns_all_edge_case_rows(spark, sharder):
    docs = with_clashing_columns(
        make_df(spark, [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 10**6)])
    )
    assignments = sharder.assign(docs, 2).collect()
    assert sorted(row.size for row in assignments) == [8, 8, 10, 10, 10**6 + 8]
    assert sorted(row.position for row in assignments) == [0, 0, 1, 2, 3]


def test_empty_input_produces_balanced_slot_map(spark, sharder):
    assert sharder.assign(make_df(spark, []), 4).collect() == []
    assert set(Counter(sharder.slot_map(spark).shard_of_slot).values()) == {1024}
