"""Test source mixing against a sequential Webster apportionment."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm.mixing import plan_mix
from tests.helpers import assert_same_rows, assert_scalable_plan, written_plans
from tests.llm.corpus import make_df, with_clashing_columns

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SETTINGS = {"block_words": 4, "shard_blocks": 500}

# Sorted by code point with nulls last, the weights are 5, 2, 1 and 5. "Z" can supply only 3,000 of the 20,000 words.
SOURCE_SIZES = {"Z": 1000, "a": 12_000, "é": 3000, None: 4000}
TARGET_SIZES = {"Z": 3000.0, "a": 4250.0, "é": 2125.0, None: 10_625.0}


@pytest.fixture(scope="module")
def docs(spark):
    rng, texts = random.Random(0), []
    for source, size in SOURCE_SIZES.items():
        boundaries = sorted([0, size, *rng.choices(range(size), k=size // 50)])
        texts += [
            ("w\t" * (end - start), source)
            for start, end in zip(boundaries, boundaries[1:])
        ]
    return make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate([*texts, (None, "a")])],
        SOURCE_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(docs):
    with written_plans():
        return plan_mix(docs, [5, 2, 1], **SETTINGS)


def test_source_totals_are_within_one_block_of_targets(mix):
    assert_scalable_plan(mix.shares())
    totals_df = (
        mix.shares()
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
    )
    assert_same_rows(
        totals_df.drop("taken"),
        [(name, SOURCE_SIZES[name], TARGET_SIZES[name]) for name in SOURCE_SIZES],
    )
    assert all(abs(row.taken - row.target) <= 4 for row in totals_df.collect())
    assert mix.shares().filter("taken < 0 OR taken > 3 * size").isEmpty()


def test_quotas_match_sequential_apportionment(mix):
    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(20_000 // 4):
        eligible_sources = [
            name
            for name in TARGET_SIZES
            if allocated_blocks[name] * 4 < 3 * SOURCE_SIZES[name]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda name: TARGET_SIZES[name] / (2 * allocated_blocks[name] + 1),
        )
        allocated_blocks[selected_source] += 1
        quotas[block_index // 500, selected_source] += 1
    assert_same_rows(
        mix.quotas(), [(*key, num_blocks) for key, num_blocks in quotas.items()]
    )


def test_blocks_have_equal_size_and_cover_sampled_words(mix):
    blocks_df = (
        mix.segments().groupBy("source", "block").agg(F.sum("words").alias("words"))
    )
    assert_same_rows(blocks_df.groupBy("words").count(), [(4, 5000)])
    sampled_df = mix.shares().filter("taken > 0").select("doc_id", "taken")
    assert_same_rows(
        mix.segments().groupBy("doc_id").sum("words"), sampled_df.collect()
    )


def test_upsampling_repeats_whole_documents(mix, docs):
    copies = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.shares().filter("size > 0").collect()
    }
    assert_same_rows(
        mix.documents(docs),
        [row for row in docs.collect() for _ in range(copies.get(row.doc_id, 0))],
    )


def test_sampling_depends_on_seed_but_not_partitioning(mix, docs):
    assert_same_rows(
        plan_mix(docs.repartition(5), [5, 2, 1], **SETTINGS).shares(),
        mix.shares().collect(),
    )
    assert set(plan_mix(docs, [5, 2, 1], seed=1, **SETTINGS).shares().collect()) != set(
        mix.shares().collect()
    )


def test_keeps_duplicates_and_null_ids_and_excludes_unweighted_sources(spark):
    included_rows = [(1, "x y", "a"), (1, "x y", "a"), (None, "z " * 100_000, None)]
    docs = with_clashing_columns(
        make_df(
            spark,
            [*included_rows, (2, "", "a"), (3, "unwanted", "b")],
            SOURCE_DOCUMENT_SCHEMA,
        )
    )
    mixed_df = plan_mix(docs, {"a": 1, None: 1}, share=9).documents(docs)
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), included_rows * 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    assert_same_rows(
        plan_mix(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), [1]).shares(),
        [(1, 0, 0, 0.0, 0, None)] * len(rows),
    )
