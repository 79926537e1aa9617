"""Test the Jaccard similarity join and its building blocks against brute-force results."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard_join
from holdfast.llm.components import connected_components, local_connected_components
from holdfast.llm.count_tree import (
    CountTree,
    to_count_matrix,
    count_vector,
    meets_jaccard_threshold,
)
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.queries import NEAR_DUPLICATE_TEXTS_SQL, near_duplicate_texts
from holdfast.llm.shingles import shingle_hashes
from holdfast.sources.scratch import workspace
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_df,
    random_words,
    reference_components,
    with_clashing_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    components = reference_components(sets, edges)
    degree = Counter(node for edge in edges for node in edge)
    sizes = Counter(components.values())
    return [
        (node, len(sets[node]), components[node], sizes[components[node]], degree[node])
        for node in sets
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


@pytest.fixture(scope="module")
def tangled() -> list[tuple]:
    """Build a corpus of borderline near-duplicates, sliding windows, a shared prefix, duplicates and edge cases."""
    rng = random.Random(3)
    original = random_words(rng, 130)
    prefix = random_words(rng, 62)
    stream = random_words(rng, 200)
    long_doc = random_words(rng, 30_000)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(150)]
    texts += [stream[start : start + 64] for start in range(0, 120, 4)]
    texts += [prefix + random_words(rng, rng.randrange(14)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(60)]
    texts += [random_words(rng, 50)] * 100 + [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE ",
        "Ä b",
        "ä b",
        "a b",
        "a b",
        "a\x0bb",
        "x " * 500,
        "x x x x",
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÄ \n\t\x0c ", max_size=14), min_size=2, max_size=5
    ),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_hashes(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_count_tree_candidates_match_jaccard_upper_bound():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    pools = rng.integers(0, 1 << 63, (20, 300)).astype(np.uint64)
    sets = [
        rng.choice(pools[i % 20], rng.integers(230, 300), replace=False)
        for i in range(200)
    ]
    counts = to_count_matrix([count_vector(hashes) for hashes in sets])
    sizes = counts.sum(axis=1)
    is_candidate = CountTree(counts).candidates(counts, threshold)
    assert (
        is_candidate
        == meets_jaccard_threshold(
            np.minimum(counts[:, None], counts).sum(axis=2),
            sizes[:, None],
            sizes,
            threshold,
        )
    ).all()
    overlaps = np.array(
        [[len(np.intersect1d(a, b, assume_unique=True)) for b in sets] for a in sets]
    )
    assert is_candidate[
        meets_jaccard_threshold(overlaps, sizes[:, None], sizes, threshold)
    ].all()
    assert not is_candidate[overlaps == 0].any()


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((900, node) for node in range(100, 400)),
        (7, 7),
        (1000, 1001),
        (1001, 1000),
    ]
    expected = reference_components(range(1002), edges)
    assert local_connected_components(
        np.arange(1002), *np.array(edges).T
    ).tolist() == list(expected.values())
    with workspace() as store:
        components_df = connected_components(
            make_df(spark, edges, "node long, other long"), store
        )
        assert_same_rows(
            components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )


def test_counts_each_link_once_across_tiles(spark, tangled, as_if_large):
    groups_df = JaccardJoin(4, 0.85, tile_texts=16, rarity_bits=6).groups(
        make_df(spark, tangled), count_links=True
    )
    assert_same_rows(groups_df, brute_force_clusters(tangled, 4, 85))


def test_resolving_dense_clusters_first_preserves_components(spark, tangled):
    groups_df = JaccardJoin(tile_texts=16).groups(
        with_clashing_columns(make_df(spark, tangled))
    )
    assert_same_rows(
        groups_df, [row[:4] for row in brute_force_clusters(tangled, 5, 80)]
    )


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    original_tiled = jaccard_join.tiled
    row_counts = []

    def tiled_spy(*args):
        tiles_df = original_tiled(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "tiled", tiled_spy)
    # Each near-duplicate matches only the original, which is the last row.
    rng = random.Random(2)
    original = random_words(rng, 100)
    texts = [*(original + random_words(rng, 15) for _ in range(799)), original]
    groups_df = JaccardJoin(tile_texts=8).groups(
        make_df(spark, enumerate(map(" ".join, texts)))
    )
    assert_same_rows(
        groups_df.select("component_id", "component_size").distinct(), [(0, 800)]
    )
    assert sum(row_counts) < 5 * 800


def test_deduplicate_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, as_if_large
):
    a, b, c = (" ".join(random_words(random.Random(seed), 60)) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, f"{a} more"),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (8, None),
        (6, ""),
    ]
    deduped_df = JaccardJoin().deduplicate(with_clashing_columns(make_df(spark, rows)))
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(5, a), (5, b), (None, c), (7, None), (8, None), (6, "")],
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin().groups(make_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_same_rows(
            near_duplicate_texts(spark, sample),
            connection.sql(NEAR_DUPLICATE_TEXTS_SQL).fetchall(),
        )
