"""Test embedding deduplication and nearest neighbour search against brute-force results."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.embedding_dedup import EmbeddingDedup
from holdfast.llm.neighbours import build_index, fit_quantizer
from holdfast.llm.queries import nearest_neighbours, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, reference_components, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
]


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities, with the diagonal shifted below -1 to exclude self-matches."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def test_groups_and_link_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((300, 32))
    # Pairs near the threshold, a loose cluster, a dense cluster with a third of the rows, and exact duplicates.
    clusters = [
        (centres, 0),
        (centres, 0.38),
        (centres[[0] * 150], 0.26),
        (centres[[1] * 400], 0.05),
    ]
    vectors = np.vstack(
        [means + noise * rng.standard_normal(means.shape) for means, noise in clusters]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[[700] * 50]]))
    labels = rng.random(len(vectors)) < 0.1
    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = make_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist()),
        EMBEDDING_SCHEMA,
    )
    assert_same_rows(
        EmbeddingDedup(window=16, recall=0.99999).groups(df),
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in components.items()
        ],
    )


def test_finds_pairs_in_anisotropic_embeddings(spark):
    rng = np.random.default_rng(3)
    originals = 1.7 + rng.standard_normal((500, 64))
    vectors = np.vstack([originals, originals + 0.7 * rng.standard_normal((500, 64))])
    df = make_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    link_count = sum(
        row.n_links
        for row in EmbeddingDedup(window=16, recall=0.99).groups(df).collect()
    )
    assert 0.97 <= link_count / (cosine_similarity_matrix(vectors) >= 0.93).sum() <= 1


def test_links_duplicate_rows_but_not_degenerate_vectors(spark):
    unmatched = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(DEGENERATE_VECTORS * 2)
    ]
    unmatched += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e200], 1),
        (None, [1e-200, 0.0, 0.0], 1),
    ]
    assert_same_rows(
        EmbeddingDedup().groups(
            with_clashing_columns(
                make_df(spark, unmatched + duplicates, EMBEDDING_SCHEMA)
            )
        ),
        [
            *((row[0], 0, row[0], True) for row in unmatched),
            *((row[0], 3, 30, row[0] == 30) for row in duplicates),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], EMBEDDING_SCHEMA)
    assert EmbeddingDedup().groups(empty_df).collect() == []
    assert build_index(empty_df).search(empty_df, 5).collect() == []


def test_pass_count_grows_with_rows_per_label():
    assert (
        EmbeddingDedup().passes(10)
        < EmbeddingDedup().passes(10**4)
        < EmbeddingDedup().passes(10**8)
    )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((20, 96)).repeat(
        50, axis=0
    ) + 0.5 * rng.standard_normal((1000, 96))
    quantizer = fit_quantizer(vectors, seed=0)
    assert quantizer.projection.T @ quantizer.projection == pytest.approx(
        np.eye(64), abs=1e-9
    )
    projected = (vectors - quantizer.centre) @ quantizer.projection
    assert (
        np.abs(projected).sum()
        > 1.05 * np.abs(projected @ np.linalg.qr(rng.standard_normal((64, 64))).Q).sum()
    )


@pytest.mark.parametrize(("radius", "cell_rows"), [(2, 8192), (13, 20), (26, 100)])
def test_probing_retrieves_all_codes_within_hamming_radius(spark, radius, cell_rows):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.standard_normal((200, 6)), 1 + 0.03 * rng.standard_normal((100, 6))]
    )
    df = make_df(spark, zip(range(300), vectors.tolist()), EMBEDDING_SCHEMA)
    index = replace(build_index(df), cell_rows=cell_rows)
    codes = {row.id: row.code % 2**64 for row in index.rows.collect()}
    pairs = [
        (a, b, (codes[a] ^ codes[b]).bit_count())
        for a in range(0, 300, 2)
        for b in codes
        if a != b
    ]
    result_df = index.within(df.filter("vec_id % 2 = 0"), radius, k=300)
    assert_same_rows(
        result_df.select("query_id", "vec_id", "distance"),
        [row for row in pairs if row[2] <= radius],
    )


def test_sample_search_meets_recall_target_with_exact_scores(spark, large_sample):
    rows = read_table(spark, large_sample, "embeddings").orderBy("vec_id").collect()
    exact_scores = cosine_similarity_matrix(np.array([row.embedding for row in rows]))
    hits = (
        nearest_neighbours(spark, large_sample)
        .orderBy("query_id", F.desc("score"))
        .collect()
    )
    assert [row[:2] for row in hits] == [
        (query_id, n + 1) for query_id in range(0, len(rows), 50) for n in range(5)
    ]
    assert [row.score for row in hits] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in hits], 1e-12
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-exact_scores[row.query_id])[:5] for row in hits]
        )
        >= 0.95
    )


def test_search_handles_outlier_query_and_breaks_ties_by_smallest_id(spark):
    duplicates = [(vec_id, [1.0, 2.0]) for vec_id in (*range(10, 400), 11, 11, None)]
    df = with_clashing_columns(
        make_df(
            spark,
            [*enumerate(DEGENERATE_VECTORS), *duplicates, (9, [-1.0])],
            EMBEDDING_SCHEMA,
        )
    )
    result_df = build_index(df).search(df.filter("vec_id <= 10"), k=2)
    assert_same_rows(
        result_df,
        [
            (9, 1, 10, -(0.2**0.5)),
            (9, 2, 11, -(0.2**0.5)),
            (10, 1, 11, 1.0),
            (10, 2, 12, 1.0),
        ],
    )


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    df = make_df(
        spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0])], EMBEDDING_SCHEMA
    )
    assert_same_rows(
        build_index(df).search(df.filter("vec_id = 0"), k=5),
        [(0, 1, 2, 0.0), (0, 2, 1, -1.0)],
    )
