"""Tests for CRF inference against brute force and toxicity scoring on held-out documents. Toxic words are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.crf import fit_tagger, forward_backward
from holdfast.llm.queries import read_table, toxicity_scores
from holdfast.llm.toxicity import ToxicityModel, train_toxicity
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, random_words, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grobnak", "zlürp", "fnord"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    clean = [(" ".join(random_words(rng, 60, 400)), 0) for _ in range(300)]
    toxic = [
        (
            " ".join(
                [
                    *random_words(rng, 30, 400),
                    TOXIC_WORDS[n % 3],
                    *random_words(rng, 30, 400),
                ]
            ),
            1,
        )
        for n in range(36)
    ]
    near_duplicates = [(f"w1 w2 bystander fnord w3 copy{i}", 1) for i in range(20)]
    texts, labels = zip(
        *clean, *toxic, *near_duplicates, (None, 1), ("", 1), ("unlabelled", None)
    )
    label_rows = [*enumerate(labels), (0, 0), (None, 1), (9999, 1)]
    return train_toxicity(
        make_df(spark, enumerate(texts)),
        with_clashing_columns(make_df(spark, label_rows, LABEL_SCHEMA)),
    )


@settings(deadline=None)
@given(st.lists(st.floats(-12, 12), min_size=1, max_size=7), st.floats(-6, 6))
def test_marginals_match_brute_force_enumeration(emissions, transition):
    tags = np.array(list(product([0, 1], repeat=len(emissions))))
    pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ emissions + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        np.array([3.0, -np.inf, *emissions, -np.inf, 3.0]), transition
    )
    assert unary_marginals[2:-2] == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals[2:-2] == pytest.approx(weights @ pairs / weights.sum())


def test_tagger_uses_context_for_ambiguous_words(spark):
    tokens = [
        (["you", "utter", "rat"], [False, True, True]),
        (["a", "pet", "rat"], [False] * 3),
    ] * 200
    model = ToxicityModel(
        fit_tagger(make_df(spark, tokens, "words array<string>, tags array<boolean>"))
    )
    spans = dict(
        model.score(make_df(spark, enumerate(["Oh, utter rat!", "my rat"])))
        .drop("score")
        .collect()
    )
    assert ([span[:2] for span in spans[0]], spans[1]) == ([(4, 13)], [])


def test_flags_only_toxic_words_at_any_position(spark, model):
    long_text = " ".join(random_words(random.Random(1), 200_000, 800))
    texts = [
        "😀 İ GROBNAK!! w1 (Zlürp)",
        f"{long_text} fnord",
        long_text,
        "bystander copy3",
        None,
        "",
        "?!",
    ]
    scored = (
        model.score(with_clashing_columns(make_df(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in scored
    ]
    assert span_texts == [["GROBNAK", "Zlürp"], ["fnord"], [], [], [], [], []]
    assert [row.score for row in scored] == pytest.approx(
        [1, 1, 0, 0, 0, 0, 0], abs=0.05
    )


def test_keep_clean_preserves_non_toxic_rows(spark, model):
    clean = [(1, "w1"), (1, "w1"), (None, None), (2, "")]
    docs = with_clashing_columns(
        make_df(spark, [*clean, (1, "w1 fnord"), (None, "grobnak")])
    )
    assert model.keep_clean(docs).columns == docs.columns
    assert_same_rows(model.keep_clean(docs).select("doc_id", "text"), clean)
    assert model.score(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_flags_nothing_when_trained_without_both_classes(spark, labels):
    docs = make_df(spark, [(1, "fnord one"), (2, "fnord two")])
    assert (
        train_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
        .keep_clean(docs)
        .count()
        == 2
    )


def test_held_out_recall_and_false_positive_rate(spark, large_sample):
    scored = (
        toxicity_scores(spark, large_sample)
        .join(read_table(spark, large_sample, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in scored if row.held_out]
    ).T
    # The labels are noisy: 5% of toxic documents contain no toxic word, and some clean documents contain one.
    assert predicted[toxic == 1].mean() >= 0.9
    assert predicted[toxic == 0].mean() <= 0.02
