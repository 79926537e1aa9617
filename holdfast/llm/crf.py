"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

The score of a tag sequence is the sum of the emission scores of its tagged words, plus a transition weight for
each pair of adjacent tagged words. With two tags, this parameterization is fully general. A word's emission
score is a bias plus the weights of its features: the word itself and its prefixes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.llm.fitting import minimize
from holdfast.llm.frames import map_texts

WORD_CACHE_SIZE = 1 << 17
_STEM_LENGTHS = (4, 5, 6, 7)
_WEIGHT_DECAY = 0.01


def word_features(word: str) -> list[str]:
    """Return the features of a lowercase word. Prefix features end with a dash."""
    return [
        word,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


@dataclass(frozen=True)
class Tagger:
    """Parameters of a fitted CRF. With empty weights and the default bias, no words are tagged."""

    weights: Mapping[str, float]
    bias: float = -20.0
    transition: float = 0.0

    def emission(self, word: str) -> float:
        return self.bias + sum(
            self.weights.get(feature, 0.0) for feature in word_features(word.lower())
        )


def forward_backward(
    emissions: np.ndarray, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word is tagged, and that both it and the previous word are.

    An emission score of ``-inf`` acts as a sequence separator, so one call can process a whole batch.
    """
    odds = np.exp(np.minimum(emissions, 100))
    transition_factor = np.exp(transition)
    forward = _forward_messages(odds, transition_factor)
    backward = _forward_messages(odds[::-1], transition_factor)[::-1]
    joint_odds = odds * forward * backward
    tag_probs = joint_odds / (1 + joint_odds)
    prev_odds = np.concatenate([[0], transition_factor * odds * forward])[:-1]
    return tag_probs, tag_probs * prev_odds / (1 + prev_odds)


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Compute the factor by which the preceding words scale each word's odds.

    The recurrence is vectorized over all positions, then recomputed only where its input changed. A word's
    influence decays quickly along the chain, so this converges in a few iterations for any text length.
    """
    messages = np.ones(len(odds))
    stale_indices = np.arange(1, len(odds))
    while len(stale_indices):
        prev_odds = odds[stale_indices - 1] * messages[stale_indices - 1]
        updated = (1 + transition_factor * prev_odds) / (1 + prev_odds)
        has_changed = np.abs(updated - messages[stale_indices]) > 1e-13 * updated
        messages[stale_indices] = updated
        stale_indices = stale_indices[has_changed & (stale_indices < len(odds) - 1)] + 1
    return messages


def fit_tagger(tokens_df: DataFrame, max_examples: int = 100_000) -> Tagger:
    """Fit a CRF by maximum likelihood on a materialized DataFrame of lowercase ``words`` and boolean ``tags``.

    Only features of tagged words get weights. A word with none of these features is almost certainly untagged,
    so the chain can be split there. Spark therefore aggregates the texts into counts of the distinct runs of
    words between split points. The ``max_examples`` most frequent tagged words and runs are collected to the
    driver for fitting.
    """
    tagged_df = tokens_df.select(
        F.explode(F.filter("words", lambda _, i: F.col("tags")[i])).alias("word")
    )
    top_words_df = (
        tagged_df.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(max_examples)
    )
    features = frozenset(
        feature for word, _ in top_words_df.collect() for feature in word_features(word)
    )
    if not features:
        return Tagger({})

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_weight = lru_cache(WORD_CACHE_SIZE)(
            lambda word: not features.isdisjoint(word_features(word))
        )
        for batch in batches:
            run_counts = Counter({(("",), (False,)): 0})
            for words, tags in zip(batch["words"], batch["tags"]):
                words, tags = (
                    scalar.values.to_numpy(zero_copy_only=False).tolist()
                    for scalar in (words, tags)
                )
                start = 0
                for is_weighted, run in groupby(words, has_weight):
                    run = tuple(run)
                    key = (
                        (run, tuple(tags[start : start + len(run)]))
                        if is_weighted
                        else (("",), (False,))
                    )
                    run_counts[key] += 1 if is_weighted else len(run)
                    start += len(run)
            yield pa.record_batch(
                [*map(pa.array, zip(*run_counts)), pa.array(run_counts.values())],
                ["words", "tags", "n"],
            )

    partial_counts_df = map_texts(
        tokens_df.select("words", "tags"),
        count_runs,
        "words array<string>, tags array<boolean>, n long",
    )
    runs_df = partial_counts_df.groupBy("words", "tags").agg(F.sum("n").alias("n"))
    return _fit(
        runs_df.orderBy(F.desc("n"), "words", "tags").limit(max_examples).collect(),
        sorted(features),
    )


def _fit(runs: Sequence[Row], features: Sequence[str]) -> Tagger:
    words = [word for run in runs for word in (*run.words, None)]
    tags = np.array([tag for run in runs for tag in (*run.tags, False)], float)
    counts = np.repeat([run.n for run in runs], [len(run.words) + 1 for run in runs])
    is_separator = np.array([word is None for word in words])
    feature_to_id = {feature: i for i, feature in enumerate(features)}
    occurrences = [
        (i, feature)
        for i, word in enumerate(words)
        for feature in word_features(word or "")
    ]
    positions, feature_ids = np.array(
        [(i, feature_to_id[name]) for i, name in occurrences if name in feature_to_id]
    ).T
    tagged_pairs = tags * np.roll(tags, 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias = parameters[0]
        transition = parameters[1]
        weights = parameters[2:]
        emissions = np.where(
            is_separator,
            -np.inf,
            bias + np.bincount(positions, weights[feature_ids], len(words)),
        )
        tag_probs, pair_probs = forward_backward(emissions, transition)
        errors = counts * (tag_probs - tags)
        weight_gradients = (
            np.bincount(feature_ids, errors[positions], len(features))
            + _WEIGHT_DECAY * weights
        )
        return np.concatenate(
            [
                [errors.sum(), counts @ (pair_probs - tagged_pairs) + transition],
                weight_gradients,
            ]
        )

    bias, transition, *weights = minimize(compute_gradient, len(features) + 2).tolist()
    return Tagger(dict(zip(features, weights)), bias, transition)
