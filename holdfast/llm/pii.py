"""Weakly supervised PII detection and redaction, using only built-in DataFrame functions.

Valid e-mail addresses, IP addresses, card numbers and international phone numbers are always detected. Other
candidates, such as names, keys and local phone numbers, get votes from pattern, gazetteer and context
labelers. Expectation-maximisation estimates each labeler's reliability from their agreement across the corpus.
The resulting soft labels train a logistic classifier, which scores each candidate within its own row.

Training uses only counts per combination of votes and features. The number of combinations is bounded by the
labelers, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.fitting import logistic, minimize
from holdfast.llm.pii_labelers import (
    BASE_PATTERNS,
    CANDIDATE_REGEX,
    KINDS,
    LABELERS,
    is_valid,
    classify_candidate,
)
from holdfast.llm.spans import let, find_matches, replace_spans
from holdfast.sources.literals import literal

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
_WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class PiiModel:
    """A fitted span classifier with the labelers' estimated ``reliabilities``.

    A candidate is PII if its probability is at least ``threshold``. Each row is searched independently and without
    truncation, so duplicate rows and null ids need no special handling. Null and empty texts have no spans.
    """

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    threshold: float = 0.7

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, ordered by ``KINDS`` and then by start offset.

        Each has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and an ``is_base`` flag for spans
        that bypass the classifier. Base spans of different kinds may overlap; other spans never overlap any span.
        """
        weights = literal(dict(self.weights), "map<string, double>")
        min_log_odds = math.log(self.threshold / (1 - self.threshold))

        def is_pii(span: Column) -> Column:
            def add_weight(acc: Column, feature: Column) -> Column:
                return acc + F.coalesce(F.try_element_at(weights, feature), F.lit(0.0))

            return span["is_base"] | (
                F.aggregate(_span_features(span), F.lit(0.0), add_weight)
                >= min_log_odds
            )

        def with_sort_key(span: Column) -> Column:
            fields = F.struct(
                *[
                    span[name].alias(name)
                    for name in ("start", "end", "kind", "is_base")
                ]
            )
            return F.struct(
                F.array_position(literal(KINDS, "array<string>"), span["kind"]),
                fields.alias("span"),
            )

        return F.sort_array(
            F.transform(F.filter(_find_candidates(text), is_pii), with_sort_key)
        )["span"]

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and PII ``spans``; other columns are ignored."""
        return docs.select(id_column, self.spans(F.col(text_column)).alias("spans"))

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span with its kind, such as ``[EMAIL]``. Null texts and other columns are unchanged."""
        text = F.col(text_column)
        redacted = replace_spans(
            text,
            self.spans(text),
            lambda span, _: F.format_string("[%S]", span["kind"]),
        )
        return docs.withColumn(text_column, redacted)


def train_pii(docs: DataFrame, text_column: str = "text") -> PiiModel:
    """Fit a model on the candidates in unlabeled texts. With no candidates, the model detects only base spans."""
    spans = docs.select(
        F.explode_outer(_find_candidates(F.col(text_column))).alias("span")
    ).dropna()
    feature_counts = sorted(
        spans.groupBy(_span_features(F.col("span"))).count().collect()
    )
    if not feature_counts:
        return PiiModel(dict.fromkeys(LABELERS, _PRIOR_RELIABILITY), {})
    counts = np.array([count for _, count in feature_counts], float)
    votes = np.array(
        [
            [(f"{name}=1" in row) - (f"{name}=-1" in row) for name in LABELERS]
            for row, _ in feature_counts
        ]
    )
    reliabilities = estimate_reliabilities(votes, counts)
    # Treat a candidate as non-PII when every labeler abstains.
    soft_labels = np.where(votes.any(axis=1), _posterior(votes, reliabilities), 0.0)

    feature_names = sorted({name for row, _ in feature_counts for name in row})
    design_matrix = np.array(
        [[name in row for name in feature_names] for row, _ in feature_counts], float
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            design_matrix.T
            @ (counts * (logistic(design_matrix @ weights) - soft_labels))
            + _WEIGHT_DECAY * weights
        )

    weights = minimize(gradient, len(feature_names))
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, steps: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by EM over vote combinations and their counts.

    Assumes labelers make independent errors and are no worse than chance. A single vote carries no information
    about its labeler, so only rows with multiple votes are used.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(steps):
        pii_prob = _posterior(votes, reliabilities)
        expected_correct = (counts * pii_prob) @ (votes > 0) + (
            counts * (1 - pii_prob)
        ) @ (votes < 0)
        smoothed = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = smoothed.clip(0.5, 0.999)
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return logistic(votes @ np.log(reliabilities / (1 - reliabilities)))


def _find_candidates(text: Column) -> Column:
    """Return a text's valid base spans, plus the candidates found after masking them."""
    text = F.coalesce(text, F.lit(""))

    def tag_match(match: Column, kind: Column, is_base: bool) -> Column:
        return match.withField("kind", kind).withField("is_base", F.lit(is_base))

    def find_base_spans(kind: str) -> Column:
        # The e-mail pattern is tried at every word, so skip texts with no "@", which is most of them.
        search_text = (
            F.when(text.contains("@"), text).otherwise("") if kind == "email" else text
        )
        valid_matches = F.filter(
            find_matches(search_text, BASE_PATTERNS[kind]),
            lambda match: is_valid(kind, match["value"]),
        )
        return F.transform(
            valid_matches, lambda match: tag_match(match, F.lit(kind), True)
        )

    def append_candidates(base_spans: Column) -> Column:
        masked = replace_spans(
            text, base_spans, lambda _, length: F.repeat(F.lit("#"), length)
        )
        candidates = let(
            masked, lambda masked_text: find_matches(masked_text, CANDIDATE_REGEX)
        )
        return F.concat(
            base_spans,
            F.transform(
                candidates,
                lambda match: tag_match(
                    match, classify_candidate(match["value"]), False
                ),
            ),
        )

    return let(F.concat(*map(find_base_spans, BASE_PATTERNS)), append_candidates)


def _span_features(span: Column) -> Column:
    """Encode a span's labeler votes and other features as strings such as ``gazetteer=1``."""
    features = {
        **{name: labeler(span) for name, labeler in LABELERS.items()},
        "kind": span["kind"],
        "base": span["is_base"],
        "length": F.least(F.floor(F.log2(F.length(span["value"]))), F.lit(6)),
        "assigned": span["before"].rlike("[=:] ?[\"']?$"),
    }
    return F.array(
        *[
            F.concat(F.lit(f"{name}="), value.cast("string"))
            for name, value in features.items()
        ]
    )
