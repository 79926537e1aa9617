"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags have negative scores, based on naive Bayes weights learned from labelled
pages. A word's score is its probability of being content, and a tag's penalty is proportional to its
probability of not being content. A single linear scan then finds the contiguous region with the highest sum.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import chunk_batches
from holdfast.llm.frames import bounded_sample
from holdfast.llm.html_tokens import (
    ARTICLE,
    BESIDE,
    FURNITURE,
    INSET,
    MAIN,
    Token,
    tokenize,
)

# Maximum penalty per tag and minimum score for a region to count as content, both measured in words.
_TAG_COST = 3.0
_MIN_REGION_SCORE = 0.05

# Clipping limits for learned log-odds, and the pseudo-count used to smooth them towards the defaults.
_ZONE_LIMIT = 20.0
_OTHER_LIMIT = 2.5
_DEFAULT_OBSERVATIONS = 50

# Default content log-odds for features not seen in any labelled page.
_ZONE_WEIGHTS = {ARTICLE: 20.0, INSET: 20.0, MAIN: 6.0, BESIDE: -20.0, FURNITURE: -20.0}
DEFAULT_WEIGHTS = {
    **{
        f"{kind}_zone={zone}": weight
        for kind in ("word", "tag")
        for zone, weight in _ZONE_WEIGHTS.items()
    },
    **{
        f"tag={name}": 2.5
        for name in "b blockquote br code em h1 h2 h3 i p pre strong".split()
    },
    **{f"holder={name}": 2.0 for name in "blockquote h1 h2 h3 p pre".split()},
    **{
        "length=1": -1.5,
        "length=2": -1.0,
        "length=3": -0.5,
        "length=5": 1.0,
        "length=6": 2.5,
    },
    **{"links=1": -2.0, "links=2": -2.5},
}


@dataclass(frozen=True)
class ContentModel:
    """Main text extractor. ``weights`` maps each token feature to its contribution to the content log-odds."""

    weights: Mapping[str, float] = field(default_factory=lambda: DEFAULT_WEIGHTS)

    def extract(
        self, pages: DataFrame, html_column: str = "html", text_column: str = "text"
    ) -> DataFrame:
        """Set ``text_column`` to the ``main_text`` of each page, preserving all rows and other columns."""

        @F.arrow_udf("string")
        def extract_main_text(html_batch: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(html.as_py()) for html in html_batch], pa.string()
            )

        return pages.withColumn(text_column, extract_main_text(html_column))

    def main_text(self, html: str | None) -> str:
        """Return the text of a page's highest-scoring region, excluding nested ads, forms and menus.

        Character references are decoded, and whitespace and block boundaries are normalized to single spaces.
        Null, empty and boilerplate-only pages return an empty string. Ties go to the first region.
        """
        tokens = tokenize(html)
        start, end = max_sum_region(map(self.score, tokens), _MIN_REGION_SCORE)
        content_tokens = [
            token
            for token in tokens[start:end]
            if token.text and token.zone not in (INSET, FURNITURE)
        ]
        blocks = (
            "".join(token.text for token in block)
            for _, block in groupby(content_tokens, lambda t: t.block)
        )
        return " ".join(" ".join(blocks).split())

    def score(self, token: Token) -> float:
        odds = math.exp(
            sum(self.weights.get(feature, 0.0) for feature in token.features)
        )
        return (-_TAG_COST if token.text is None else token.words * odds) / (1 + odds)


def max_sum_region(scores: Iterable[float], min_score: float = 0.0) -> tuple[int, int]:
    """Return the start and end of the maximum-sum subarray, or an empty range if no sum exceeds ``min_score``."""
    best_region = (0, 0)
    best_sum = min_score
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = (start, index + 1)
            best_sum = running_sum
    return best_region


def train_content_model(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 2000
) -> ContentModel:
    """Learn weights from a deterministic sample of at most ``sample_pages`` labelled pages.

    A page counts as labelled if an ``<article>`` element marks its content, whether added by the site or by an
    annotator. The weights generalize to pages without this markup. With no labelled pages, the defaults are used.
    """
    labelled = pages.select(F.col(html_column).alias("html")).filter(
        F.col("html").rlike("<(?i:article)")
    )
    sample = bounded_sample(labelled, F.col("html"), sample_pages, pages.count())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "html"):
            counts = Counter()
            for tokens in map(tokenize, batch["html"].to_pylist()):
                if any(token.zone == ARTICLE for token in tokens):
                    counts.update(
                        (name, token.zone in (ARTICLE, INSET))
                        for token in tokens
                        for name in token.features
                    )
            if counts:
                columns = [*zip(*counts), counts.values()]
                yield pa.record_batch(
                    list(map(pa.array, columns)), ["feature", "is_content", "n"]
                )

    partial_counts = sample.repartition("html").mapInArrow(
        count_features, "feature string, is_content boolean, n long"
    )
    counts = partial_counts.groupBy("feature", "is_content").sum("n").collect()
    return ContentModel(
        _naive_bayes_weights(
            Counter({(feature, is_content): n for feature, is_content, n in counts})
        )
    )


def _naive_bayes_weights(counts: Counter[tuple[str, bool]]) -> dict[str, float]:
    """Compute naive Bayes log-odds from each feature's counts inside and outside the content."""
    totals = Counter()
    for (feature, is_content), n in counts.items():
        totals[feature.partition("=")[0], is_content] += n
    weights = dict(DEFAULT_WEIGHTS)
    for feature in {feature for feature, _ in counts}:
        feature_type = feature.partition("=")[0]
        content_freq, other_freq = (
            counts[feature, label] / max(totals[feature_type, label], 1) + 1e-9
            for label in (True, False)
        )
        limit = _ZONE_LIMIT if feature_type.endswith("zone") else _OTHER_LIMIT
        log_odds = max(-limit, min(math.log(content_freq / other_freq), limit))
        observations = counts[feature, True] + counts[feature, False]
        blend_factor = observations / (observations + _DEFAULT_OBSERVATIONS)
        weights[feature] = blend_factor * log_odds + (1 - blend_factor) * weights.get(
            feature, 0.0
        )
    return weights
