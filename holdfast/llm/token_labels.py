"""Derive token-level labels from document-level labels.

A cue is a word or stem that occurs almost exclusively in positive documents, far more often than expected by chance.
Cue occurrences in positive documents are tagged positive, and all other words negative.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from holdfast.llm.arrays import chunk_batches
from holdfast.llm.crf import WORD_CACHE_SIZE, word_features
from holdfast.llm.frames import map_texts

WORD_PATTERN = re.compile(r"\w+")
_MIN_PRECISION = 0.75
_PHRASES_PER_DOCUMENT = 4
_TEXTS = pa.list_(pa.string())
_FLAGS = pa.list_(pa.bool_())


def label_tokens(examples: DataFrame, max_cues: int = 20_000) -> DataFrame:
    """Convert a materialized sample of non-null ``text`` and ``is_marked`` into rows of ``words`` and ``tags``.

    Candidate cues are limited to the ``max_cues`` features that occur in the most positive documents.
    """
    cues = _learn_cues(examples, max_cues)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_cue = lru_cache(WORD_CACHE_SIZE)(
            lambda word: not cues.isdisjoint(word_features(word))
        )
        for batch in chunk_batches(batches, "text"):
            doc_words = [_split_words(text) for text in batch["text"].to_pylist()]
            labels = batch["is_marked"].to_pylist()
            tags = [
                [is_positive and is_cue(word) for word in words]
                for words, is_positive in zip(doc_words, labels)
            ]
            yield pa.record_batch(
                {"words": pa.array(doc_words, _TEXTS), "tags": pa.array(tags, _FLAGS)}
            )

    return map_texts(examples, tag_batches, "words array<string>, tags array<boolean>")


def _split_words(text: str) -> list[str]:
    return list(map(str.lower, WORD_PATTERN.findall(text)))


def _make_feature_extractor() -> Callable[[str], set[str]]:
    """Return a function that extracts a text's word features, with an LRU cache for frequent words."""
    cached_features = lru_cache(WORD_CACHE_SIZE // 2)(
        lambda word: word_features(word.lower())
    )
    return lambda text: set(
        chain.from_iterable(map(cached_features, set(WORD_PATTERN.findall(text))))
    )


def _learn_cues(examples: DataFrame, max_cues: int) -> frozenset[str]:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_features = _make_feature_extractor()
        for batch in batches:
            positives, totals = Counter(), Counter()
            for text, is_positive in zip(batch["text"], batch["is_marked"].to_pylist()):
                features = extract_features(text.as_py())
                totals.update(features)
                positives.update(features if is_positive else ())
            counts = [
                pa.array(values, pa.int64())
                for values in (totals.values(), [positives[key] for key in totals])
            ]
            yield pa.record_batch(
                [pa.array(totals.keys(), pa.string()), *counts],
                ["feature", "seen", "marked"],
            )

    counts = map_texts(
        examples, count_features, "feature string, seen long, marked long"
    ).groupBy("feature")
    candidates = (
        counts.agg(F.sum("marked").alias("marked"), F.sum("seen").alias("seen"))
        .filter(
            (F.col("marked") > 1) & (F.col("marked") >= _MIN_PRECISION * F.col("seen"))
        )
        .orderBy(F.desc("marked"), "feature")
        .limit(max_cues)
    )
    negative_counts = {
        feature: total - positives for feature, positives, total in candidates.collect()
    }

    def match_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_features = _make_feature_extractor()
        for batch in chunk_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            matches = pa.array(
                [
                    sorted(negative_counts.keys() & extract_features(text))
                    for text in texts
                ],
                _TEXTS,
            )
            yield pa.record_batch(
                {
                    "suspects": matches,
                    "phrases": pa.array(map(_sample_phrases, texts), _TEXTS),
                }
            )

    positive_docs = map_texts(
        examples.filter("is_marked"),
        match_candidates,
        "suspects array<string>, phrases array<string>",
    )
    return _choose_cues(
        positive_docs.collect(),
        negative_counts,
        examples.filter("NOT is_marked").count(),
    )


def _sample_phrases(text: str) -> list[str]:
    """Sample the word trigrams with the smallest hashes, so that near-duplicates get mostly the same sample."""
    words = text.split()
    trigrams = {
        " ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
    }
    return heapq.nsmallest(
        _PHRASES_PER_DOCUMENT,
        trigrams,
        key=lambda trigram: (zlib.crc32(trigram.encode()), trigram),
    )


def _choose_cues(
    positive_docs: Sequence[Row], negative_counts: Mapping[str, int], num_negative: int
) -> frozenset[str]:
    """Select cues from the candidates in ``positive_docs``, given ``num_negative`` negative documents.

    Duplicates of a positive text would inflate the scores of its neutral words, so documents are clustered by
    their most frequent phrase and each cluster counts once. A word is a cue if it is statistically significant,
    or nearly so and shares a prefix with one that is. A stem must be significant among the clusters not yet
    covered by a cue.
    """
    phrase_counts = Counter(
        phrase for _, phrases in positive_docs for phrase in phrases
    )
    clusters = set()
    feature_clusters = defaultdict(set)
    for features, phrases in positive_docs:
        clusters.add(
            cluster := max(phrases, key=lambda phrase: (phrase_counts[phrase], phrase))
        )
        for feature in features:
            feature_clusters[feature].add(cluster)
    # Correct for multiple comparisons: each document adds tens of features that could score high by chance.
    min_score = math.log(20 * (len(clusters) + num_negative + 1))

    def score_feature(feature: str, subset: set[str]) -> float:
        """Return the log-likelihood ratio of the feature's positive rate against the base rate."""
        tp = len(feature_clusters[feature] & subset)
        fp = negative_counts[feature]
        if tp < _MIN_PRECISION * (tp + fp) or tp * num_negative <= fp * len(subset):
            return 0.0
        scale = (len(subset) + num_negative) / (tp + fp)
        return sum(
            n * math.log(n * scale / total)
            for n, total in ((tp, len(subset)), (fp, num_negative))
            if n
        )

    word_scores = {
        name: score_feature(name, clusters)
        for name in feature_clusters
        if not name.endswith("-")
    }
    prefixes = {word[:5] for word, score in word_scores.items() if score >= min_score}
    cues = {
        word
        for word, score in word_scores.items()
        if word[:5] in prefixes and score >= min_score / 3
    }

    uncovered, candidates = clusters.difference(
        *(feature_clusters[cue] for cue in cues)
    ), list(feature_clusters)
    while candidates:
        scores = {name: score_feature(name, uncovered) for name in candidates}
        candidates = [name for name in candidates if scores[name] > 0]
        # Break ties toward safer cues: whole words over stems, and longer stems over shorter ones.
        best = max(
            scores,
            key=lambda name: (scores[name], name in word_scores, len(name), name),
        )
        if scores[best] < min_score:
            break
        cues.add(best)
        uncovered -= feature_clusters[best]
    return frozenset(cues)
