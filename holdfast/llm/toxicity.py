"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF tags words, and forward-backward gives each word's marginal probability of being toxic. High-probability
words form the toxic spans, and a document's score is the probability that at least one candidate word is toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.llm.arrays import chunk_batches
from holdfast.llm.crf import WORD_CACHE_SIZE, Tagger, fit_tagger, forward_backward
from holdfast.llm.frames import attach, bounded_sample, map_texts
from holdfast.llm.token_labels import WORD_PATTERN, label_tokens
from holdfast.sources.scratch import workspace

# Probabilities below this threshold are not accumulated; otherwise any long text would score as toxic.
_MIN_TOKEN_PROBABILITY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Scores whole texts of any length, row by row.

    Null texts and texts without words score 0. Duplicate rows and rows with null ids are scored normally, and
    empty input produces an empty result.
    """

    tagger: Tagger

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``score`` (0 to 1) and toxic ``spans``. Other columns are ignored.

        Each span has a ``start`` and an exclusive ``end`` in code points, and its maximum word ``probability``.
        """
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts, marginals in self._tag(batches, "text"):
                spans = pa.array(
                    list(map(_find_toxic_spans, texts, marginals)), pa.list_(span_type)
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "score": list(map(_document_score, marginals)),
                        "spans": spans,
                    }
                )

        texts = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        score_fields = StructType.fromDDL(
            "score double, spans array<struct<start:long, end:long, probability:double>>"
        )
        scored = map_texts(
            texts, score_batches, StructType([texts.schema["id"], *score_fields])
        )
        return scored.withColumnRenamed("id", id_column)

    def keep_clean(
        self, docs: DataFrame, threshold: float = 0.7, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring below ``threshold``, preserving all columns. Requires no shuffle."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, marginals in self._tag(batches, text_column):
                yield batch.filter(
                    pa.array(
                        [_document_score(probs) < threshold for probs in marginals]
                    )
                )

        return map_texts(docs, filter_batches, docs.schema)

    def _tag(
        self, batches: Iterable[pa.RecordBatch], text_column: str
    ) -> Iterator[tuple[pa.RecordBatch, list[str], list[np.ndarray]]]:
        """Yield each chunk of rows with its texts and their per-word marginal probabilities."""
        emission = lru_cache(WORD_CACHE_SIZE)(self.tagger.emission)
        for batch in chunk_batches(batches, text_column):
            texts = batch[text_column].fill_null("").to_pylist()
            chains = [
                np.fromiter(
                    chain(map(emission, WORD_PATTERN.findall(text)), [-np.inf]), float
                )
                for text in texts
            ]
            marginals, _ = forward_backward(
                np.concatenate(chains), self.tagger.transition
            )
            yield batch, texts, np.split(
                marginals, np.cumsum([len(emissions) for emissions in chains])[:-1]
            )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_documents: int = 20_000,
) -> ToxicityModel:
    """Train a model from document-level labels, using a deterministic sample of ``sample_documents`` documents.

    Rows with a null label, id or text are ignored. Examples are deduplicated by id and by text, and count as
    toxic if any of their labels is toxic. Unless both classes are present, the model flags nothing as toxic.
    If token-level labels are already available, use ``ToxicityModel(fit_tagger(tokens))``.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).cast("boolean").alias("is_marked"),
    )
    any_toxic = F.max("is_marked").alias("is_marked")
    with workspace() as store:
        doc_labels = store(
            doc_labels.dropna()
            .groupBy("id")
            .agg(any_toxic)
            .join(texts, "id", "left_semi"),
            "labels",
        )
        sampled = store(
            bounded_sample(
                doc_labels, F.col("id"), sample_documents, doc_labels.count()
            ),
            "chosen-labels",
        )
        examples = store(
            attach(texts.dropna(), sampled, "id").groupBy("text").agg(any_toxic),
            "examples",
        )
        return ToxicityModel(fit_tagger(store(label_tokens(examples), "tokens")))


def _document_score(marginals: np.ndarray) -> float:
    return float(
        max(
            marginals.max(),
            1 - np.prod(1 - marginals[marginals >= _MIN_TOKEN_PROBABILITY]),
        )
    )


def _find_toxic_spans(text: str, marginals: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the spans of consecutive words whose toxicity probability exceeds 0.5."""
    is_toxic = marginals > 0.5
    if not is_toxic.any():
        return []
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    runs = np.flatnonzero(np.diff(is_toxic, prepend=False)).reshape(-1, 2)
    return [
        (
            word_spans[start][0],
            word_spans[end - 1][1],
            float(marginals[start:end].max()),
        )
        for start, end in runs
    ]
