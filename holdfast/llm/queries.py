"""Queries that run each operator with its production settings on a folder of corpus tables.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.embedding_dedup import EmbeddingDedup
from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.main_text import train_content_model
from holdfast.llm.mixing import plan_mix
from holdfast.llm.neighbours import build_index
from holdfast.llm.packing import Packer
from holdfast.llm.pii import train_pii
from holdfast.llm.pii_labelers import BASE_PATTERNS
from holdfast.llm.sharding import Sharder
from holdfast.llm.toxicity import ToxicityModel, train_toxicity
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlFilter,
    label_pages_by_content,
)
from holdfast.sources.scratch import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
SHARDS = 24
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# DuckDB reference implementation of ``near_duplicate_texts``; not designed to scale.
NEAR_DUPLICATE_TEXTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place : place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_packer() -> Packer:
    """Create a packer for 2,048-token sequences, using the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return Packer(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        capacity=2048,
        end_id=0,
    )


def is_held_out() -> Column:
    """Check whether a document is in the holdout set, the third of the corpus reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of every page."""
    pages = read_table(spark, folder, "pages")
    extracted = train_content_model(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a SHA-256 digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, folder, "documents")
    spans_df = (
        train_pii(docs)
        .find(docs)
        .withColumn("base", F.filter("spans", lambda span: span["is_base"]))
    )
    digest = F.sha2(format_spans(F.col("base")), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(width=4, threshold=0.85).groups(
        read_table(spark, folder, "documents")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Within each label, cluster embeddings with a cosine similarity of at least 0.93."""
    return EmbeddingDedup(threshold=0.93).groups(
        read_table(spark, folder, "embeddings")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture the same size as the corpus."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).shares()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and list its toxic spans as ``start:end``."""
    docs = read_table(spark, folder, "documents")
    offsets = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    scored = toxicity_model(docs, folder).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )


def document_shards(
    spark: SparkSession, folder: str, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size; ``slot`` is a document's position in its shard.

    The slot map is persisted in ``map_folder``. If omitted, a new map is created in a scratch directory.
    """
    sharder = Sharder(map_folder or new_scratch_dir(spark, "slot-maps"))
    return sharder.assign(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the content of its host's pages."""
    pages = read_table(spark, folder, "pages")
    return UrlFilter(URL_RULES).judge(pages, label_pages_by_content(pages))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return default_packer().layout(read_table(spark, folder, "documents"))
