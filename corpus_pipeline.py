"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus table directory.
All stages except the last preserve every input column, including extra ones. Texts are never truncated,
ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.jaccard_join import JaccardJoin
from holdfast.llm.mixing import plan_mix
from holdfast.llm.pii import train_pii
from holdfast.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    default_packer,
    read_table,
    toxicity_model,
)
from holdfast.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null and empty texts are kept."""
    return toxicity_model(docs, sf_dir).keep_clean(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by the Jaccard similarity of their five-word shingles (threshold 0.8).

    Keeps the smallest id in each connected component, and all documents that contain no words.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = train_pii(docs).redact(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Documents with no words are dropped."""
    return plan_mix(docs, SOURCE_WEIGHTS).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicates, into 2,048-token sequences. Null texts count as empty."""
    return default_packer().layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
