"""Word shingling and sketches for near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.llm.arrays import column_to_numpy, chunk_batches, concat_ranges
from holdfast.llm.count_tree import count_vector
from holdfast.llm.frames import map_texts

# Per-task shingle counts are split into this many parts so that they can be summed in parallel.
_PARTS = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ``width``-word shingles, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width`` words
    produces a single shingle. Null texts and texts without words produce none.
    """
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    words = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + width) - (lengths + width)
    padded = np.zeros((lengths + width).sum() + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29

    counts = np.where(
        pc.binary_length(trimmed).to_numpy() > 0, np.maximum(lengths - width + 1, 1), 0
    )
    return [hashes[start : start + count] for start, count in zip(starts, counts)]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_sketches(
    texts: DataFrame, width: int, threshold: Fraction, bucket_bits: int
) -> DataFrame:
    """Build a sketch of the shingle set for each (``locator``, ``text``) row.

    ``size`` is the set's cardinality, ``fingerprint`` its 128-bit hash and ``counts`` its count vector.
    ``rarest`` holds its first shingles in a corpus-wide order, for prefix filtering. The prefix is just long
    enough that any two sets meeting the similarity threshold must share one of its shingles.
    """
    num_buckets = 1 << bucket_bits
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(
        _rarity_ranks(texts, width, num_buckets)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Replacing a hash's bucket with the bucket's rank sorts rare shingles first without adding collisions.
        high_bits = broadcast_ranks.value.astype(np.uint64) << (64 - bucket_bits)
        for batch in chunk_batches(batches, "text"):
            doc_hashes = shingle_hashes(batch["text"], width)
            sets = [
                distinct(
                    high_bits[hashes & (num_buckets - 1)] | (hashes >> bucket_bits)
                )
                for hashes in doc_hashes
            ]
            prefixes = [
                shingles[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
                for shingles in sets
            ]
            columns = {
                "locator": batch["locator"],
                "size": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(map(_fingerprint, sets), pa.binary()),
                "counts": pa.array(map(count_vector, sets), pa.binary()),
                "rarest": pa.array(
                    [prefix.view(np.int64) for prefix in prefixes], pa.list_(pa.int64())
                ),
            }
            yield pa.record_batch(columns)

    sketch_fields = StructType.fromDDL(
        "size long, fingerprint binary, counts binary, rarest array<long>"
    )
    return map_texts(
        texts, sketch_batches, StructType([texts.schema["locator"], *sketch_fields])
    )


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _rarity_ranks(texts: DataFrame, width: int, num_buckets: int) -> np.ndarray:
    """Rank hash buckets by their corpus-wide shingle count, in ascending order."""
    schema = "part long, counts binary"
    shape = (min(_PARTS, num_buckets), -1)

    def to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([counts.tobytes() for counts in parts.values()], pa.binary())
        return pa.record_batch(
            {"part": pa.array(parts.keys(), pa.int64()), "counts": counts}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in chunk_batches(batches, "text"):
            hashes = np.concatenate(shingle_hashes(batch["text"], width))
            np.add.at(counts, hashes.view(np.int64) & (num_buckets - 1), 1)
        yield to_record_batch(
            {
                part: values
                for part, values in enumerate(counts.reshape(shape))
                if values.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(
                column_to_numpy(batch, "part"), column_to_numpy(batch, "counts")
            ):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield to_record_batch(sums)

    totals = np.zeros(num_buckets, np.int64).reshape(shape)
    partial_counts = map_texts(texts.select("text"), count_shingles, schema)
    for part, counts in (
        partial_counts.repartition("part").mapInArrow(merge_counts, schema).collect()
    ):
        totals[part] = np.frombuffer(counts, np.int64)
    ranks = np.empty(num_buckets, np.uint32)
    ranks[np.argsort(totals, axis=None, kind="stable")] = np.arange(num_buckets)
    return ranks
