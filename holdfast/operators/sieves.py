"""Bloom filters that isolate the few rows needing a shuffle, so the rest can skip it.

Each filter is built from fingerprints and stored as a table of at most 2^20 64-bit words, so it is always
small enough to broadcast. It has no false negatives, but its false positive rate rises as it fills up.
Any processing of matched rows must therefore also be correct for false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fingerprint is the upper 40 bits of a hash: the top 20 index a word, and three 6-bit fields select its bits.
_UNUSED_BITS = 24
_WORD_SHIFT = 44
_BIT_SHIFTS = (24, 30, 36)


def fingerprint(*columns: str | Column) -> Column:
    """Return a truncated hash that is cheap to shuffle. Equal values of one type match; collisions are rare."""
    return F.xxhash64(*columns).bitwiseAND(-1 << _UNUSED_BITS)


def build_bitmap_filter(rows: DataFrame, mark: Column) -> DataFrame:
    """Build a Bloom filter over ``rows`` from the fingerprint expression ``mark``."""
    return rows.groupBy(_word(mark).alias("_word")).agg(
        F.bit_or(_bits(mark)).alias("_bits")
    )


def split_by_bitmap_filter(
    rows: DataFrame, mark: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (possible matches, definite non-matches) by probing the filter with fingerprint ``mark``."""
    might_contain = (_word(mark) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(_bits(mark)) == _bits(mark)
    )
    bitmap = F.broadcast(bloom_filter)
    return rows.join(bitmap, might_contain, "left_semi"), rows.join(
        bitmap, might_contain, "left_anti"
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into (possible duplicates, definitely unique rows). Null keys compare equal.

    Only fingerprints are shuffled. ``rows`` should be cheap to recompute.
    """
    duplicates = (
        rows.groupBy(fingerprint(key).alias("mark")).count().filter(F.col("count") > 1)
    )
    return split_by_bitmap_filter(
        rows, fingerprint(key), build_bitmap_filter(duplicates, F.col("mark"))
    )


def _word(mark: Column) -> Column:
    return F.shiftrightunsigned(mark, _WORD_SHIFT)


def _bits(mark: Column) -> Column:
    positions = [
        F.shiftrightunsigned(mark, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
