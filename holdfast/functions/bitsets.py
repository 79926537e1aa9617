"""Bitset encoding for sets of days or months.

Consecutive periods are grouped into blocks, each stored as a bigint with one bit per period.
``bit_or`` computes unions and ``bit_count`` computes cardinality, both within Spark's fast hash aggregation.
Exact distinct counts then shuffle one row per key and block instead of one per key and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block holds as many whole weeks as fit in a bigint without using the sign bit.
_DAYS_PER_WEEK = 7
BLOCK_SIZE = 9 * _DAYS_PER_WEEK


def bit_mask(position: Column) -> Column:
    """Return ``1 << position`` as an exact bigint."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def highest_set_bit(column: str) -> Column:
    """Return the position of the highest set bit. Values must be positive."""
    return F.length(F.bin(column)) - 1


def as_bitset(period: Column) -> list[Column]:
    """Encode a single period as ``block`` and ``bits`` columns."""
    block = F.floor(period / BLOCK_SIZE).cast("int")
    return [block.alias("block"), bit_mask(F.pmod(period, BLOCK_SIZE)).alias("bits")]


def explode_bitset(df: DataFrame, period_column: str) -> DataFrame:
    """Explode each bitset into one row per period, replacing ``block`` and ``bits`` with ``period_column``."""
    return (
        df.withColumn(
            "_position", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SIZE - 1)))
        )
        .filter(F.getbit("bits", "_position") == 1)
        .withColumn(period_column, F.col("block") * BLOCK_SIZE + F.col("_position"))
        .drop("block", "bits", "_position")
    )


def contains(bits_column: str, period_column: str) -> Column:
    """Check whether a period is in the set. ``bits_column`` must hold the bitset for that period's block."""
    return F.getbit(bits_column, F.pmod(period_column, BLOCK_SIZE)) == 1


def last_period() -> Column:
    """Return the latest period encoded in the ``block`` and ``bits`` columns."""
    return F.col("block") * BLOCK_SIZE + highest_set_bit("bits")


def count_active_weeks(bits_column: str) -> Column:
    """Count the weeks in a block of days that have at least one day set."""
    week_masks = [
        ((1 << _DAYS_PER_WEEK) - 1) << first_day
        for first_day in range(0, BLOCK_SIZE, _DAYS_PER_WEEK)
    ]
    return sum(
        (F.col(bits_column).bitwiseAND(mask) != 0).cast("int") for mask in week_masks
    )


def rolling_week_bitset(bits: Column, prev_bits: Column) -> Column:
    """Return a bitset of the days in a block whose trailing seven-day window has at least one day set.

    ``prev_bits`` is the previous block's bitset, needed for windows that cross the block boundary.
    """
    rolling_bits = bits
    for offset in range(1, _DAYS_PER_WEEK):
        shifted_bits = F.shiftleft(bits, offset).bitwiseOR(
            F.shiftright(prev_bits, BLOCK_SIZE - offset)
        )
        rolling_bits = rolling_bits.bitwiseOR(shifted_bits)
    return rolling_bits.bitwiseAND((1 << BLOCK_SIZE) - 1)
