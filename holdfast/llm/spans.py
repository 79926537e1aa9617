"""Column expressions that find and replace text spans within a row, without shuffles or Python UDFs.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_MATCHES_SCHEMA = (
    "array<struct<start:int, end:int, value:string, before:string, after:string>>"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of for every reference and array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Appending to an array copies it, so an array of length n is scanned in blocks of sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_item(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_item)

    def scan_in_blocks(items: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(items))).cast("int")

        def append_block(acc: Column, start: Column) -> Column:
            block = scan(F.slice(items, start, block_size), F.element_at(acc, -1))
            return F.concat(acc, F.slice(block, 2, block_size))

        block_starts = F.sequence(F.lit(1), F.size(items), block_size)
        return F.slice(
            F.aggregate(
                block_starts, F.array(F.lit(0)).cast("array<int>"), append_block
            ),
            2,
            F.size(items),
        )

    return let(values, scan_in_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``start``, ``end`` and ``value``, plus unmatched context ``before`` and ``after`` it.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            before = F.substr(gaps[index], F.lit(-_CONTEXT_CHARS))
            after = gaps[index + 1]
            value = values[index]
            return F.struct(
                end - F.length(value),
                end,
                value,
                before,
                F.substring(after, 1, _CONTEXT_CHARS),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(strides, operator.add), build_match).cast(
            _MATCHES_SCHEMA
        )

    def build_if_nonempty(values: Column) -> Column:
        matches = let(
            F.split(text, pattern, -1), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_nonempty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement(span, length)``. The first field of a span must be ``start``.

    If spans overlap, the later one replaces only the characters not already covered, if any.
    """

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            remaining = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                remaining > 0,
                F.concat(
                    slice_text(prev_end, span["start"]), replacement(span, remaining)
                ),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_if_nonempty(sorted_spans: Column) -> Column:
        inputs = F.struct(
            prefix_scan(sorted_spans["end"], F.greatest).alias("reach"),
            F.split(text, "").alias("chars"),
        )
        replaced = let(
            inputs,
            lambda bound: rebuild_text(sorted_spans, bound["reach"], bound["chars"]),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(F.sort_array(spans), replace_if_nonempty)
