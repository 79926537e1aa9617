"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

Each source is treated as a stream of words that cycles through its documents in a seeded random order. The
stream is split into fixed-size blocks. Block k of a source has the quotient target / (2k + 1), and the blocks
with the highest quotients are selected. Consecutive runs of selected blocks form the shards, so each shard has
integer per-source quotas that track the targets, and rounding error does not accumulate across shards.

All sorts are range-partitioned, so neither a huge source nor a huge number of sources ends up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total
from holdfast.llm.frames import attach, row_locator, resample_rows
from holdfast.operators.running import distributed_running_totals
from holdfast.session import get_shuffle_partitions
from holdfast.sources.literals import literal
from holdfast.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Shrink blocks for a small corpus so that an average source still has this many, keeping rounding error low.
_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. ``seats`` maps each selected (``origin``, ``block``) to its ``shard``."""

    seats: DataFrame
    placed: DataFrame
    block_words: int
    id_column: str
    row_key: Column

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "origin.source").agg(
            F.count("*").alias("blocks")
        )

    def shares(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, sampled word count (``taken``) and source."""
        doc_id = F.col("locator.id").alias(self.id_column)
        return self.placed.select(
            doc_id, "size", "source_size", "target", "taken", "origin.source"
        )

    def segments(self) -> DataFrame:
        """Return the document segments in each block, as an offset (``first_word``) and a length (``words``)."""
        copy_indices = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)
        start = F.col("copy") * F.col("source_size") + F.col("start")
        end = start + F.col("size")
        block_start = F.col("block") * self.block_words
        blocks = F.sequence(
            F.floor(start / self.block_words), F.floor((end - 1) / self.block_words)
        )
        segment_start = F.greatest(start, block_start)
        return (
            self.placed.filter(F.col("taken") > 0)
            .withColumn("copy", F.explode(copy_indices))
            .withColumn("block", F.explode(blocks))
            .join(self.seats, ["origin", "block"])
            .select(
                "shard",
                "origin.source",
                "block",
                F.col("locator.id").alias(self.id_column),
                (segment_start - start).alias("first_word"),
                (F.least(end, block_start + self.block_words) - segment_start).alias(
                    "words"
                ),
            )
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Resample the rows that the plan was built from to their planned counts, preserving all columns.

        Texts are never truncated: the document at each source's quota boundary is rounded to whole copies.
        """
        copies = total(F.round(F.try_divide("taken", "size")).cast("long"))
        return resample_rows(docs, self.row_key, self.placed, copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, using each document at most ``max_repeats`` times.

    ``weights`` maps sources to weights; unlisted sources get zero weight. A list of weights is assigned
    round-robin to the sources in code point order. Any source's shortfall is redistributed by weight.

    Null is treated as a separate source and sorts last. Null and blank texts have no words and are never
    sampled. Duplicate rows and rows with null ids are each counted. Tied quotients go to the source that sorts
    first. Other columns are ignored, empty input produces an empty mix, and results are deterministic per seed.
    """
    row_key = row_locator(id_column, text_column, source_column)
    word_count = F.coalesce(
        F.regexp_count(text_column, F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(
        F.col(source_column).isNull().alias("is_null"),
        F.col(source_column).alias("source"),
    )
    metadata_columns = alias_columns(
        locator=row_key,
        origin=source_key,
        size=word_count,
        row=F.monotonically_increasing_id(),
    )
    doc_sizes = materialize(docs.select(*metadata_columns), "sizes")
    sources = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), "sources"
    )
    source_count, total_words = sources.agg(F.count("*"), F.sum("source_size")).first()
    budget = share * (total_words or 0)
    block_words = max(
        1, min(block_words, int(budget / max(source_count, 1) / _BLOCKS_PER_SOURCE))
    )

    targets = materialize(
        _with_targets(_with_weights(sources, weights), budget, max_repeats), "targets"
    )
    shard_assignments = _apportion(targets, block_words, shard_blocks, max_repeats)
    quotas = shard_assignments.groupBy("origin").agg(
        (F.count("*") * block_words).alias("quota")
    )
    source_totals = materialize(
        targets.join(quotas, "origin", "left").fillna({"quota": 0}), "quotas"
    )

    random_order = [F.xxhash64(F.lit(seed), "locator"), "locator", "row"]
    doc_offsets = distributed_running_totals(
        doc_sizes, ["origin"], random_order, {"end": F.col("size")}
    )
    start = F.col("end") - F.col("size")
    quota = F.least("quota", max_repeats * F.col("source_size"))
    remainder = F.coalesce(F.try_mod(quota, "source_size"), F.lit(0))
    full_passes = F.coalesce(
        F.try_divide(quota - remainder, "source_size").cast("long"), F.lit(0)
    )
    sampled_words = full_passes * F.col("size") + F.least(
        F.greatest(remainder - start, F.lit(0)), "size"
    )
    doc_allocations = attach(doc_offsets, source_totals, "origin").withColumns(
        {"start": start, "taken": sampled_words}
    )
    return MixPlan(shard_assignments, doc_allocations, block_words, id_column, row_key)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("A mix needs at least one weight, and no negative ones.")
    if isinstance(weights, Mapping):
        weight_map = literal(
            {name: w for name, w in weights.items() if name is not None},
            "map<string, double>",
        )
        fallback_weight = F.when(
            F.col("origin.is_null"), float(weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "origin.source"), fallback_weight),
        )
    ranked = distributed_running_totals(sources, [], ["origin"], {"rank": F.lit(1)})
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        literal(list(weights), "array<double>")[weight_index].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, capped at its capacity.

    Sources are exhausted in order of capacity per unit weight. Treating any prefix of that order as exhausted
    gives a lower bound on the scale factor, and the correct prefix gives the exact value, so the maximum is used.
    """
    capacity = max_repeats * F.col("source_size")
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    running_totals = distributed_running_totals(
        weighted, [], [capacity / weight, "origin"], {"dry": capacity, "spent": weight}
    )
    (total_weight,) = running_totals.agg(F.max("spent")).first()
    remaining_weight = F.lit(total_weight).cast("double") - F.col("spent") + weight
    (scale,) = running_totals.agg(
        F.max((budget - F.col("dry") + capacity) / remaining_weight)
    ).first()
    return sources.select(
        "origin",
        "source_size",
        F.least(weight * (scale or 0.0), capacity).alias("target"),
    )


def _apportion(
    targets: DataFrame, block_words: int, shard_blocks: int, max_repeats: int
) -> DataFrame:
    """Select the blocks with the highest Sainte-Laguë quotients and assign each to a shard."""
    capacity = max_repeats * F.col("source_size")
    available_blocks = F.ceil(capacity / block_words)
    # For an exhausted source, the final partial block counts as a full block.
    target_blocks = F.when(F.col("target") >= capacity, available_blocks).otherwise(
        F.col("target") / block_words
    )
    source_quotas = targets.select(
        "origin", target_blocks.alias("claim"), available_blocks.alias("available")
    ).filter("claim > 0")
    (total_blocks,) = source_quotas.agg(
        F.round(F.sum(F.col("claim").cast("decimal(28, 6)")))
    ).first()
    blocks = source_quotas.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("available") - 1, F.lit(shard_blocks))),
    )
    # Explode blocks in two stages with a shuffle in between to spread a huge source across many tasks.
    last_block = F.least(F.col("block") + shard_blocks, "available") - 1
    blocks = blocks.repartition(
        get_shuffle_partitions(targets.sparkSession), "origin", "block"
    ).select(
        "origin", "claim", F.explode(F.sequence("block", last_block)).alias("block")
    )
    quotient_order = [(F.col("claim") / (2 * F.col("block") + 1)).desc(), "origin"]
    ranked = distributed_running_totals(blocks, [], quotient_order, {"seat": F.lit(1)})
    shard = F.floor((F.col("seat") - 1) / shard_blocks)
    return ranked.filter(F.col("seat") <= int(total_blocks or 0)).select(
        "origin", "block", shard.alias("shard")
    )
