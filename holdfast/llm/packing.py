"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences,
largest first. In that order, gaps are pushed onto a stack and each piece pops the top one: the smallest free
gap that fits it. A running sum gives every row its rank on the stack, so pieces competing for the same gap
get distinct ranks and can be matched in parallel. The gaps are then updated, the largest unmatched pieces open
new sequences, and the rest are deferred to the next round.

The number of rounds depends on the capacity and the length distribution, not on the number of documents.
Between rounds only a size histogram is collected, at most two rows per token of capacity. It determines the
range boundaries and the stack height at each boundary, so every range can be processed independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.tokenizing import token_pieces
from holdfast.operators.running import running_totals
from holdfast.session import get_shuffle_partitions
from holdfast.sources.literals import literal
from holdfast.sources.scratch import materialize, workspace

# Pieces are small if this many fit in a sequence. Small pieces over half the longest length open sequences together.
_SMALL_PIECES = 8
_MIN_RANGE_ROWS = 200


@dataclass(frozen=True)
class Packer:
    """Bin-packs texts, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. A null or empty text is one token long. Every row is packed,
    including duplicates and rows with a null id. Ties are broken by id, so the result does not depend on
    partitioning. Other columns are ignored, and empty input produces no sequences.
    """

    tokenizer_file: str
    capacity: int = 2048
    end_id: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def layout(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece with the ``token_pieces`` columns, its ``sequence_id`` and its ``offset``."""
        return best_fit(self._pieces(docs, with_ids=False), self.capacity)

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``sequence_id`` with its token ``ids`` and its pieces' ``documents`` and ``offsets``."""
        pieces = self._pieces(docs, with_ids=True).withColumn(
            "row", F.monotonically_increasing_id()
        )
        pieces = materialize(pieces, "token-pieces")
        packed = best_fit(pieces.drop("ids"), self.capacity).join(
            pieces.select("row", "ids"), "row"
        )
        parts = F.collect_list(
            F.struct("offset", F.col(self.id_column).alias("document"), "ids")
        )
        return (
            packed.groupBy("sequence_id")
            .agg(F.sort_array(parts).alias("parts"))
            .select(
                "sequence_id",
                F.flatten("parts.ids").alias("ids"),
                F.col("parts.document").alias("documents"),
                F.col("parts.offset").alias("offsets"),
            )
        )

    def _pieces(self, docs: DataFrame, with_ids: bool) -> DataFrame:
        column_args = {"id_column": self.id_column, "text_column": self.text_column}
        return token_pieces(
            docs,
            self.tokenizer_file,
            self.capacity,
            self.end_id,
            with_ids=with_ids,
            **column_args,
        )


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both starting at 0 with no gaps.

    Ties are broken by row values, in column order. Raises ValueError if a ``length`` is outside 1 to ``capacity``.
    """
    null_long = F.lit(None).cast("long")
    # The unique number is a tiebreaker that lets a range boundary fall between identical rows.
    piece = F.struct(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("number"),
    )
    state = pieces.drop("sequence_id", "offset").select(
        piece.alias("piece"),
        *[null_long.alias(name) for name in ("sequence_id", "offset", "gap")],
    )
    with workspace() as store:
        state = store(state, "pieces")
        round_states, opened = [state], 0
        while plan := _plan_round(state, capacity, opened):
            state = store(
                _with_gaps_updated(_match_pieces_to_gaps(state, plan), capacity),
                "packing-round",
            )
            round_states.append(state)
            opened = plan.opened
        packed = reduce(DataFrame.unionByName, round_states).filter(
            F.col("offset").isNotNull()
        )
        return materialize(
            packed.select("piece.row.*", "sequence_id", "offset"), "packed"
        )


@dataclass(frozen=True)
class _RoundPlan:
    """Global statistics for one round: counts of pending pieces and usable gaps, by size."""

    capacity: int
    opened: int
    pieces: dict[int, int]
    gaps: dict[int, int]

    @cached_property
    def longest(self) -> int:
        return max(self.pieces)

    def sure_fits(self, gap: int) -> int:
        """Return how many pieces a gap can accept in one round, assuming the longest length (minimum 1)."""
        return max(1, gap // self.longest)

    @cached_property
    def slots(self) -> list[int]:
        """Slots per gap, indexed by gap size. Small gaps fill first, so large ones are capped by remaining demand."""
        slots = [1] * (self.capacity + 1)
        demand = sum(self.pieces.values())
        for gap in sorted(gap for gap in self.gaps if gap >= self.longest):
            slots[gap] = max(1, min(self.sure_fits(gap), -(-demand // self.gaps[gap])))
            demand -= slots[gap] * self.gaps[gap]
        return slots

    @property
    def hopeless_above(self) -> int:
        """The length above which an unmatched piece cannot fit any gap remaining after this round."""
        return max(
            gap // (self.sure_fits(gap) + 1) for gap in [*self.gaps, self.capacity]
        )

    @property
    def unavoidable(self) -> int:
        """A lower bound on the number of new sequences, assuming every gap is filled."""
        pending_tokens, free_tokens = (
            sum(size * count for size, count in hist.items())
            for hist in (self.pieces, self.gaps)
        )
        return -((free_tokens - pending_tokens) // self.capacity)

    @property
    def steps(self) -> list[int]:
        """Stack height deltas in sweep order: by descending size, with slots before pieces."""
        sizes = range(self.capacity, 0, -1)
        pairs = (
            (self.gaps.get(size, 0) * self.slots[size], -self.pieces.get(size, 0))
            for size in sizes
        )
        return [delta for pair in pairs for delta in pair]


def _plan_round(state: DataFrame, capacity: int, opened: int) -> _RoundPlan | None:
    """Plan the next round from piece and gap counts by size, or return None if no pieces are pending."""
    is_pending = F.col("sequence_id").isNull()
    size = F.when(is_pending, F.col("piece.length")).otherwise(F.col("gap"))
    clipped_size = F.least(F.greatest(size, F.lit(0)), F.lit(capacity + 1))
    counts = (
        state.groupBy(is_pending, clipped_size)
        .agg(F.count("*"), F.max("sequence_id"))
        .collect()
    )
    piece_counts = {length: count for pending, length, count, _ in counts if pending}
    if not piece_counts:
        return None
    min_length = min(piece_counts)
    if min_length < 1 or max(piece_counts) > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    gap_counts = {
        gap: count
        for pending, gap, count, _ in counts
        if not pending and gap >= min_length
    }
    opened = max(
        [opened, *(max_id + 1 for pending, _, _, max_id in counts if not pending)]
    )
    return _RoundPlan(capacity, opened, piece_counts, gap_counts)


def _match_pieces_to_gaps(state: DataFrame, plan: _RoundPlan) -> DataFrame:
    """Return the usable gaps, plus each pending piece with its ``sequence_id`` and ``gap`` (null if unmatched)."""
    slots = F.sequence(
        F.lit(1), literal(plan.slots, "array<int>")[F.col("gap").cast("int")]
    )
    slot_events = state.filter(F.col("gap") >= min(plan.pieces)).select(
        F.col("gap").alias("size"),
        F.struct("sequence_id", "gap").alias("offer"),
        F.explode(slots).alias("slot"),
    )
    piece_events = state.filter(F.col("sequence_id").isNull()).select(
        F.col("piece.length").alias("size"), "piece"
    )
    is_piece = F.col("slot").isNull()
    sort_key = 2 * (plan.capacity - F.col("size")) + is_piece.cast("int")
    events = slot_events.unionByName(piece_events, allowMissingColumns=True).withColumn(
        "turn", sort_key.cast("int")
    )

    # At each stack rank, slots and pieces alternate, with at most one of each per size.
    best_fit_gap = F.lag("offer").over(Window.partitionBy("rank").orderBy("turn"))
    matched = _with_stack_rank(events, is_piece, plan).withColumn(
        "taken", F.coalesce("offer", best_fit_gap, _new_sequence_id(plan))
    )
    return matched.filter(is_piece | (F.col("slot") == 1)).select(
        "piece", "taken.*", "rank"
    )


def _with_stack_rank(
    events: DataFrame, is_piece: Column, plan: _RoundPlan
) -> DataFrame:
    """Range-partition and sort the slots and pieces by ``turn``, and add each row's stack ``rank``.

    A skewed size, with far more rows than the target per range, is split into further ranges.
    """
    deltas = plan.steps
    num_partitions = get_shuffle_partitions(events.sparkSession)
    target_rows = max(_MIN_RANGE_ROWS, sum(map(abs, deltas)) // num_partitions)
    range_ids = []
    row_counts = [0]
    start_heights = [0]
    height = 0
    for delta in deltas:
        if delta and row_counts[-1] + abs(delta) > target_rows:
            row_counts.append(0)
            start_heights.append(height)
        range_ids.append(len(row_counts) - 1)
        row_counts[-1] += abs(delta)
        height += delta
    skewed_ranges = [
        range_id for range_id, count in enumerate(row_counts) if count > 2 * target_rows
    ]
    with_range = events.withColumn(
        "range", literal(range_ids, "array<int>")[F.col("turn")]
    )
    with_totals = running_totals(
        with_range.repartitionById(len(row_counts), "range"),
        ["range"],
        ["turn", "offer", "slot", "piece"],
        {"rise": F.when(is_piece, -1).otherwise(1)},
        F.col("range").isin(skewed_ranges) if skewed_ranges else None,
    )
    height_after = literal(start_heights, "array<long>")[F.col("range")] + F.col("rise")
    return with_totals.withColumn("rank", height_after + is_piece.cast("int"))


def _new_sequence_id(plan: _RoundPlan) -> Column:
    """Return a new sequence's id and gap for an unmatched piece (ranks 0, -1, -2, ...), or null if it is deferred."""
    pieces_per_sequence = plan.sure_fits(plan.capacity)
    sequence_index = F.floor(-F.col("rank") / pieces_per_sequence)
    cutoff = (
        plan.longest // 2
        if pieces_per_sequence >= _SMALL_PIECES
        else plan.capacity // (pieces_per_sequence + 1)
    )
    should_open = (F.col("size") > plan.hopeless_above) | (
        (F.col("size") > cutoff) & (sequence_index < plan.unavoidable)
    )
    full_capacity = F.lit(plan.capacity).cast("long")
    return F.when(
        should_open,
        F.struct(
            (sequence_index + plan.opened).alias("sequence_id"),
            full_capacity.alias("gap"),
        ),
    )


def _with_gaps_updated(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the offsets of assigned pieces and record each sequence's remaining gap on its last row."""
    # Partition pending pieces by rank - 1, which keeps them separate and is below every sequence id.
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", F.col("rank") - 1)
    ).orderBy("piece")
    length = F.coalesce("piece.length", F.lit(0))
    remaining_gap = F.col("gap") - F.sum(length).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return matched.select(
        "piece",
        "sequence_id",
        (capacity - remaining_gap - F.col("piece.length")).alias("offset"),
        F.when(
            F.lead("sequence_id").over(sequence_window).isNull(), remaining_gap
        ).alias("gap"),
    )
