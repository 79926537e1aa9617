"""Test tokenization against the reference tokenizer, and sequence packing against best-fit decreasing."""

from __future__ import annotations

import bisect
import random
import zlib
from dataclasses import replace
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import packing
from holdfast.llm.packing import best_fit
from holdfast.llm.queries import default_packer
from holdfast.llm.tokenizing import Encoder, token_pieces
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df, random_words, with_clashing_columns

PIECE_SCHEMA = "doc_id long, length long"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'<!1aé中😀\x00\x1c\x85\xa0 　",
    "  ",
    "\n\n",
    "'s",
    "the",
    "...",
    "<|endoftext|>",
]

LENGTH_GENERATORS = {
    "prose": lambda rng: [
        int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(3000)
    ],
    "a third are copies": lambda rng: [
        rng.choice([700, rng.randint(1, 2048), 2048]) for _ in range(3000)
    ],
    "crumbs that fit the gaps": lambda rng: [1100] * 50
    + [rng.randint(5, 15) for _ in range(4500)],
}


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_packer().tokenizer_file)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = (
        Path(default_packer().tokenizer_file)
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(placements: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_rows = sorted(placements, key=lambda row: (row.sequence_id, row.offset))
    for expected_id, (sequence_id, rows) in enumerate(
        groupby(sorted_rows, lambda row: row.sequence_id)
    ):
        offsets, lengths = zip(*[(row.offset, row.length) for row in rows])
        assert (sequence_id, *offsets) == (expected_id, 0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return sorted_rows[-1].sequence_id + 1


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert [ids.tolist() for ids in encoded] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_only_first_piece_of_long_text_is_partial(spark, tokenizer):
    texts = [
        None,
        "",
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        " ".join(random_words(random.Random(0), 100_000)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode_text(tokenizer, text), 0], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    docs = make_df(spark, enumerate(texts))
    assert_same_rows(
        token_pieces(docs, default_packer().tokenizer_file, 2048, 0), expected
    )


@pytest.mark.parametrize("name", LENGTH_GENERATORS)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, name):
    lengths = LENGTH_GENERATORS[name](random.Random(0))
    placements = best_fit(
        make_df(spark, enumerate(lengths), PIECE_SCHEMA), 2048
    ).collect()
    assert sorted(row[:2] for row in placements) == list(enumerate(lengths))
    assert count_sequences(placements, 2048) <= 1.01 * sequential_best_fit(
        lengths, 2048
    )


def test_best_fit_picks_tightest_sequence_and_breaks_ties_by_id(spark):
    placements_df = best_fit(
        make_df(spark, enumerate([8, 7, 6, 3, 3, 2]), PIECE_SCHEMA).repartition(4), 10
    )
    assert_same_rows(
        placements_df.drop("length"),
        [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 1, 7), (4, 2, 6), (5, 0, 8)],
    )


def test_tiny_pieces_do_not_explode_slot_count(spark, monkeypatch):
    original_running_totals = packing.running_totals
    event_counts = []

    def running_totals_spy(events_df, *args):
        event_counts.append(events_df.count())
        return original_running_totals(events_df, *args)

    monkeypatch.setattr(packing, "running_totals", running_totals_spy)
    placements_df = best_fit(
        make_df(
            spark, [(None, length) for length in [1100] * 300 + [1] * 700], PIECE_SCHEMA
        ),
        2048,
    )
    assert count_sequences(placements_df.collect(), 2048) == 300
    # 700 tiny pieces, one slot each, and at most one extra per sequence. All the free space would be 284,400 slots.
    assert max(event_counts) <= 700 + 700 + 300


def test_packed_sequences_round_trip_every_row(spark, tokenizer):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (1, "other"),
        (None, "no id"),
        (2, None),
        (3, ""),
    ]
    sequences_df = replace(default_packer(), capacity=4).sequences(
        with_clashing_columns(make_df(spark, rows))
    )
    unpacked = [
        (doc_id, tuple(row.ids[start:end]))
        for row in sequences_df.collect()
        for doc_id, start, end in zip(
            row.documents, row.offsets, [*row.offsets[1:], None]
        )
    ]
    expected = [(doc_id, (*encode_text(tokenizer, text), 0)) for doc_id, text in rows]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_sequences(spark):
    assert default_packer().layout(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_fit(make_df(spark, [(1, length)], PIECE_SCHEMA), 10)
