"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of bytes of memory per input byte, so batches are split into chunks of this size.
CHUNK_BYTES = 2 << 20


def chunk_batches(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def column_to_numpy(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. The column must not contain nulls."""
    return table[column].to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
