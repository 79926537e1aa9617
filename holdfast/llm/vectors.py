"""Helpers for validating embedding columns and converting them to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false for vectors that are null, empty or all zeros, or contain a null or non-finite component."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize valid vectors in double precision, zero-padding them to ``dim`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def sign_codes(projections: np.ndarray) -> np.ndarray:
    """Pack the signs of 64 projections into one integer per row, most significant bit first."""
    return (
        np.ascontiguousarray(np.packbits(projections > 0, axis=1))
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )
