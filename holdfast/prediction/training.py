"""Utilities for reproducible training: a fixed seed and deterministic partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.sources.scratch import checkpoint_rows

SEED = 7

_MIN_TASKS, _ROWS_PER_TASK = 8, 500_000

# The data a task caches and scans on each iteration scales with row width as well as row count.
VALUES_PER_TASK = 10_000_000


def training_set(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    row_count: int,
    width: int = 1,
) -> DataFrame:
    """Select ``columns`` from ``rows`` and checkpoint the result for iterative training.

    MLlib seeds its sampling per partition. Rows are therefore partitioned and sorted by their unique ``key``,
    so that neither the input file layout nor executor loss changes the model. ``width`` is the number of
    values per row when the estimator uses a dense representation.
    """
    num_tasks = max(
        _MIN_TASKS,
        math.ceil(row_count / _ROWS_PER_TASK),
        math.ceil(row_count * width / VALUES_PER_TASK),
    )
    return checkpoint_rows(
        rows.repartition(num_tasks, *key).sortWithinPartitions(*key).select(*columns)
    )
