"""Intermediate results persisted to shared cluster storage. Unlike a cache, they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import resolve_hadoop_path

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Takes a DataFrame and a directory label, and returns the materialized DataFrame.
Store = Callable[[DataFrame, str], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/holdfast/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, which also gives Spark accurate size statistics."""
    return _write_and_read(rows, new_scratch_dir(rows.sparkSession, label))


@contextmanager
def materialized(
    rows: DataFrame, label: str, codec: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block and delete the scratch directory on exit."""
    scratch_dir = new_scratch_dir(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, scratch_dir, codec)
    finally:
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def workspace(codec: str | None = None) -> Iterator[Store]:
    """Yield a ``materialize`` function whose output is deleted on exit. ``codec`` overrides the session codec."""
    with ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(materialized(rows, label, codec))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving the partitioning and the row order within each partition."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
