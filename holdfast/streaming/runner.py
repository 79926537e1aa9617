"""Helpers for reading raw tables as streams and writing micro-batches to a stored table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.session import session_settings
from holdfast.sources.files import Folder
from holdfast.sources.literals import literal_rows
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.warehouse import StoredTable

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. With ``poll_seconds``, the stream polls at that interval until stopped."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        if self.poll_seconds:
            return {"processingTime": f"{self.poll_seconds} seconds"}
        return {"availableNow": True}


DEFAULT_STREAM_OPTIONS = Pace()


def read_stream(
    spark: SparkSession, source_dir: str, table_name: str, options: Pace
) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet`` as a stream, using the table's declared schema."""
    if not Folder(spark, str(source_dir)).has(f"{table_name}.parquet"):
        raise FileNotFoundError(
            f"{source_dir} has no {table_name}.parquet to read as a stream."
        )
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{source_dir}/{{{table_name}.parquet}}")


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed. Spark may replay the last batch after a restart."""
    return table.progress is not None and table.progress >= batch_id


def consume_stream(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    options: Pace,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the stream in update mode through ``process_batch``, which writes ``table``, and return the table's rows.

    ``settings`` apply only to this query, which clones the session on start. The checkpoint is stored in the
    table's directory because neither is usable without the other.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/checkpoint")
        .trigger(**options.trigger)
        .foreachBatch(process_batch)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        process_batch(
            literal_rows(stream_df.sparkSession, [], stream_df.schema),
            _BEFORE_FIRST_BATCH,
        )
    return table.read()
