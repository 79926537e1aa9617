"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway leaves
nothing to read. Here every write goes to a new directory and is then committed by a small version file
that lists the table's data directories::

    <warehouse>/<layer>/<table>/data/<write id>/...parquet
    <warehouse>/<layer>/<table>/versions/00000001.json

Files are never deleted, so running queries keep reading the version they started on.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.dates import month_partition
from holdfast.sources.files import Folder
from holdfast.sources.literals import literal_rows
from holdfast.sources.scratch import materialized, new_scratch_dir
from holdfast.sources.views import build_parquet_query, replace_view, get_view_catalog

# Warehouse layers. Each is a directory of tables, except that intermediate models are never persisted.
INBOX = "inbox"
RAW = "raw"
CURRENT = "current"
STAGING = "staging"
INTERMEDIATE = "intermediate"
ANALYTICS = "analytics"
SNAPSHOTS = "snapshots"
LIVE = "live"
QUARANTINE = "quarantine"
AUDIT = "audit"
STORED_LAYERS = (
    INBOX,
    RAW,
    CURRENT,
    STAGING,
    ANALYTICS,
    SNAPSHOTS,
    LIVE,
    QUARANTINE,
    AUDIT,
)

# A partition expression (yielding a number, or letters, digits and dashes), or a static partition name.
Partition = Column | str
DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "part"

# Analytics tables partitioned by the month of the given column, so that readers can prune partitions.
MONTHLY_TABLES = {
    "account_activity_fct": "activity_date",
    "usage_daily_fct": "usage_date",
}

# Compaction threshold. Each append adds a directory per partition; this bounds listing for long-running streams.
MAX_APPENDS = 100

# IDs and surrogate keys are hex strings, which zstd halves in size and Spark's default codec does not compress.
COMPACT_CODEC = "zstd"


def partition_names(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition names in ``df``. The result is bounded by the table's directory count."""
    return {str(name) for (name,) in df.select(partition).distinct().collect()}


class StoredTable:
    """A versioned warehouse table. Concurrent writers are not supported.

    A table may be partitioned, for example by month, so that a change rewrites only the affected
    partitions. Writers may pass ``progress``, a JSON value that marks the input processed so far. It is
    committed atomically with the data, so a restarted job can skip input it has already applied.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        """Open the latest version, or an earlier ``version`` for time travel reads."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        version_files = [
            name for name in self._folder.names_in("versions") if name.endswith(".json")
        ]
        version_file = (
            f"{version:08d}.json" if version else max(version_files, default=None)
        )
        self._version = (
            json.loads(self._folder.read_text(f"versions/{version_file}"))
            if version_file
            else {}
        )

    @property
    def version(self) -> int:
        """The version number, which starts at 0 and increases by one per commit."""
        return self._version.get("number", 0)

    @property
    def exists(self) -> bool:
        return bool(self._version)

    @property
    def progress(self) -> Any:
        """The last committed progress marker, or None."""
        return self._version.get("progress")

    @property
    def partitions(self) -> dict[str, list[str]]:
        """The data directories of each partition, relative to the table path."""
        return self._version.get("partitions", {})

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the committed Parquet directories, optionally limited to ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return [
            f"{self.path}/{folder}"
            for name, folders in self.partitions.items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to ``partitions``."""
        return self._read(self.paths(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data directories, as listed in ``partitions``."""
        return self._read([f"{self.path}/{folder}" for folder in folders])

    def size_of(self, folder: str) -> int:
        """Return the size in bytes of a data directory listed in ``partitions``."""
        return self._folder.size_of(folder)

    def replace(
        self,
        df: DataFrame,
        partition: Partition = DEFAULT_PARTITION,
        progress: Any = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read back the new version."""
        self.replace_partitions(df, partition, self.partitions, progress)
        return self.read()

    def append(
        self,
        df: DataFrame,
        partition: Partition = DEFAULT_PARTITION,
        progress: Any = None,
    ) -> None:
        """Append ``df``, compacting partitions that have reached ``MAX_APPENDS`` in the same write."""
        to_compact = {
            name
            for name, folders in self.partitions.items()
            if len(folders) >= MAX_APPENDS
        }
        if isinstance(partition, str):
            to_compact &= {partition}
        if to_compact:
            df = df.unionByName(self.read(to_compact))
        self.replace_partitions(df, partition, to_compact, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partition: Partition,
        replaced: Collection[str],
        progress: Any = None,
    ) -> None:
        """Drop the ``replaced`` partitions and append ``df`` in one commit, leaving other files unchanged."""
        partitions = {
            name: folders
            for name, folders in self.partitions.items()
            if name not in replaced
        }
        for name, folder in self._write(df, partition).items():
            partitions[name] = [*partitions.get(name, []), folder]
        self._publish(df.schema, partitions, progress)

    def merge(
        self,
        changes_df: DataFrame,
        partition: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Overwrite only the affected partitions with ``merge_fn(existing rows, changes_df)``.

        If the table is empty, the changes are appended as is.
        """
        if not self.partitions:
            self.append(changes_df, partition, progress)
            return
        with materialized(changes_df, "changes") as materialized_df:
            affected = partition_names(materialized_df, partition)
            self.replace_partitions(
                merge_fn(self.read(affected), materialized_df),
                partition,
                affected,
                progress,
            )

    def unused_paths(self) -> list[str]:
        """List unreferenced directories from old versions and uncommitted writes, for retention cleanup."""
        referenced = {
            folder.split("/")[1]
            for folders in self.partitions.values()
            for folder in folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._folder.names_in("data")
            if name not in referenced
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._version["schema"])
        if not paths:
            return literal_rows(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, partition: Partition) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        if isinstance(partition, str):
            df.write.parquet(f"{self.path}/{folder}", compression=COMPACT_CODEC)
            return {partition: folder}
        output_df = df.withColumn(_PARTITION_COLUMN, partition)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}", compression=COMPACT_CODEC
        )
        prefix = f"{_PARTITION_COLUMN}="
        partition_dirs = [
            name for name in self._folder.names_in(folder) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    def _publish(
        self, schema: StructType, partitions: dict[str, list[str]], progress: Any
    ) -> None:
        manifest = {
            "number": self.version + 1,
            "schema": schema.jsonValue(),
            "partitions": partitions,
            "progress": self.progress if progress is None else progress,
        }
        self._folder.create_text(
            f"versions/{manifest['number']:08d}.json", json.dumps(manifest)
        )
        self._version = manifest


class Warehouse:
    """The root directory of all stored tables.

    Without a ``path``, it uses a new scratch directory on shared storage and does not update the views in
    the session's catalog, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_dir(spark, "warehouse")
        )
        self.catalog = get_view_catalog(spark) if path else None

    def table(self, layer: str, name: str, version: int | None = None) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{layer}/{name}", version)

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an analytics table, point its view at the new version, and return the stored rows."""
        table = self.table(ANALYTICS, name)
        partition = (
            month_partition(MONTHLY_TABLES[name])
            if name in MONTHLY_TABLES
            else DEFAULT_PARTITION
        )
        stored_df = table.replace(df, partition)
        if self.catalog:
            query = build_parquet_query(self.spark, table.paths(), stored_df.schema)
            replace_view(self.spark, self.catalog, ANALYTICS, name, query)
        return stored_df

    def tables_in(self, layer: str) -> dict[str, StoredTable]:
        """Return the committed tables in a layer, keyed by name."""
        tables = {
            name: self.table(layer, name)
            for name in Folder(self.spark, self.path).names_in(layer)
        }
        return {name: table for name, table in tables.items() if table.exists}
