"""Read the raw tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.files import Folder
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.warehouse import StoredTable

# A source of raw tables: a directory path, or a mapping of table name to DataFrame (e.g. catalog tables).
Source = str | Mapping[str, DataFrame]

# RFC 4180 files with a header. A malformed line fails the read; the delivery loader quarantines such lines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timeZone": "UTC",
}

# Free text may contain line breaks. Only these tables need Spark's multiLine mode, which is not splittable.
FREE_TEXT_TABLES = ("accounts", "account_extracts", "churn_events")


class RawTables:
    """Exposes the raw tables of a source as lazy DataFrames.

    In a directory source, table ``t`` is ``t.parquet`` or ``t.csv`` (a file or a directory of files), or a
    stored table ``t`` such as those in the current layer of a warehouse.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._source = source

    def table(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if isinstance(self._source, Mapping):
            return self._source[name].to(schema)
        reader = self._spark.read.schema(schema)
        if self._is_csv(name):
            reader = reader.options(**CSV_OPTIONS, multiLine=name in FREE_TEXT_TABLES)
            return reader.csv(f"{self._folder.path}/{name}.csv")
        return reader.parquet(*self.parquet_paths(name)).select(*schema.names)

    def has(self, name: str) -> bool:
        if isinstance(self._source, Mapping):
            return name in self._source
        return any(
            self._folder.has(entry)
            for entry in (f"{name}.parquet", f"{name}.csv", name)
        )

    def parquet_paths(self, name: str) -> list[str]:
        """Return the paths to the table's Parquet data."""
        if isinstance(self._source, Mapping) or self._is_csv(name):
            raise ValueError(f"The raw table {name} is not held in Parquet files.")
        if self._folder.has(f"{name}.parquet"):
            return [f"{self._folder.path}/{name}.parquet"]
        stored_table = StoredTable(self._spark, f"{self._folder.path}/{name}")
        if not stored_table.exists:
            raise FileNotFoundError(
                f"{self._folder.path} has no {name}.parquet, {name}.csv or table {name}."
            )
        return stored_table.paths()

    def _is_csv(self, name: str) -> bool:
        return self._folder.has(f"{name}.csv") and not self._folder.has(
            f"{name}.parquet"
        )

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self._spark, str(self._source))

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per customer."""
        return self.table("accounts")

    @cached_property
    def subscriptions(self) -> DataFrame:
        """One row per subscription; an account may have several concurrent subscriptions."""
        return self.table("subscriptions")

    @cached_property
    def feature_usage(self) -> DataFrame:
        """One row per usage event; neither IDs nor rows are unique."""
        return self.table("feature_usage")

    @cached_property
    def support_tickets(self) -> DataFrame:
        """One row per ticket; may contain exact duplicates."""
        return self.table("support_tickets")

    @cached_property
    def churn_events(self) -> DataFrame:
        """One row per cancellation or reactivation."""
        return self.table("churn_events")

    @cached_property
    def account_extracts(self) -> DataFrame:
        """Full snapshots of accounts by extract date; may contain duplicates."""
        return self.table("account_extracts")

    @cached_property
    def subscription_extracts(self) -> DataFrame:
        """Full snapshots of subscriptions by extract date; may contain duplicates."""
        return self.table("subscription_extracts")

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Unparsed lines of a CSV delivery; ``line_id`` increases in delivery order."""
        return self.table("csv_lines")
