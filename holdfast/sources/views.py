"""Spark catalog views that give SQL users and dashboards stable names as the underlying files change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import resolve_hadoop_path

# The catalog to register views in, such as ``spark_catalog``. If unset, no views are created.
CATALOG_SETTING = "spark.holdfast.catalog"


def get_view_catalog(spark: SparkSession) -> str | None:
    return spark.conf.get(CATALOG_SETTING, None)


def build_parquet_query(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> str:
    """Build a SQL query that unions the given Parquet files or directories, cast to ``schema``."""
    column_types = {
        _quote_identifier(field.name): field.dataType.simpleString() for field in schema
    }
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return f"SELECT {null_columns} WHERE false"
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    selects = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(_qualify_path(spark, path))}"
        for path in paths
    ]
    return " UNION ALL ".join(selects)


def replace_view(
    spark: SparkSession, catalog: str, layer: str, name: str, query: str
) -> None:
    """Create or replace the view ``<catalog>.<layer>.<name>``, using one database per layer."""
    database = f"{_quote_identifier(catalog)}.{_quote_identifier(layer)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(name)} AS {query}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of a session's working directory or default file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
