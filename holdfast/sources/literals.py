"""Build literal columns and DataFrames from small Python collections, such as data test names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal(value: object, data_type: str) -> Column:
    """Embed a list or dict in the query plan as one literal; ``F.lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples of strings and numbers, embedded in the query plan as one literal.

    This avoids ``createDataFrame``, which would start a Python worker on every core.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
