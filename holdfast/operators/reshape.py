"""Union and unpivot helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(records: Iterable[Mapping[str, object]]) -> Column:
    """Unpivot each row into one row per record. Record values can be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
