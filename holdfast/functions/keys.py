"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Used to serialize key columns before hashing. Changing either value would change published keys.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key_sql(*columns: str) -> str:
    """Return the ``surrogate_key`` expression as a SQL string, for use in view definitions."""
    parts = ", ".join(
        f"coalesce(CAST(`{name}` AS STRING), '{NULL_KEY_PLACEHOLDER}')"
        for name in columns
    )
    return f"md5(concat_ws('{KEY_SEPARATOR}', {parts}))"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase MD5 hex digest of the columns concatenated as strings. The result is never null."""
    return F.expr(surrogate_key_sql(*columns))
