"""Test helpers for writing small source tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.operators.skew import HOT_KEY_ROWS_SETTING
from holdfast.plain_sql import load_sql
from holdfast.sources.files import Folder
from holdfast.sources.schemas import SCHEMAS

day = date.fromisoformat

# Exercise the large-data code paths on small tables: disable broadcast joins and lower the hot key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS_SETTING: "12",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def add_file(source: str | Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to a table, filling missing columns with nulls."""
    table_dir = Path(source, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(source: str | Path, **rows: Iterable[Mapping]) -> str:
    for table in SCHEMAS:
        add_file(source, table, rows.get(table, []))
    return str(source)


def make_rows(columns: str, *values: Sequence) -> list[dict]:
    """Build row dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_csv_lines(
    table: str, file_name: str, first_id: int, *lines: str
) -> list[dict]:
    """Build the ``csv_lines`` rows for one input file, starting with its header."""
    numbered_lines = enumerate([",".join(SCHEMAS[table].names), *lines], start=first_id)
    return make_rows(
        "line_id line source_table file_name",
        *[(*line, table, file_name) for line in numbered_lines],
    )


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df: DataFrame) -> str:
    """Assert that the plan has no Cartesian product, nested loop join or Python UDF, and return it."""
    plan = explain_plan(df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    return plan


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of every Parquet write in the block, checking each with ``assert_scalable_plan``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(assert_scalable_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield plans


def shuffled_bytes(df: DataFrame) -> float:
    """Run a query and return the total uncompressed shuffle size reported by its final plan."""
    df.collect()
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        explain_plan(df),
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


@contextmanager
def shuffles_of_writes() -> Iterator[list[float]]:
    """Capture ``shuffled_bytes`` for every Parquet write in the block."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        sizes.append(shuffled_bytes(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", measure_and_write)
        yield sizes


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(query_name: str, source: str) -> list[tuple]:
    with connect_duckdb(source) as connection:
        return connection.sql(load_sql(query_name)).fetchall()


def assert_matches_sql(df: DataFrame, query_name: str, source: str) -> None:
    with connect_duckdb(source) as connection:
        expected = connection.sql(load_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(
            df, [tuple(map(_assume_utc, row)) for row in expected.fetchall()]
        )


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point values only."""
    rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected)
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, not {len(expected_rows)}: {list({*rows} ^ {*expected_rows})[:4]}"
    for row, expected_row in zip(rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{row} is not {expected_row}"


def index_by(key_column: str, df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by a unique column."""
    rows = df.collect()
    rows_by_key = {row[key_column]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def crash_before_publish(table: str) -> AbstractContextManager[None]:
    """Simulate a node failure just before ``layer/name`` is published, and expect the job to raise."""
    return _simulate_crash(table, is_published=False)


def crash_after_publish(table: str) -> AbstractContextManager[None]:
    return _simulate_crash(table, is_published=True)


@contextmanager
def _simulate_crash(table: str, is_published: bool) -> Iterator[None]:
    original_create_text = Folder.create_text

    def create_text_with_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = folder.path.endswith(table)
        if is_published or not should_crash:
            original_create_text(folder, name, text)
        if should_crash:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", create_text_with_crash)
        yield


def _assume_utc(value: object) -> object:
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_utc(value: object) -> object:
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted((tuple(map(to_utc, row)) for row in rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple[list, list]:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
