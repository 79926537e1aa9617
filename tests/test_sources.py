"""Test raw table reads, table storage and scratch space. The CSV records are synthetic."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.session import session_settings
from holdfast.sources.raw import RawTables
from holdfast.sources.schemas import ACCOUNTS, CHURN_EVENTS
from holdfast.sources.scratch import (
    SHARED_DIR_SETTING,
    materialize,
    materialized,
    get_shared_dir,
)
from holdfast.sources.warehouse import ANALYTICS, StoredTable, Warehouse
from tests.helpers import assert_same_rows, day


def parity() -> Column:
    return F.col("id") % 2


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_csv_source_is_read_with_declared_schema(spark, tmp_path):
    record = 'c1,007,2024-05-01,,0,True,False,false,"two\nlines, ""quoted"" \\"'
    (tmp_path / "churn_events.csv").write_text(
        f"{','.join(CHURN_EVENTS.names)}\n{record}\n"
    )
    events = RawTables(spark, str(tmp_path)).churn_events
    assert events.schema == CHURN_EVENTS
    feedback = 'two\nlines, "quoted" \\'
    assert_same_rows(
        events,
        [("c1", "007", day("2024-05-01"), None, 0.0, True, False, False, feedback)],
    )


def test_malformed_csv_source_fails_on_read(spark, tmp_path):
    (tmp_path / "accounts.csv").write_text(
        f"{','.join(ACCOUNTS.names)}\na1,,,,,,,many,,\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        RawTables(spark, str(tmp_path)).accounts.collect()


def test_dataframe_source_is_conformed_to_declared_schema(spark, awkward):
    accounts = RawTables(spark, awkward).accounts
    input_df = accounts.select(*reversed(accounts.columns), F.lit(1).alias("extra"))
    input_df = input_df.withColumn("seats", F.col("seats").cast("int"))
    result = RawTables(spark, {"accounts": input_df}).accounts
    assert result.dtypes == accounts.dtypes
    assert_same_rows(result, accounts.collect())


def test_missing_raw_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="accounts.parquet"):
        RawTables(spark, str(tmp_path)).table("accounts")


def test_replacing_table_does_not_affect_existing_readers(spark, warehouse):
    table = StoredTable(spark, warehouse)
    previous_version = table.replace(spark.range(3))
    (previous_path,) = table.paths()
    table.replace(spark.range(10, 12))
    assert ids(StoredTable(spark, warehouse)) == [10, 11]
    assert previous_version.count() == 3
    assert table.unused_paths() == [previous_path]


def test_failed_write_preserves_previous_version(spark, warehouse):
    StoredTable(spark, warehouse).replace(spark.range(3), progress="first")
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "lost on purpose").isNull()
    )
    with pytest.raises(Exception, match="lost on purpose"):
        StoredTable(spark, warehouse).replace(failing_df, progress="second")
    table = StoredTable(spark, warehouse)
    assert (ids(table), table.progress) == ([0, 1, 2], "first")


def test_write_from_stale_version_is_rejected(spark, warehouse):
    first_writer = StoredTable(spark, warehouse)
    stale_writer = StoredTable(spark, warehouse)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert ids(StoredTable(spark, warehouse)) == [0]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = StoredTable(spark, warehouse)
    table.replace(spark.range(4), parity())
    partitions_before = table.partitions
    table.merge(
        spark.range(7, 8), parity(), lambda existing, changes: existing.union(changes)
    )
    assert ids(table) == [0, 1, 2, 3, 7]
    assert table.partitions["0"] == partitions_before["0"]
    assert table.partitions["1"] != partitions_before["1"]
    assert table.unused_paths() == []


def test_partition_is_compacted_when_appends_exceed_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.warehouse.MAX_APPENDS", 2)
    table = StoredTable(spark, warehouse)
    for row_id in (0, 1, 3, 5, 7, 2):
        table.append(spark.range(row_id, row_id + 1), parity())
        assert all(len(directories) <= 2 for directories in table.partitions.values())
    assert ids(table) == [0, 1, 2, 3, 5, 7]
    assert table.read(["0"]).count() == 2


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    result = StoredTable(spark, warehouse).replace(spark.range(0), parity())
    assert (result.dtypes, result.count()) == ([("id", "bigint")], 0)


def test_warehouse_defaults_to_unique_path_in_shared_dir(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get(SHARED_DIR_SETTING))
    assert first.tables_in(ANALYTICS) == {}


def test_materialized_cleans_up_only_its_own_scratch_dir(spark, tmp_path):
    allow_core_confs = session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    with allow_core_confs, session_settings(spark, {SHARED_DIR_SETTING: str(tmp_path)}):
        retained_df = materialize(spark.range(2), "kept")
        with pytest.raises(ZeroDivisionError), materialized(
            spark.range(3), "passing"
        ) as temp_df:
            temp_df.count() / 0
    assert [
        directory.name.split("-")[0]
        for directory in Path(tmp_path, "holdfast").iterdir()
    ] == ["kept"]
    assert retained_df.count() == 2


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
