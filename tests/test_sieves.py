"""Check that merges, data tests and diffs on large tables shuffle only candidate rows, without missing any."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from holdfast.operators import sieves
from holdfast.plans.corrections import upsert
from holdfast.plans.monthly_close import _count_changes
from holdfast.quality.data_tests import primary_key_tests, run_tests
from holdfast.sources.raw import RawTables
from holdfast.sources.warehouse import CURRENT, Warehouse
from tests.helpers import (
    assert_same_rows,
    make_rows,
    shuffled_bytes,
    shuffles_of_writes,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS, PADDING = 2_000, "x" * 1_000
FULL_TABLE_BYTES = ROWS * len(PADDING)


def changed_accounts(spark):
    """Return the actual and expected change counts between two account snapshots.

    Account 0 is deleted and a new account is inserted. Account 1 gains a seat, account 2 has
    a string value moved to another column, and account 3 differs only by rounding.
    """
    columns = ["string(id) AS account_id", f"concat(id, '{PADDING}') AS account_name"]
    before = spark.range(ROWS).selectExpr(
        *columns,
        "1L AS number_of_seats",
        "'a' AS industry",
        "string(NULL) AS country",
        "1D AS score",
    )
    after = spark.range(1, ROWS + 1).selectExpr(
        *columns,
        "if(id = 1, 2L, 1L) AS number_of_seats",
        "if(id = 2, NULL, 'a') AS industry",
        "if(id = 2, 'a', NULL) AS country",
        "if(id = 3, 1.00000001D, 1D) AS score",
    )
    return _count_changes("account_dim", before, after), [
        ("account_dim", 1, 2, 1, ROWS - 3, ROWS, ROWS + 1)
    ]


def test_monthly_close_counts_unchanged_rows_without_shuffling_them(spark):
    changes, expected = changed_accounts(spark)
    assert_same_rows(changes, expected)
    assert 0 < shuffled_bytes(changes) < FULL_TABLE_BYTES / 2


def test_change_counts_are_correct_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_UNUSED_BITS", 54)
    assert_same_rows(*changed_accounts(spark))


def test_upsert_does_not_shuffle_unchanged_rows(spark, tables, warehouse):
    accounts = [(str(i), PADDING) for i in range(ROWS)]
    raw = RawTables(
        spark, tables(accounts=make_rows("account_id account_name", *accounts))
    )
    incoming = RawTables(
        spark,
        tables(accounts=make_rows("account_id account_name", ("0", "b"), ("new", "c"))),
    )
    table = Warehouse(spark, warehouse).table(CURRENT, "accounts")
    with shuffles_of_writes() as shuffle_sizes:
        upsert(
            table, "accounts", incoming.accounts.withColumn("line_id", F.lit(1)), raw
        )
    assert_same_rows(
        table.read().select("account_id", "account_name"),
        [*accounts[1:], ("0", "b"), ("new", "c")],
    )
    assert 0 < sum(shuffle_sizes) < FULL_TABLE_BYTES / 10


def test_primary_key_check_on_stored_table_does_not_shuffle_unique_keys(spark):
    keys = spark.range(ROWS).selectExpr(
        f"concat(nullif(greatest(id, 2), 9), '{PADDING}') AS id"
    )
    results = run_tests(
        {"things": keys}, primary_key_tests("things", "id"), stored=True
    )
    assert_same_rows(
        results.select("test", "failures"), [("unique", 1), ("not_null", 1)]
    )
    assert 0 < shuffled_bytes(results) < FULL_TABLE_BYTES / 10


def test_surrogate_keys_are_compressed_on_disk(spark, warehouse):
    table = Warehouse(spark, warehouse).table(CURRENT, "keys")
    table.replace(
        spark.range(ROWS, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert table.size_of("data") < ROWS * 24
