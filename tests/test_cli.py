"""Tests for the CLI, run in the shared test SparkSession with synthetic input files."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pytest

from holdfast.cli import EXIT_ERROR, EXIT_FAILED_TESTS, EXIT_OK, main
from holdfast.jobs import JOBS
from holdfast.session import session_settings
from holdfast.sources.schemas import ACCOUNTS, SUBSCRIPTIONS
from holdfast.sources.views import CATALOG_SETTING
from tests.helpers import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["jobs"]) == EXIT_OK
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    )
    assert list(descriptions) == list(JOBS)
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_end_to_end_from_csv_ingestion_to_sql_query(spark, tmp_path, warehouse, capsys):
    files = {
        "accounts_2024.csv": [
            ",".join(ACCOUNTS.names),
            "a1,Example,,,2024-01-01,,Pro,3,False,False",
            "a2",
        ],
        "subscriptions_1.csv": [
            ",".join(SUBSCRIPTIONS.names),
            "s1,a1,2024-01-15,,Pro,3,100,,,,,,,",
        ],
        "subscriptions_2.csv": [
            ",".join(SUBSCRIPTIONS.names),
            "s1,a1,2024-01-15,,Pro,3,111,,,,,,,",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    inbox_args = ["--source", f"{warehouse}/inbox", "--warehouse", warehouse]
    current_args = ["--source", f"{warehouse}/current", "--warehouse", warehouse]
    assert main(["receive", str(tmp_path), "--warehouse", warehouse]) == EXIT_OK
    assert main(["run", "delivery_merge", *inbox_args]) == EXIT_OK
    with session_settings(spark, {CATALOG_SETTING: "spark_catalog"}):
        assert (
            main(
                [
                    "run",
                    "warehouse_tested_build",
                    *current_args,
                    "--as-of",
                    "2024-08-01",
                ]
            )
            == EXIT_OK
        )
    assert spark.table("staging.stg_churn_events").isEmpty()
    capsys.readouterr()
    query = "SELECT lifetime_value, (SELECT max(reason) FROM quarantine_csv_lines) AS reason FROM revenue_fct"
    assert (
        main(["sql", f"{query} JOIN stg_accounts USING (account_id)", *current_args])
        == EXIT_OK
    )
    assert "|777           |too few fields|" in capsys.readouterr().out


def test_failed_data_tests_set_exit_code(spark, awkward, tmp_path):
    output = str(tmp_path / "results")
    assert (
        main(["run", "staging_data_tests", "--source", awkward, "--output", output])
        == EXIT_FAILED_TESTS
    )
    assert_matches_sql(spark.read.parquet(output), "staging_data_tests", awkward)


@pytest.mark.parametrize("job", ["int_features", "stream_usage_ingest"])
def test_missing_table_exits_with_error(tmp_path, capsys, job):
    assert main(["run", job, "--source", str(tmp_path)]) == EXIT_ERROR
    assert "has no feature_usage.parquet" in capsys.readouterr().err


def test_output_does_not_overwrite_existing_directory(awkward, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["run", "int_features", "--source", awkward, "--output", str(tmp_path)])


def test_as_of_accepts_today(awkward, capsys):
    this_month = datetime.now(UTC).date().replace(day=1)
    main(
        [
            "run",
            "mrr_bridge_monthly",
            "--source",
            awkward,
            "--as-of",
            "today",
            "--rows",
            "5000",
        ]
    )
    assert this_month.isoformat() in capsys.readouterr().out


def test_replaced_versions_are_listed_as_unused(awkward, warehouse, capsys):
    for _ in range(2):
        main(["run", "account_dim", "--source", awkward, "--warehouse", warehouse])
    capsys.readouterr()
    main(["unused", "--warehouse", warehouse])
    (path,) = capsys.readouterr().out.split()
    assert path.startswith(f"{warehouse}/analytics/account_dim/data/")


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "--source", "raw"],
        ["run", "revenue_fct"],
        ["run", "revenue_fct", "--source", "raw", "--as-of", "31.12.2024"],
        ["run", "revenue_fct", "--source", "raw", "--conf", "no-value"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
