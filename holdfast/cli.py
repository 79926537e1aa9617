"""The ``holdfast`` CLI. Each job is a subcommand of ``run``, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import VALIDATION_JOBS, JOBS, JOBS_BY_TOPIC, Job, get_job_summary
from holdfast.plans.csv_load import ingest_csv_files
from holdfast.plans.explore import register_source_views, register_warehouse_views
from holdfast.plans.tested_build import FAILED
from holdfast.quality.data_tests import FAIL
from holdfast.session import build_session
from holdfast.sources.literals import literal_rows
from holdfast.sources.warehouse import STORED_LAYERS, Warehouse
from holdfast.streaming.runner import Pace

# argparse exits with 2 on invalid arguments. Failed data tests get their own code because a retry will not help.
EXIT_OK = 0
EXIT_ERROR = 1
EXIT_FAILED_TESTS = 3

_HELP = {
    "source": "the folder of the raw tables",
    "warehouse": "the folder of the stored tables",
    "as_of": "the last day of the reporting period, or 'today'",
    "warn_only": "data tests whose failures are only warnings",
    "warn_on_keys": "let missing and unknown keys only warn",
    "deduplicate": "stage one row per usage id and ticket id",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or EXIT_OK
    except FileNotFoundError as exc:
        print(f"holdfast: {exc}", file=sys.stderr)
        return EXIT_ERROR


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> int:
    job = JOBS[options.job]
    spark = _create_session(options)
    if "pace" in _get_job_parameters(job):
        options.pace = Pace(options.files_per_batch, options.poll_seconds)
    result_df = job(
        spark, **{name: getattr(options, name) for name in _get_job_parameters(job)}
    )
    if job not in VALIDATION_JOBS:
        _write_or_show(result_df, options.output, options.rows)
        return EXIT_OK
    test_results = result_df.collect()
    _write_or_show(
        literal_rows(spark, sorted(test_results), result_df.schema),
        options.output,
        len(test_results),
    )
    return (
        EXIT_FAILED_TESTS
        if any(row.status in (FAIL, FAILED) for row in test_results)
        else EXIT_OK
    )


def _receive(options: argparse.Namespace) -> None:
    files_df = ingest_csv_files(
        _create_session(options), options.folder, options.warehouse
    )
    _write_or_show(files_df, options.output, options.rows)


def _run_sql(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if options.source:
        register_source_views(spark, options.source)
    if options.warehouse:
        register_warehouse_views(spark, options.warehouse)
    _write_or_show(spark.sql(options.query), options.output, options.rows)


def _list_unused(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_create_session(options), options.warehouse)
    for layer in STORED_LAYERS:
        for table in warehouse.tables_in(layer).values():
            for path in table.unused_paths():
                print(path)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Analytics for subscription businesses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see 'holdfast jobs'"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, description=inspect.getdoc(job), parents=[output_parser]
        )
        for parameter in _get_job_parameters(job).values():
            _add_option(job_parser, parameter)

    receive_parser = subparsers.add_parser(
        "receive",
        help="store the records of delivered CSV files",
        parents=[output_parser],
    )
    receive_parser.set_defaults(command=_receive)
    receive_parser.add_argument("folder", help="the folder of the CSV files")
    receive_parser.add_argument("--warehouse", required=True, help=_HELP["warehouse"])

    sql_parser = subparsers.add_parser(
        "sql", help="query the staging views and stored tables", parents=[output_parser]
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("query", help="a Spark SQL statement")
    sql_parser.add_argument("--source", help=_HELP["source"])
    sql_parser.add_argument("--warehouse", help=_HELP["warehouse"])

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that no table needs", parents=[session_parser]
    )
    unused_parser.set_defaults(command=_list_unused)
    unused_parser.add_argument("--warehouse", required=True, help=_HELP["warehouse"])
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: value
        for name, value in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    text = _HELP.get(parameter.name, "")
    if default is parameter.empty or default is None:
        parser.add_argument(flag, required=default is parameter.empty, help=text)
    elif isinstance(default, Pace):
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for files this often",
        )
    elif default is False:
        parser.add_argument(flag, action="store_true", help=text)
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default, metavar="NAME", help=text)
    else:
        arg_type = _day if isinstance(default, date) else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"{text} (default: {default})"
        )


def _day(text: str) -> date:
    try:
        return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither YYYY-MM-DD nor 'today'"
        ) from None


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
