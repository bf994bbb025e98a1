"""Command-line interface: ``python -m blotter <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.errors import BlotterError
from blotter.registry import JOB_MODULES, Job, discover_jobs
from blotter.session import build_session
from blotter.sources.catalog import register_views
from blotter.sources.csv_files import export_csv
from blotter.sources.store import Store


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input or a failed check."""
    arguments = build_parser(modules).parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        arguments.run(spark, arguments)
    except BlotterError as error:
        print(f"{arguments.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus one for store maintenance.

    Each job's keyword arguments are exposed as command-line options.
    """
    parser = argparse.ArgumentParser(prog="blotter", description="Run one job.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )

    store_parser = subparsers.add_parser(
        "store", help="Inspect, compact or register a store."
    )
    store_parser.add_argument(
        "action", choices=("tables", "compact", "unused", "register")
    )
    store_parser.add_argument("store_dir")
    store_parser.set_defaults(run=_run_store_maintenance)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the raw input tables")
    for option in _get_job_options(job):
        is_text = option.annotation.startswith("str")
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=str if is_text else json.loads,
            default=option.default,
            help=f"{'text' if is_text else 'JSON'}; default {json.dumps(option.default)}",
        )
    parser.add_argument("--output", help="new folder to write the whole result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.set_defaults(run=_run_job, job=job)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    result_df = arguments.job(spark, arguments.data_dir, **options)
    if not arguments.output:
        result_df.show(truncate=False)
    elif arguments.format == "csv":
        export_csv(result_df, arguments.output)
    else:
        result_df.write.parquet(arguments.output)


def _run_store_maintenance(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = Store(spark, arguments.store_dir)
    if arguments.action == "unused":
        print(*store.unused_folders(), sep="\n")
        return
    release = store.compact() if arguments.action == "compact" else store.current()
    if arguments.action == "register":
        register_views(release)
    print(f"release {release.number}", *sorted(release.tables), sep="\n")
