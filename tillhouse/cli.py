"""Command-line interface: run ``python -m tillhouse``, or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
import textwrap
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillhouse.ingest.datasets import DATASETS, Dataset
from tillhouse.jobs import JOBS
from tillhouse.models.registry import read_published_star
from tillhouse.plans.build import GATE, build_models, define_views, open_warehouse
from tillhouse.plans.database import (
    DASHBOARD_TABLES,
    build_from_database,
    export_tables,
)
from tillhouse.plans.erasure import ErasureIncomplete, erase_customers
from tillhouse.plans.expiry import superseded_folders
from tillhouse.plans.nightly import load_step, run_nightly_pipeline
from tillhouse.plans.steps import Outcome, Status
from tillhouse.quality.data_tests import TESTS, format_failed_tests, run_data_tests
from tillhouse.session import build_session
from tillhouse.sources.jdbc import Database, ValueDoesNotFit
from tillhouse.sources.tsv import FileRefused
from tillhouse.sources.warehouse import NameTaken, Warehouse


def _report_outcomes(outcomes: Sequence[Outcome]) -> int:
    for outcome in outcomes:
        print(f"{outcome.step:<24}{outcome.status:<9}{outcome.detail}")
    return 0 if all(outcome.status == Status.DONE for outcome in outcomes) else 1


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)
    return 0


def _get_datasets(args: argparse.Namespace) -> dict[str, Dataset]:
    return {
        dataset.name: replace(dataset, date_format=args.date_format)
        for dataset in DATASETS
    }


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return open_warehouse(build_session(args.master), args.location)


def _open_database(args: argparse.Namespace) -> Database:
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(build_session(args.master), args.url, properties, args.connections)


def _get_job_options(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_options(job: Callable, raw_options: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, using the job's type annotations."""
    parameters, options = _get_job_options(job), {}
    for name, _, raw_value in (option.partition("=") for option in raw_options):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it has: {', '.join(parameters) or 'none'}"
            )
        annotation = parameters[name].annotation
        option_type = next(iter(get_args(annotation)), annotation)
        try:
            options[name] = {date: date.fromisoformat, str: str}.get(
                option_type, json.loads
            )(raw_value)
        except ValueError:
            raise SystemExit(
                f"{name} must be of type {option_type.__name__}, which {raw_value!r} is not"
            ) from None
    return options


def _nightly(args: argparse.Namespace) -> int:
    """Load the four input files, rebuild all models and run the data tests."""
    spark = build_session(args.master)
    datasets = list(_get_datasets(args).values())
    return _report_outcomes(
        run_nightly_pipeline(
            spark, args.input_dir, args.location, args.as_of, datasets=datasets
        ).outcomes
    )


def _load(args: argparse.Namespace) -> int:
    """Refresh one raw table from its input file."""
    warehouse = _open_warehouse(args)
    outcome = load_step(warehouse, _get_datasets(args)[args.dataset], args.input_dir)
    define_views(warehouse)
    return _report_outcomes([outcome])


def _build(args: argparse.Namespace) -> int:
    """Rebuild all models from the raw tables, provided no raw table is empty."""
    return _report_outcomes(build_models(_open_warehouse(args), args.as_of, retries=1))


def _test(args: argparse.Namespace) -> int:
    """Test the star schema for null, duplicate and orphaned keys."""
    failures = format_failed_tests(
        run_data_tests(read_published_star(_open_warehouse(args)))
    )
    print(
        *failures,
        f"{len(TESTS) - len(failures)} of {len(TESTS)} tests passed.",
        sep="\n",
    )
    return 1 if failures else 0


def _sql(args: argparse.Namespace) -> int:
    """Query the published tables and views."""
    return _output_result(_open_warehouse(args).spark.sql(args.query), args)


def _export(args: argparse.Namespace) -> int:
    """Copy published tables and views to a relational database."""
    export_tables(_open_warehouse(args), _open_database(args), args.tables)
    return 0


def _build_from(args: argparse.Namespace) -> int:
    """Build all models from the raw tables of a relational database, and write the analytics layer back to it."""
    control_totals = build_from_database(
        _open_warehouse(args), _open_database(args), args.as_of
    ).collect()
    for row in control_totals:
        print(f"{row.model:<24}{row.row_count} rows")
    return (
        0
        if control_totals
        else _report_outcomes(
            [Outcome(GATE, Status.REFUSED, 1, "a raw table is empty or missing")]
        )
    )


def _superseded(args: argparse.Namespace) -> int:
    """List folders left by superseded and failed writes, which are safe to delete once no query is reading them."""
    for folder in superseded_folders(
        Warehouse(build_session(args.master), args.location)
    ):
        print(folder)
    return 0


def _erase(args: argparse.Namespace) -> int:
    """Erase customers from the raw layer and the models. Fails if any folder still contains their IDs."""
    warehouse = _open_warehouse(args)
    try:
        erase_customers(
            warehouse, warehouse.spark.read.parquet(args.ids), args.as_of
        ).show(truncate=False)
    except ErasureIncomplete as error:
        print(
            "Erased from the raw layer and the models, but still named in:",
            *error.folders,
            sep="\n",
        )
        return 1
    return 0


def _list(args: argparse.Namespace) -> int:
    """Describe the jobs and their options."""
    for name, job in JOBS.items():
        if args.word in name:
            print(
                f"{name}({', '.join(_get_job_options(job))})\n{textwrap.indent(inspect.getdoc(job), '    ')}\n"
            )
    return 0


def _run(args: argparse.Namespace) -> int:
    """Run one job on a folder of input tables."""
    job = JOBS[args.job]
    options = _parse_options(job, args.options)
    return _output_result(
        job(build_session(args.master), args.data_dir, **options), args
    )


_ARGUMENTS = {
    "dataset": dict(choices=[dataset.name for dataset in DATASETS]),
    "input_dir": dict(help="folder with the tab-separated files"),
    "location": dict(help="folder of the warehouse"),
    "query": dict(help="such as 'SELECT * FROM analytics.daily_sales_kpi'"),
    "url": dict(help="JDBC URL of the database"),
    "tables": dict(
        nargs="*",
        default=DASHBOARD_TABLES,
        help="by default the three analytics models",
    ),
    "ids": dict(help="Parquet file or folder with the text column customer_id"),
    "word": dict(
        nargs="?", default="", help="show only the jobs with this in their name"
    ),
    "job": dict(choices=JOBS, metavar="job", help="one of those that 'list' shows"),
    "data_dir": dict(help="folder with the input tables, or of a warehouse"),
    "options": dict(nargs="*", metavar="name=value", help="such as as_of=2025-08-01"),
    "--as-of": dict(
        type=date.fromisoformat, help="date of the customer features; by default today"
    ),
    "--date-format": dict(
        help="pattern of the dates in the files, such as dd/MM/yyyy; by default yyyy-MM-dd"
    ),
    "--properties": dict(
        type=Path, help="JSON file with the user, password and other JDBC properties"
    ),
    "--connections": dict(
        type=int, default=8, help="how many tasks may use the database at a time"
    ),
    "--output": dict(help="new folder to write the whole result to, as Parquet"),
    "--rows": dict(
        type=int, default=20, help="how many rows to show if there is no --output"
    ),
}
_COMMANDS = {
    "nightly": (_nightly, ["input_dir", "location", "--as-of", "--date-format"]),
    "load": (_load, ["dataset", "input_dir", "location", "--date-format"]),
    "build": (_build, ["location", "--as-of"]),
    "test": (_test, ["location"]),
    "sql": (_sql, ["location", "query", "--output", "--rows"]),
    "export": (_export, ["location", "url", "tables", "--properties", "--connections"]),
    "build-from": (
        _build_from,
        ["url", "location", "--as-of", "--properties", "--connections"],
    ),
    "superseded": (_superseded, ["location"]),
    "erase": (_erase, ["location", "ids", "--as-of"]),
    "list": (_list, ["word"]),
    "run": (_run, ["job", "data_dir", "options", "--output", "--rows"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if any step was rejected, failed or skipped, or a data test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return args.command(args)
    except (
        FileNotFoundError,
        FileRefused,
        NameTaken,
        ValueDoesNotFit,
        AnalysisException,
    ) as error:
        raise SystemExit(str(error).partition("\n")[0]) from None
