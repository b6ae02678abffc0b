"""Command-line interface: ``python -m scanledger <job> --data-dir <folder> [options]``.

Each job's options are generated from its function signature, and its help text from the function's docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from scanledger.catalog import OPERATIONS, QUERIES
from scanledger.operators.pairs import NoRecentReportsError
from scanledger.operators.registries import RegistryKeyError
from scanledger.parameters import parse_naive_datetime
from scanledger.session import build_session
from scanledger.sources import SchemaError


def _wall_clock_time(text: str) -> datetime:
    return parse_naive_datetime("the time", text)


# If a parameter accepts several of these types, the first one listed here takes precedence.
_OPTION_TYPES = {
    int: int,
    float: float,
    datetime: _wall_clock_time,
    date: date.fromisoformat,
    str: str,
}

_OPTION_HELP = {
    "data_dir": "folder of the raw tables",
    "output_dir": "folder of the tables that the job keeps from run to run",
    "delivery_dir": "folder that holds the delivered table",
    "loaded_dir": "output folder of load_reports_by_day",
    "model_dir": "output folder of the job that trained the model",
    "table_dir": "folder of one table inside an output folder",
    "as_of": "wall-clock time, such as 2025-12-15T06:00",
    "days_back": "length of the window in days",
    "restate": "publish a new revision of a finished run",
    "received_by": "leave out the reports that arrived after this time",
    "placeholder_ids": "patient ids that stand for no single person",
    "min_quality": "lowest quality score that counts",
    "interval": "keep running, with a micro-batch this often, such as '1 minute'",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="scanledger",
        description="Analytics for an imaging service on Apache Spark.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*OPERATIONS, *QUERIES):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir", help="new folder for the returned rows as plain Parquet"
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if hints[name] is bool:
            subparser.add_argument(
                flag,
                action="store_true",
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(name),
            )
            continue
        accepted_types = typing.get_args(hints[name]) or (hints[name],)
        converter = next(
            (
                converter
                for type_, converter in _OPTION_TYPES.items()
                if type_ in accepted_types
            ),
            None,
        )
        if converter is None:
            continue
        default_help = (
            ""
            if parameter.default in (None, parameter.empty)
            else f"(default: {parameter.default})"
        )
        subparser.add_argument(
            flag,
            type=converter,
            nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=f"{_OPTION_HELP.get(name, '')} {default_help}".strip(),
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Results are printed only when not written to storage, so scheduled runs do not log patient data."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scanledger").setLevel(logging.INFO)

    try:
        result_df = job(build_session(f"scanledger {job.__name__}"), **options)
    except (NoRecentReportsError, RegistryKeyError, SchemaError) as error:
        raise SystemExit(f"scanledger {job.__name__}: {error}") from error
    if result_dir:
        result_df.write.parquet(result_dir)
    elif "output_dir" not in options:
        result_df.show(truncate=60)
