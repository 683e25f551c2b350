"""Command-line interface: ``python -m keepline <job> --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from keepline.catalog import JOBS
from keepline.session import build_session
from keepline.settings import DEFAULTS, CsvLayout
from keepline.sources.csv_files import read_untyped_csv, write_csv
from keepline.sources.files import Location
from keepline.sources.schemas import InputError

PREVIEW_ROWS = 20
SETTING_OPTIONS = (
    "snapshot_date",
    "churn_window_days",
    "medium_risk_from",
    "high_risk_from",
    "serving_model",
    "test_share",
    "seed",
)
_COMMON_PARAMETERS = ("spark", "input_dir", "output_dir", "settings")

Jobs = Mapping[str, Callable[..., DataFrame]]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a boolean flag, a single-value option, or a multi-value option if the annotation is a collection."""
    flag = f"--{name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type, *other_types = typing.get_args(annotation) or [annotation]
    parser.add_argument(
        flag,
        type=date.fromisoformat if value_type is date else value_type,
        nargs=(
            "+"
            if value_type is not annotation and NoneType not in other_types
            else None
        ),
        default=default,
        metavar=value_type.__name__.upper(),
        help="default: %(default)s",
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    for setting in SETTING_OPTIONS:
        default = getattr(DEFAULTS, setting)
        _add_option(parser, setting, type(default), default)
    add_repeatable = partial(parser.add_argument, action="append", default=[])
    add_repeatable(
        "--date-layout",
        type=_pair,
        metavar="COLUMN=PATTERN",
        help="how a CSV column writes its dates",
    )
    add_repeatable(
        "--single-line",
        metavar="TABLE",
        help="a CSV table without line breaks in values, so it can be split",
    )


def _add_command(subparsers: argparse.Action, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parameters = inspect.signature(job).parameters
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=job)
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        help="the folder with the input tables",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required="output_dir" in parameters,
        help="where to write",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_pair,
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    if "settings" in parameters:
        _add_settings_options(parser)
    for parameter in parameters.values():
        if parameter.name not in _COMMON_PARAMETERS:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="keepline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    return parser


def parse_options(argv: Sequence[str] | None, jobs: Jobs = JOBS) -> argparse.Namespace:
    """Parse the job name and its arguments, collecting the shared options into ``settings``."""
    parser = build_parser(jobs)
    options = parser.parse_args(argv)
    try:
        overrides = {
            name: value
            for name, value in vars(options).items()
            if name in SETTING_OPTIONS
        }
        csv_layout = CsvLayout(
            *(
                tuple(getattr(options, name, ()))
                for name in ("date_layout", "single_line")
            )
        )
        options.settings = replace(DEFAULTS, csv=csv_layout, **overrides)
    except ValueError as exc:
        parser.error(str(exc))
    return options


def run_job(
    spark: SparkSession, options: argparse.Namespace, as_parquet: bool = False
) -> DataFrame:
    """Run the selected job. If ``--output`` is set, save the result as CSV or Parquet unless the job writes its own."""
    parameters = inspect.signature(options.function).parameters
    result_df = options.function(
        spark,
        **{name: value for name, value in vars(options).items() if name in parameters},
    )
    if "output_dir" in parameters or not options.output_dir:
        return result_df
    output_location = Location(spark, options.output_dir) / options.job
    if as_parquet:
        result_df.write.parquet(output_location.path, "overwrite")
        return spark.read.parquet(output_location.path)
    write_csv(result_df, output_location)
    return read_untyped_csv(output_location)


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, as_parquet: bool = False
) -> int:
    """Run one job, print a preview of its result and return the exit code."""
    options = parse_options(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        run_job(spark, options, as_parquet).show(PREVIEW_ROWS)
    except InputError as exc:
        print(f"keepline: {exc}", file=sys.stderr)
        return 2
    return 0
