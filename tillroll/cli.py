"""Run a retail analytics job on a directory of input tables."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.registry import Job, all_jobs
from tillroll.session import build_session
from tillroll.sources.storage import MissingInputError, write_parquet
from tillroll.sources.tables import Inputs

COMMON_PARAMETERS = ("spark", "input_dir", "output_dir")
KEY_VALUE_OPTIONS = {
    "--table": "the path of a table that does not lie in the input folder",
    "--escape": "the character before inner quotes in a CSV table, if they are not doubled",
    "--conf": "a Spark setting",
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the job named on the command line, preview its result, and return the exit code."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(f"tillroll {args.job.__name__}", args.master, dict(args.conf))
    try:
        result_df = run_job(spark, args)
    except MissingInputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show)
    return 0


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no ``output_dir``, write its result as Parquet under the job's name."""
    job_kwargs = {
        parameter.name: _get_parameter_value(parameter, args)
        for parameter in _get_job_parameters(args.job)
    }
    inputs = Inputs(args.input, dict(args.table), dict(args.escape), args.multiline)
    if "output_dir" in inspect.signature(args.job).parameters:
        return args.job(spark, inputs, args.output, **job_kwargs)
    return write_parquet(
        args.job(spark, inputs, **job_kwargs), f"{args.output}/{args.job.__name__}"
    )


def build_parser(
    prog: str = "tillroll", description: str = __doc__, jobs: Sequence[Job] = ()
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per job parameter. Defaults to all registered jobs."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or all_jobs().values():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables and models"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=5,
            metavar="ROWS",
            help="result rows to print (default: 5)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option, help_text in KEY_VALUE_OPTIONS.items():
            subparser.add_argument(
                option,
                type=_setting,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=help_text,
            )
        subparser.add_argument(
            "--multiline",
            nargs="+",
            default=[],
            metavar="NAME",
            help="CSV tables with line breaks",
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in COMMON_PARAMETERS
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add one option for a scalar, optional or sequence parameter, or one option per field for a dataclass."""
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=default,
        help=f"default: {default}",
    )


def _get_parameter_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if dataclasses.is_dataclass(parameter.annotation):
        fields = dataclasses.fields(parameter.annotation)
        return parameter.annotation(
            **{field.name: getattr(args, field.name) for field in fields}
        )
    return getattr(args, parameter.name)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value
