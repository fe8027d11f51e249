"""Command-line interface: ``python -m swipewatch JOB --data-dir FOLDER [options]``.

Each job's options are generated from its function signature.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from swipewatch.jobs import find_jobs
from swipewatch.session import build_session

_ARGUMENT_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    # Require output_dir: without it, anything the job writes would be lost when the command exits.
    required = parameter.default is parameter.empty or parameter.name == "output_dir"
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_ARGUMENT_TYPES[arg_type],
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-as",
            metavar="PATH",
            help="write the result as a new Parquet table instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_as:
        result_df.write.parquet(save_as)
    else:
        result_df.show(truncate=40)
