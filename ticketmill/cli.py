"""Command-line interface with one subcommand per job. Options are derived from each job's function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from ticketmill.errors import TicketmillError
from ticketmill.plans import (
    audits,
    cleaning,
    dashboard,
    evaluation,
    exports,
    models,
    preparation,
    replies,
    retrieval,
    streams,
    text,
    triage,
    warehouse,
)
from ticketmill.session import build_session
from ticketmill.sources.csv_tables import CSV_DIALECT

logger = logging.getLogger(__name__)

_JOB_MODULES = (
    exports,
    cleaning,
    audits,
    warehouse,
    dashboard,
    text,
    preparation,
    triage,
    models,
    evaluation,
    retrieval,
    replies,
    streams,
)
JOBS = {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an option for each bool, str, int or float job parameter. Other parameters can only be set from Python."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type in (str, int, float):
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag, type=param_type, required=is_required, default=parameter.default
            )


def _parser(jobs: Mapping[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ticketmill", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--result",
            help="write the returned rows to this new folder, not to the screen",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="of the result",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not run through spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> int:
    """Run the job selected by the command-line arguments and return the exit code."""
    options = vars(_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    result_format = options.pop("format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        result_df = job(spark, **options)
    except TicketmillError as error:
        logger.error("%s", error)
        return 1
    if result_path:
        result_df.write.save(
            result_path,
            result_format,
            **(CSV_DIALECT if result_format == "csv" else {})
        )
    else:
        result_df.show()
    return 0
