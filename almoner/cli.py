"""Command-line interface: ``python -m almoner JOB DATA_DIR [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from almoner.jobs import Job, all_jobs
from almoner.session import build_session
from almoner.sources.warehouse import Warehouse

_OPTION_TYPES = {
    Warehouse: {
        "metavar": "FOLDER",
        "help": "where tables are kept; by default a new scratch folder",
    },
    date: {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default: %(default)s",
    },
    bool: {"action": argparse.BooleanOptionalAction, "help": "default: %(default)s"},
    int: {"type": int, "help": "default: %(default)s"},
    str: {"help": "default: %(default)s"},
    Sequence[str]: {"nargs": "+", "help": "default: all"},
}


class _ErrorCountingHandler(logging.StreamHandler):
    """Log handler that prints and counts errors a job logs without raising, such as a skipped export."""

    count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write or show its result. Return exit code 1 if it logged an error, otherwise 0."""
    logger = logging.getLogger("almoner")
    error_handler = _ErrorCountingHandler()
    logger.addHandler(error_handler)
    try:
        _run(vars(build_parser().parse_args(argv)))
    finally:
        logger.removeHandler(error_handler)
    return 1 if error_handler.count else 0


def _run(options: dict) -> None:
    job = options.pop("job")
    output_path = options.pop("output")
    use_catalog = options.pop("catalog", False)
    spark = build_session(options.pop("master"))
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"], use_catalog)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="almoner", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "data_dir",
        help="a folder of tables, catalog:SCHEMA or, for stations, documents:FOLDER",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; by default it is shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    _, _, *params = inspect.signature(job).parameters.values()
    for param in params:
        option_type = (
            typing.get_args(param.annotation)[0]
            if param.default is None
            else param.annotation
        )
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=param.default,
            **_OPTION_TYPES[option_type],
        )
        if option_type is Warehouse:
            parser.add_argument(
                "--catalog",
                action="store_true",
                help="also publish the tables in Spark's catalog",
            )
