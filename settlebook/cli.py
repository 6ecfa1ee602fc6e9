"""The `settlebook` CLI. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.jobs import Job, find_jobs
from settlebook.plans.build import run_from_files
from settlebook.plans.catalog import query_catalog
from settlebook.plans.load import load_files
from settlebook.runtime import clock
from settlebook.runtime.scratch import materialize
from settlebook.runtime.session import get_session
from settlebook.streaming.ingest import ingest_folder

logger = logging.getLogger(__name__)

# Commands that take CSV files or SQL text as input instead of a directory of tables.
_COMMANDS = {
    "run": run_from_files,
    "load": load_files,
    "ingest": ingest_folder,
    "sql": query_catalog,
}
# Result columns mapped to the values that indicate a failure.
_FAILURE_VALUES = {"status": ("fail", "error"), "outcome": ("failed",)}


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or 'now' into a naive UTC datetime."""
    parsed = clock.now() if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


# `add_argument` kwargs by parameter type; all other types are parsed as strings.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime | None: {"type": moment},
    Sequence[datetime]: {"type": moment, "nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and jobs."""
    parser = argparse.ArgumentParser(
        prog="settlebook",
        description="Revenue reporting, reconciliation and data-quality jobs on Spark.",
        epilog="The exit status is 1 if a check finds a fault, and 2 if a job cannot finish.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in (_COMMANDS | find_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        default = None if is_required else parameter.default
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=default,
            help="default: %(default)s" if default else None,
            **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result as Parquet"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job, num_rows, output_dir = (options.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    try:
        return _report_result(
            job(spark or get_session(), **options), num_rows, output_dir
        )
    except (AnalysisException, FileNotFoundError) as error:
        logger.error("%s could not run: %s", job.__name__, error)
    except Exception:
        logger.exception("%s did not finish", job.__name__)
    return 2


def _report_result(result: DataFrame, num_rows: int, output_dir: str | None) -> int:
    failure_conditions = [
        col(name).isin(*values)
        for name, values in _FAILURE_VALUES.items()
        if name in result.columns
    ]
    if output_dir:
        result.write.parquet(output_dir)
        result = result.sparkSession.read.schema(result.schema).parquet(output_dir)
    elif failure_conditions:
        result = materialize(result)
    result.show(num_rows, truncate=60)
    # Resolved incidents should not fail the run.
    if "is_open" in result.columns:
        result = result.filter("is_open")
    return int(
        any(not result.filter(condition).isEmpty() for condition in failure_conditions)
    )
