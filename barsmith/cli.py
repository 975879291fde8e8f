"""Command-line interface: `python -m barsmith JOB DATA_DIR [options]`. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from barsmith.jobs import discover_jobs
from barsmith.session import build_session
from barsmith.sources.csv_files import LOSSLESS
from barsmith.sources.database import PASSWORD_VARIABLE
from barsmith.workspace import release_scratch

_HELP = {
    "output": "where the job keeps its tables, reports and checkpoints (default: a new folder in spark.checkpoint.dir)",
    "result": "write the result to this new folder, as CSV if it ends in .csv and else as Parquet",
    "table": "the folder of a serving table to inspect (default: the bar_store input)",
    "database_url": "JDBC URL of the database to load",
    "database_user": f"who logs in to it; the password is read from {PASSWORD_VARIABLE}",
    "database_table": "the table to load (default: %(default)s)",
    "watched": "the folder into which files arrive (default: the job's input in data_dir)",
}
_NUMERIC_TYPES = {int: int, int | None: int, float: float}


def build_parser(today: date) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `today` is fixed, so a run crossing midnight keeps its run date."""
    parser = argparse.ArgumentParser(
        prog="barsmith", description="Equity market data jobs for Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("--result", help=_HELP["result"])
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = {"run_date": today, "run_dates": (today,)}.get(
                parameter.name, parameter.default
            )
            if isinstance(default, date):
                subparser.add_argument(
                    flag,
                    type=date.fromisoformat,
                    default=default,
                    help="default: %(default)s",
                )
            elif isinstance(default, tuple):
                subparser.add_argument(
                    flag, type=date.fromisoformat, default=default, nargs="+"
                )
            elif numeric_type := _NUMERIC_TYPES.get(parameter.annotation):
                subparser.add_argument(
                    flag,
                    type=numeric_type,
                    default=default,
                    help="default: %(default)s",
                )
            elif parameter.name in _HELP:
                subparser.add_argument(
                    flag, default=default, help=_HELP[parameter.name]
                )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the parsed command. An existing `--result` directory is never overwritten."""
    options = dict(vars(arguments))
    job = options.pop("job")
    result_path = options.pop("result")
    result = job(spark, **options)
    if not result_path:
        result.show()
    elif result_path.endswith(".csv"):
        result.write.options(**LOSSLESS).csv(result_path)
    else:
        result.write.parquet(result_path)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser(date.today()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, arguments)
        finally:
            release_scratch(spark)
