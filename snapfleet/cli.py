"""Command-line interface: `python -m snapfleet <query> <fleet folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet import __version__, queries
from snapfleet.functions.status import exit_status
from snapfleet.plans.scratch import save
from snapfleet.session import session_builder, temporary_results
from snapfleet.sources.folder_repository import LAYOUTS


def main(argv: list[str] | None = None) -> int:
    """Run one query or job. For `job_dispatch`, return the bitwise OR of all servers' exit statuses."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapfleet").setLevel(
        logging.INFO if options.pop("verbose") else logging.WARNING
    )
    query, result_folder, show_limit = (
        options.pop(name) for name in ("query", "save", "show")
    )
    spark = session_builder(f"snapfleet {query.__name__}").getOrCreate()
    with temporary_results(spark):
        result = query(spark, **options)
        if result_folder:
            result = save(result, result_folder)
        result.show(show_limit, truncate=False)
        return (
            result.agg(exit_status(F.col("exit_status"))).first()[0]
            if query is queries.job_dispatch
            else 0
        )


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `snapfleet.queries`, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == queries.__name__ and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "output": {
            "help": "the job's folder; give the same one again to restart the job"
        },
        "now": {
            "type": datetime.fromisoformat,
            "help": "the time in UTC (default: now)",
        },
        "learn_before": {
            "type": date.fromisoformat,
            "help": "the first day to predict (default: ten days ago)",
        },
        "layout": {
            "choices": list(LAYOUTS),
            "help": "how a new repository stores archives (default: packs)",
        },
        "dry_run": {"action": "store_true", "help": "only show what would be deleted"},
    }
    parser = argparse.ArgumentParser(prog="snapfleet")
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="the folder with the fleet's tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument("--verbose", action="store_true", help="log each commit")
        for parameter in inspect.signature(query).parameters:
            if parameter in option_specs:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **option_specs[parameter]
                )
    return parser
