"""Command-line interface with one subcommand for each public function in ``commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from skyledger import commands
from skyledger.catalog import QUERIES, collect_public_functions
from skyledger.session import build_session, local_session

# Keyword arguments for ``add_argument``, keyed by command parameter name.
_ARGUMENTS = {
    "alerts": {"help": "folder for the alerts"},
    "archive": {"help": "landed archive responses"},
    "cities": {"help": "the registry, as CSV or Parquet"},
    "current": {"help": "landed current responses"},
    "data": {
        "help": "folder with the input tables, or the root folder of the daily run"
    },
    "end": {
        "type": date.fromisoformat,
        "help": "last day to fetch; by default %(default)s",
    },
    "every": {"help": 'keep running at an interval such as "5 minutes"'},
    "export": {"help": "folder for the four CSV tables"},
    "folder": {"help": "folder of history CSV files"},
    "harmonize": {
        "action": "store_true",
        "help": "fill in no zeros, double no facts and convert wind to km/h",
    },
    "history": {"help": "Parquet table of history rows"},
    "keep_current": {
        "action": "store_true",
        "help": "spare current readings on days that the archive lacks",
    },
    "keep_versions": {
        "type": int,
        "help": "versions that must stay readable; by default %(default)s",
    },
    "landed": {"help": "folder in which the Parquet files land"},
    "landing": {"help": "folder for the responses"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "output": {"help": "a new folder for the whole result"},
    "path": {"help": "folder of the table"},
    "progress": {"help": "folder for the checkpoint and working tables"},
    "rejects": {"help": "folder of the quarantine"},
    "report": {"help": "folder for the table of what the run did for each city"},
    "result": {"help": "folder of the result table"},
    "root": {
        "help": "folder for the landed responses, the store, the quarantine and the export"
    },
    "run": {"help": "label of this attempt; by default today's UTC date"},
    "service": {"choices": ["archive", "current"]},
    "start": {
        "type": date.fromisoformat,
        "help": "first day to fetch; by default %(default)s",
    },
    "store": {"help": "folder of the history store"},
    "table": {"choices": commands.LIVE_TABLES},
    "tasks": {
        "type": int,
        "help": "tasks that make calls at the same time; by default one per core",
    },
    "warehouse": {"help": "folder of the published star"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    job = options.pop("job")
    cores = options.pop("cores")
    job(
        SparkSession.getActiveSession()
        or (local_session(cores) if cores else build_session()),
        **options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="City weather on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine alone, with that many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in collect_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs = _ARGUMENTS[parameter.name]
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind != parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **kwargs)
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True, **kwargs)
    else:
        parser.add_argument(option, default=parameter.default, **kwargs)
