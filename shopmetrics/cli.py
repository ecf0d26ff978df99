"""CLI that exposes each function in :mod:`shopmetrics.commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import shopmetrics
from shopmetrics import commands
from shopmetrics.errors import summarize_error
from shopmetrics.plans.catalog import ANALYSIS_MODULES, discover_queries
from shopmetrics.session import build_session

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_REPORTS = discover_queries(ANALYSIS_MODULES)
_OPTIONS = {
    "source": {"help": "CSV file, glob or landing folder"},
    "silver": {"help": "folder of the silver table"},
    "gold": {"help": "folder of the gold table"},
    "data_dir": {"help": "folder that holds silver and gold"},
    "output": {"help": "folder that the job writes"},
    "prefix": {
        "help": "start of the snapshot's path; -cleaned-<rows>.parquet is added"
    },
    "late": {"help": "Parquet table of late deliveries"},
    "requests": {"help": "Parquet table of run requests"},
    "sketches": {"help": "folder of the daily user sketches"},
    "tables": {
        "help": "folder of the input tables, such as shop_events.parquet; or a saved snapshot"
    },
    "snapshot": {"help": "a saved snapshot of cleaned events"},
    "flat": {"help": "folder of a silver table without date folders"},
    "quarantine": {"help": "folder of the table of removed events"},
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "the most files that one batch takes",
    },
    "no_database": {
        "action": "store_true",
        "help": "write Parquet alone, and leave the serving table as it is",
    },
    "inbox": {"nargs": "+", "help": "folders in which Parquet files of events appear"},
    "progress": {
        "help": "folder in which the job records what it has done, to resume from there"
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the date to process or report on, as YYYY-MM-DD in UTC",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates to replace; all if left out",
    },
    "run_id": {"help": "name of the run; starting it again skips its finished stages"},
    "input_timeout": {
        "type": float,
        "metavar": "SECONDS",
        "help": "how long to wait for the files",
    },
    "retry_delay": {
        "type": float,
        "metavar": "SECONDS",
        "help": "pause before a failed stage is tried again",
    },
    "first": {
        "type": int,
        "metavar": "N",
        "help": "take only the first N records, by file name and line",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; otherwise stop when caught up"
    },
    "strict": {
        "action": "store_true",
        "help": "refuse the load if any event time is malformed",
    },
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "drop_other_dates": {
        "action": "store_true",
        "help": "leave only this date in gold",
    },
    "statement": {"help": "one read-only query on daily_product_metrics"},
    "question": {"help": "a question in plain language"},
    "model": {"help": "a function from prompt to reply, as module:function"},
    "table": {
        "choices": list(commands.LIVE_TABLES),
        "help": "the table to keep current",
    },
    "query": {
        "choices": list(_REPORTS),
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="shopmetrics", description=shopmetrics.__doc__
    )
    parser.add_argument("--version", action="version", version=shopmetrics.__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.ALL_COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description,
            description=description,
            epilog=_format_query_list() if command is commands.report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or save any resulting DataFrame, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(shopmetrics.__name__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shopmetrics {_to_kebab_case(command.__name__)}"
    )
    try:
        result = command(spark, **options)
    except (OSError, ValueError, AnalysisException) as error:
        logger.error("%s", summarize_error(error))
        return 1
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            required=required,
            default=argparse.SUPPRESS,
            **_OPTIONS[name],
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    parser.set_defaults(command=command)


def _format_query_list() -> str:
    return "\n".join(
        f"{name:30}{inspect.getdoc(query)}" for name, query in sorted(_REPORTS.items())
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
