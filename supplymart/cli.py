"""Command-line interface. Each command is a function in `supplymart.commands` whose parameters become its options."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from supplymart import commands
from supplymart.errors import JobError
from supplymart.functions.charsets import CHARSETS
from supplymart.session import build_session
from supplymart.sources.csv_files import write_csv
from supplymart.sources.scratch import scratch_scope
from supplymart.sources.warehouse import Warehouse


def query_by_name(name: str) -> Callable:
    """Resolve a dotted name such as kpis.kpi_top_products to its query function."""
    try:
        return pkgutil.resolve_name(f"supplymart.queries.{name}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"unknown query {name}") from error


OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "data": {"help": "folder of Parquet tables"},
    "feed": {
        "help": "a feed, as Parquet (*.parquet) or as a ;-separated CSV file or a folder of them"
    },
    "source": {"help": "a CSV file as its source delivers it, or a folder of them"},
    "standard": {"help": "a standard data set, as the command `standardize` writes it"},
    "landing": {"help": "folder into which CSV files are dropped"},
    "registry": {"help": "the facility registry, as Parquet (*.parquet) or CSV"},
    "model": {
        "help": "a saved Spark ML model, a pickled estimator (*.pkl) or a Parquet table of trees"
    },
    "encoders": {"help": "the model's rates, as Parquet or as a pickled dict (*.pkl)"},
    "table": {"help": "namespace and name, such as datamart/fact_distribucion"},
    "output": {"help": "folder to write to"},
    "jdbc_url": {
        "help": "the database; its user and password come from DB_USER and DB_PASSWORD"
    },
    "charsets": {
        "nargs": "+",
        "choices": CHARSETS,
        "help": "charsets to try on each file, in order",
    },
    "tolerant_words": {
        "nargs": "*",
        "help": "words in the names of files whose over-long records are skipped",
    },
    "threshold": {"type": float, "help": "the largest difference that is not reported"},
    "test_from": {
        "type": date.fromisoformat,
        "help": "first day of issue that is held out of training",
    },
    "drop_date": {
        "type": date.fromisoformat,
        "help": "the drop's day, if not the one on which its file was written",
    },
    "rescore": {
        "action": "store_true",
        "help": "score a fact again if the load changes what its score rests on",
    },
    "interval": {
        "help": "keep running and look for new input this often, such as '5 minutes'"
    },
    "strict": {
        "action": "store_true",
        "help": "stop if any row is refused or breaks a constraint",
    },
    "report": {"choices": commands.REPORTS, "help": "the report to compute"},
    "query": {
        "type": query_by_name,
        "help": "module and function, such as kpis.kpi_top_products",
    },
    "job": {"choices": commands.FEED_STREAMS, "help": "the table to keep current"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command. Parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        prog="supplymart", description="Analytics for medical-supply distribution."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in commands.ALL_COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as CSV instead of showing it",
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its intermediate results, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("supplymart").setLevel(logging.INFO)
    command = options.pop("command")
    save_dir = options.pop("save")
    spark = build_session(options.pop("master"))
    target = (
        Warehouse(spark, options.pop("warehouse")) if "warehouse" in options else spark
    )
    try:
        with scratch_scope():
            _output_result(command(target, **options), command.__name__, save_dir)
    except JobError as error:
        print(f"supplymart: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: object, name: str, save_dir: str | None) -> None:
    if isinstance(result, DataFrame) and save_dir:
        print(write_csv(result, save_dir, name))
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)
    elif result is not None:
        print(result)
