"""CLI: ``python -m matchlake NAME DATA_DIR [options]`` runs any entry point in ``matchlake.queries``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchlake.queries import audits, loads, models, planning, reports, staging, streams
from matchlake.session import build_session
from matchlake.sources.warehouse import CurrentTables


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the entry-point modules, keyed by name."""
    return {
        name: function
        for module in (loads, staging, audits, planning, reports, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parse_date = datetime.date.fromisoformat
    utc_today = datetime.datetime.now(datetime.UTC).date()
    options = {
        "output_dir": {
            "required": True,
            "help": "the warehouse folder that the job publishes to",
        },
        "today": {
            "type": parse_date,
            "default": utc_today,
            "help": "YYYY-MM-DD (default: the current UTC day)",
        },
        "cutoff": {
            "type": parse_date,
            "required": True,
            "help": "the first day that the model may not learn from",
        },
        "jdbc_url": {
            "help": "the database to export to (default: an embedded one in the output folder)"
        },
    }
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Load and analyze match telemetry with Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in discover_entry_points().items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        parameters = inspect.signature(function).parameters
        for option in filter(options.get, parameters):
            subparser.add_argument("--" + option.replace("_", "-"), **options[option])
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--warehouse",
                help="read the stored tables as the jobs have left them in this folder",
            )
        subparser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    function = discover_entry_points()[args.pop("name")]
    save_path = args.pop("save")
    spark = build_session()
    if warehouse_dir := args.pop("warehouse", None):
        args["data_dir"] = CurrentTables(spark, args["data_dir"], warehouse_dir)
    result_df = function(spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
