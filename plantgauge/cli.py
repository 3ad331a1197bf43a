"""Command-line interface for file-based jobs, built-in queries and warehouse SQL."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plantgauge.functions.dates import DateRange
from plantgauge.functions.measures import Measures
from plantgauge.operators.enrichment import DEFAULT_PLANT_ASSUMPTIONS, PlantAssumptions
from plantgauge.operators.slicers import Slicers
from plantgauge.plans import (
    end_to_end,
    file_import,
    preparation,
    publishing,
    warehousing,
)
from plantgauge.queries import all_queries
from plantgauge.schemas import DIM_MACHINE
from plantgauge.session import get_session
from plantgauge.sources.csv_files import read_with_schema
from plantgauge.sources.warehouse import Warehouse

_OPTIONS = {
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks; a file is then one task",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": DEFAULT_PLANT_ASSUMPTIONS.dates.start,
        "help": "first day of the calendar",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": DEFAULT_PLANT_ASSUMPTIONS.dates.end,
        "help": "last day of the calendar",
    },
    "--ideal-rate": {
        "type": float,
        "default": DEFAULT_PLANT_ASSUMPTIONS.ideal_rate,
        "help": "ideal units per minute",
    },
    "--planned-min": {
        "type": float,
        "default": DEFAULT_PLANT_ASSUMPTIONS.planned_min,
        "help": "planned minutes per shift",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_PLANT_ASSUMPTIONS.seed,
        "help": "seed of the draws",
    },
    "--output-dir": {"help": "where a query that writes keeps its tables"},
    "--year": {"type": int, "help": "the calendar year to report on"},
    "--dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the days to report on",
    },
    "--sections": {"nargs": "+", "help": "only machines of these sections"},
    "--machine-types": {"nargs": "+", "help": "only machines of these types"},
    "--shifts": {"nargs": "+", "help": "only these shifts"},
    "--one-rate": {
        "type": float,
        "help": "one ideal rate, instead of one per machine type",
    },
}
_SLICER_OPTIONS = ("--year", "--dates", "--sections", "--machine-types", "--shifts")
_LOAD_OPTIONS = ("--multiline", "--start", "--end", "--ideal-rate")
_PLANT_OPTIONS = (*_LOAD_OPTIONS, "--planned-min", "--seed")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:34} {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantgauge").setLevel(logging.INFO)
    result = args.run(get_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="plantgauge",
        description="Overall Equipment Effectiveness analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], DataFrame],
        *arguments: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
        subparser.set_defaults(run=handler)

    add_command(
        "query",
        _run_query,
        "name",
        "data_dir",
        "--output-dir",
        *_SLICER_OPTIONS,
        "--one-rate",
    )
    add_command(
        "import",
        _run_import,
        "production_csv",
        "machines_csv",
        "incidents_csv",
        "output_dir",
    )
    add_command("profile", _run_profile, "csv", "--multiline")
    add_command("prepare", _run_prepare, "readings_csv", "output_dir", *_PLANT_OPTIONS)
    add_command(
        "load", _run_load, "production_csv", "machines_csv", "warehouse", *_LOAD_OPTIONS
    )
    add_command("publish", _run_publish, "warehouse", "output_dir", "--ideal-rate")
    add_command("sql", _run_sql, "warehouse", "statement", "--ideal-rate")
    add_command(
        "run-all",
        _run_all,
        "readings_csv",
        "machines_csv",
        "output_dir",
        *_PLANT_OPTIONS,
    )
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    query = all_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query named {args.name}; 'plantgauge list' shows them"
        )
    if args.year and args.dates:
        raise SystemExit("give either --year or --dates")

    query_params = inspect.signature(query).parameters
    dates = (
        DateRange(*args.dates)
        if args.dates
        else DateRange.year(args.year) if args.year else None
    )
    options = {"output_dir": args.output_dir, "ideal_rate": args.one_rate}
    if (
        args.sections
        or args.machine_types
        or args.shifts
        or (dates and "slicers" in query_params)
    ):
        options["slicers"] = Slicers(
            dates, args.sections, args.machine_types, args.shifts
        )
    if "calendar" in query_params or "slicers" not in options:
        options["calendar"] = dates
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(query_kwargs.keys() - query_params.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    return query(spark, args.data_dir, **query_kwargs)


def _run_import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import production, machine and incident files, and quarantine their faulty records."""
    return file_import.import_files(
        spark,
        args.production_csv,
        args.machines_csv,
        args.incidents_csv,
        args.output_dir,
    )


def _run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a headed CSV file or folder."""
    return preparation.profile_file(spark, args.csv, args.multiline)


def _run_prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn sensor readings into the cleaned production file."""
    return preparation.prepare_production(
        spark,
        args.readings_csv,
        args.output_dir,
        _build_assumptions(args),
        args.multiline,
    )


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a warehouse in full from a production file and a machine file."""
    calendar = DateRange(args.start, args.end)
    measures = Measures(args.ideal_rate)
    return warehousing.build_warehouse(
        spark,
        args.production_csv,
        args.machines_csv,
        args.warehouse,
        calendar,
        measures,
        args.multiline,
    )


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the nine standard reports from a warehouse."""
    return publishing.publish_reports(
        Warehouse(spark, args.warehouse).create(),
        args.output_dir,
        Measures(args.ideal_rate),
    )


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement on a warehouse's tables and its machine-month view."""
    warehousing.register_temp_views(
        Warehouse(spark, args.warehouse).create(), Measures(args.ideal_rate)
    )
    return spark.sql(args.statement)


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from sensor readings to the scorecard, resuming an earlier run that was stopped."""
    machines = read_with_schema(
        spark, args.machines_csv, DIM_MACHINE, multiline=args.multiline
    )
    return end_to_end.run_scorecard_pipeline(
        spark,
        args.readings_csv,
        machines,
        args.output_dir,
        _build_assumptions(args),
        args.multiline,
    )


def _build_assumptions(args: Namespace) -> PlantAssumptions:
    return PlantAssumptions(
        args.seed, DateRange(args.start, args.end), args.planned_min, args.ideal_rate
    )
