"""The command line: move data in and out, refresh a warehouse, query it, or run a ready-made job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.mart.sources import CSV_SOURCES, PAYMENT_HISTORY, RawTables
from reelmart.plans.catalog import register
from reelmart.plans.delivery import run_daily_refresh, process_delivery
from reelmart.plans.warehouse import Warehouse
from reelmart.queries import get_all_jobs
from reelmart.session import build_session
from reelmart.sources.csv_export import export_tables
from reelmart.sources.jdbc import Database, extract_table
from reelmart.sources.landing import Landing
from reelmart.sources.location import Location

_OPTIONS = {
    "--tables": {"help": "folder of the raw Parquet tables"},
    "--landing": {"help": "folder of landed CSV files, with one subfolder per source"},
    "--warehouse": {"help": "folder that the warehouse is kept in"},
    "--date": {"type": date.fromisoformat, "help": "the run date, such as 2023-07-31"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "when the delivery came, without a zone",
    },
    "--lake": {"help": "folder to export to, with one subfolder per table"},
    "--url": {"help": "JDBC URL of the operational database"},
    "--split-by": {"help": "number or time column to cut the table into slices by"},
    "--slices": {"type": int, "help": "about how many connections read at once"},
}

# The options of ``run``, and the parameter of a job that each one sets.
_JOB_PARAMETERS = {"date": "run_date", "member": "memberid", "years": "years"}

_SOURCE_SCHEMAS = {source.name: source.schema for source in CSV_SOURCES}


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a whole source table out of the operational database, in parallel."""
    schema = _SOURCE_SCHEMAS[args.table]
    database = Database(
        args.url, json.loads(args.login.read_text()) if args.login else {}
    )
    return extract_table(
        spark, database, args.table, schema, args.split_by, schema.names[0], args.slices
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export raw tables to a lake as CSV, and show how each fared."""
    return export_tables(
        RawTables(spark, args.tables), args.names, Location(spark, args.lake)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the landed files that are new into the raw layer, for the next refresh to take in."""
    raw = Warehouse(Location(spark, args.warehouse)).raw
    raw.create_tables(CSV_SOURCES, payment_history=PAYMENT_HISTORY)
    raw.load(Landing(Location(spark, args.landing)), CSV_SOURCES, args.at)
    return raw.summary([source.name for source in CSV_SOURCES]).orderBy("table_name")


def _ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what became of each landed file, the failed ones of the newest load first."""
    files = Warehouse(Location(spark, args.warehouse)).raw.files()
    return files.orderBy(F.desc("load"), "status", "file_path").drop("checksum")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the daily refresh, and show its checks."""
    warehouse = Warehouse(Location(spark, args.warehouse))
    run_daily_refresh(RawTables(spark, args.tables), warehouse, args.date)
    return warehouse.check_results.read().filter(F.col("run_date") == args.date)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take landed files through loads and refresh to the dashboard, and show the checks."""
    warehouse = Warehouse(Location(spark, args.warehouse))
    landing = Landing(Location(spark, args.landing))
    process_delivery(landing, RawTables(spark, args.tables), warehouse, args.at)
    return warehouse.check_results.read().filter(
        F.col("run_date") == warehouse.run_dates()[-1]
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over a warehouse's staged tables, dimensions, facts and dashboard."""
    for name, rows in Warehouse(Location(spark, args.warehouse)).tables().items():
        rows.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def _register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a warehouse's mart as a database of views in the session's catalog."""
    return register(Warehouse(Location(spark, args.warehouse)), args.database)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made job over the raw tables."""
    job = get_all_jobs()[args.job]
    given = {
        option: value
        for option in _JOB_PARAMETERS
        if (value := getattr(args, option)) is not None
    }
    for option in given:
        if _JOB_PARAMETERS[option] not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no {option}")
    return job(
        spark,
        args.tables,
        **{_JOB_PARAMETERS[option]: value for option, value in given.items()},
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made jobs.")

    def add(action, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.set_defaults(action=action)
        for option in options:
            command.add_argument(option, required=True, **_OPTIONS[option])
        command.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        return command

    extract = add(_extract, "--url", "--split-by", "--slices")
    extract.add_argument("table", choices=_SOURCE_SCHEMAS)
    extract.add_argument(
        "--login", type=Path, help="JSON file of JDBC properties, such as the password"
    )
    add(_export, "--tables", "--lake").add_argument("names", nargs="+")
    add(_load, "--landing", "--warehouse", "--at")
    add(_ledger, "--warehouse")
    add(_refresh, "--tables", "--warehouse", "--date")
    add(_deliver, "--landing", "--tables", "--warehouse", "--at")
    add(_sql, "--warehouse").add_argument("statement")
    add(_register, "--warehouse").add_argument("database")
    run = add(_run, "--tables")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("--date", **_OPTIONS["--date"])
    run.add_argument("--member", type=int, help="the one member to look up")
    run.add_argument(
        "--years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the years to cover",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the start of its result or write all of it."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args.action(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
