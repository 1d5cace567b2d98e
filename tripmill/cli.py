"""Run the jobs from a shell or a scheduler. The exit status is 1 if a delivery or a check failed."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.learning import queries as learning_queries
from tripmill.network import queries as network_queries
from tripmill.periods import Month, as_date
from tripmill.plans import compaction, landing, loading, models
from tripmill.plans.backfill import Backfill
from tripmill.plans.month_reports import StoredReports
from tripmill.plans.warehouse import Warehouse
from tripmill.quality import queries as quality_queries
from tripmill.reports import queries as report_queries
from tripmill.schema import SERVICES, Service
from tripmill.session import build_session
from tripmill.sinks.catalog import Catalog
from tripmill.sinks.database import Database
from tripmill.sinks.store import DEFAULT_CHUNK_SIZE, TableStore
from tripmill.sources.tables import read_all_trips
from tripmill.streaming.published import ingest_new_files

PASSWORD_ENV_VAR = "TRIPMILL_JDBC_PASSWORD"

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (report_queries, quality_queries, network_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STORED_REPORTS = [
    name
    for name, _ in inspect.getmembers(StoredReports, inspect.isfunction)
    if not name.startswith("_")
]

# The options of the report command, by the parameter that each one fills.
REPORT_OPTIONS = {
    "month": ("--month", Month.parse, "month, as yyyy-MM"),
    "day": ("--day", as_date, "day, as yyyy-MM-dd"),
    "year": ("--year", int, "year"),
    "zone_id": ("--zone", int, "id of the pick-up zone"),
    "days": ("--days", int, "number of days to list"),
    "max_miles": ("--max-miles", float, "longest distance of a short trip"),
}


class UsageError(ValueError):
    """The options of a command don't go together."""


def _store(spark: SparkSession, options: Namespace) -> TableStore:
    if not options.jdbc_url:
        return Catalog(spark, options.database)
    login = {"user": options.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark, options.jdbc_url, {key: value for key, value in login.items() if value}
    )


def _get_table_name(options: Namespace) -> str:
    return options.table or f"{options.service.name}_trips"


def load_month(spark: SparkSession, options: Namespace) -> None:
    """Replace a trip table with one monthly file, and the zone table with the lookup."""
    load = (
        loading.load_csv_month
        if options.format == "csv"
        else loading.load_parquet_month
    )
    load(
        _store(spark, options),
        options.source,
        options.zones,
        options.month.year,
        options.month.month,
        _get_table_name(options),
        options.chunk_size,
        options.service,
    )


def load_range(spark: SparkSession, options: Namespace) -> None:
    """Replace a trip table with a range of monthly CSV files."""
    store = _store(spark, options)
    table = _get_table_name(options)
    loading.load_csv_month_range(
        store,
        options.source,
        options.first,
        options.last,
        table,
        options.chunk_size,
        options.service,
    )


def land(spark: SparkSession, options: Namespace) -> int:
    """Land monthly Parquet files in one dataset that is partitioned by month."""
    outcomes = landing.land_months(
        spark,
        options.source,
        options.destination,
        options.year,
        options.months,
        options.service,
    )
    return int(any(outcome.status == "failed" for outcome in outcomes.values()))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Load the monthly Parquet files of a range that the ledger doesn't have yet."""
    Backfill(Catalog(spark, options.database), options.source).run(
        [options.service], options.first, options.last
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the gzip CSV and Parquet files that arrived in a folder since the last run."""
    catalog = Catalog(spark, options.database)
    ingest_new_files(
        catalog,
        options.source,
        _get_table_name(options),
        options.checkpoint,
        options.service,
    )


def build_warehouse(spark: SparkSession, options: Namespace) -> None:
    """Register a year's Parquet files or landed months as a table, and store a plain and a partitioned copy."""
    Warehouse(Catalog(spark, options.database), options.service, options.year).build(
        options.source
    )


def build_models(spark: SparkSession, options: Namespace) -> int:
    """Build the table of all trips and one vendor's view of it, and check their ids."""
    catalog = Catalog(spark, options.database)
    declared = models.trip_models(
        read_all_trips(spark, options.data_dir), options.vendor
    )
    models.build_models(catalog, declared)
    checks = models.check_models(catalog, declared).collect()
    for check in checks:
        print(f"{check.model} {check.check_name}: {check.failures} failures")
    return int(not all(check.passed for check in checks))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a partitioned table."""
    compaction.compact_table(
        Catalog(spark, options.database), options.table, options.file_rows
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a monthly report on loaded tables, or any report, check or analysis on a data folder."""
    if options.data_dir and options.name in REPORTS:
        query = partial(REPORTS[options.name], spark, options.data_dir)
    elif not options.data_dir and options.name in STORED_REPORTS:
        query = getattr(
            StoredReports(_store(spark, options), options.table), options.name
        )
    else:
        raise UsageError(
            f"{options.name} runs only on {'loaded tables' if options.data_dir else 'a data folder'}"
        )
    parameters = inspect.signature(query).parameters
    given = {
        name: value
        for name in REPORT_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    for name, (flag, _, _) in REPORT_OPTIONS.items():
        if name in given and name not in parameters:
            raise UsageError(f"{options.name} takes no {flag}")
        if (
            name not in given
            and name in parameters
            and parameters[name].default is inspect.Parameter.empty
        ):
            raise UsageError(f"{options.name} needs {flag}")
    result = query(**given)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    files, span, catalog, table, jdbc, chunks = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    files.add_argument(
        "service", type=Service.named, help=" or ".join(each.name for each in SERVICES)
    )
    files.add_argument("source", help="folder of delivered files")
    span.add_argument("first", type=Month.parse, help="first month, as yyyy-MM")
    span.add_argument("last", type=Month.parse, help="last month, as yyyy-MM")
    catalog.add_argument(
        "--database", default="default", help="catalog database (default: %(default)s)"
    )
    table.add_argument("--table", help="target table (default: <service>_trips)")
    chunks.add_argument(
        "--chunk-size",
        type=int,
        default=DEFAULT_CHUNK_SIZE,
        help="rows written at a time",
    )
    jdbc.add_argument(
        "--jdbc-url", help="use this relational database instead of the catalog"
    )
    jdbc.add_argument(
        "--jdbc-user", help=f"its password is read from ${PASSWORD_ENV_VAR}"
    )
    data_dir_help = "folder that holds each table as <name>.parquet"

    parser = ArgumentParser(prog="tripmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        purpose = job.__doc__
        command = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        command.set_defaults(job=job)
        return command

    command = add(load_month, files, catalog, table, jdbc, chunks)
    command.add_argument("month", type=Month.parse, help="month, as yyyy-MM")
    command.add_argument("--zones", required=True, help="the zone lookup, a CSV file")
    command.add_argument("--format", required=True, choices=["csv", "parquet"])
    add(load_range, files, span, catalog, table, jdbc, chunks)
    command = add(land, files)
    command.add_argument("destination", help="folder of the dataset")
    command.add_argument("year", type=int)
    command.add_argument(
        "--months",
        type=int,
        nargs="+",
        default=range(1, 13),
        help="default: all twelve",
    )
    add(backfill, files, span, catalog)
    command = add(ingest, files, catalog, table)
    command.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder that keeps the job's progress",
    )
    add(build_warehouse, files, catalog).add_argument("year", type=int)
    command = add(build_models, catalog)
    command.add_argument("data_dir", help=data_dir_help)
    command.add_argument("--vendor", type=int, default=1, help="vendor of the view")
    command = add(compact, catalog)
    command.add_argument("table")
    command.add_argument(
        "--file-rows",
        type=int,
        default=compaction.DEFAULT_FILE_ROWS,
        help="rows per file",
    )
    command = add(report, catalog, jdbc)
    command.add_argument(
        "data_dir",
        nargs="?",
        help=f"{data_dir_help}; without it, the loaded tables are read",
    )
    names = sorted({*REPORTS, *STORED_REPORTS})
    command.add_argument(
        "name", choices=names, metavar="name", help="one of: %(choices)s"
    )
    command.add_argument(
        "--table",
        default="green_trips",
        help="loaded trip table (default: %(default)s)",
    )
    for name, (flag, parse, purpose) in REPORT_OPTIONS.items():
        command.add_argument(flag, dest=name, type=parse, help=purpose)
    command.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    # A command that keeps no tables needs no metastore.
    keeps_tables = "database" in options and not (
        options.job is report and options.data_dir
    )
    settings = {} if keeps_tables else {"spark.sql.catalogImplementation": "in-memory"}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        return options.job(spark, options) or 0
    except UsageError as error:
        parser.error(str(error))
