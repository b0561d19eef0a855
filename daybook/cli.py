"""Run the warehouse's jobs. A job works on the day before its logical date."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook.model import (
    CURRENCIES,
    GLOBAL_METRICS,
    PAGE_ROWS,
    SOURCE_TABLES,
    TRANSACTIONS,
    get_source_table,
)
from daybook.plans import extract, flows, imports, load, publish, repairs
from daybook.plans.warehouse import Warehouse
from daybook.queries.catalog import QUERIES
from daybook.reports.landing import summarize_rejects
from daybook.session import build_session
from daybook.sources.database import Database
from daybook.sources.landing import DropFolder
from daybook.sources.snapshot import Snapshot
from daybook.sources.table import Source
from daybook.streaming import (
    bursts,
    chargebacks,
    mart,
    overdue,
    rates,
    staging,
    traffic,
)

_SHOWN_ROWS = 100
# The options for logical dates, and what the queries call them.
_DATES = {
    "date": "logical_date",
    "first": "first_logical_date",
    "last": "last_logical_date",
}
_MONITORS = {
    "rates": (rates.track_rates, CURRENCIES),
    "distinct": (traffic.pass_on_once, TRANSACTIONS),
    "traffic": (traffic.count_by_hour, TRANSACTIONS),
    "chargebacks": (chargebacks.match_chargebacks, TRANSACTIONS),
    "overdue": (overdue.raise_overdue, TRANSACTIONS),
    "bursts": (bursts.detect_bursts, TRANSACTIONS),
}


def run_day(warehouse: Warehouse, args: Namespace) -> None:
    """Import a day of both tables and publish it in the mart."""
    flows.run_day(_create_source(warehouse, args), warehouse, args.date, args.file_rows)


def extract_day(warehouse: Warehouse, args: Namespace) -> None:
    """Land a day of one table as CSV files and list them."""
    source = _create_source(warehouse, args)
    print(
        *extract.extract_day(source, warehouse, args.table, args.date, args.file_rows),
        sep="\n",
    )


def load_day(warehouse: Warehouse, args: Namespace) -> None:
    """Load a day's landed files of one table into staging."""
    load.load_day(
        warehouse, args.table, args.date, _create_drop_folder(warehouse, args)
    )


def load_waiting(warehouse: Warehouse, args: Namespace) -> None:
    """Load all days of one table that have landed, or got new files, since their last load."""
    load.load_waiting(warehouse, args.table, _create_drop_folder(warehouse, args))


def load_range(warehouse: Warehouse, args: Namespace) -> None:
    """Load a range of landed days of one table, and report those that were never extracted."""
    files = _create_drop_folder(warehouse, args)
    _write_or_show(
        load.load_range(warehouse, args.table, args.first, args.last, files),
        args.output,
    )


def reload_by_header(warehouse: Warehouse, args: Namespace) -> None:
    """Load the files with swapped or added columns by their headers, and clear their rejects."""
    repairs.reload_by_header(
        warehouse, args.table, _create_drop_folder(warehouse, args)
    )


def load_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Load the files of one table as they are dropped into a folder."""
    lines = _create_drop_folder(warehouse, args).stream()
    staging.start_load_stream(
        warehouse, args.table, lines, args.every
    ).awaitTermination()


def publish_day(warehouse: Warehouse, args: Namespace) -> None:
    """Replace a day in the mart."""
    publish.publish_day(warehouse, args.date, args.latest_rate)


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Replace a day in the mart, and the days that its chargebacks make outdated; list them."""
    print(
        *publish.refresh_affected_days(warehouse, args.date, args.latest_rate), sep="\n"
    )


def restate(warehouse: Warehouse, args: Namespace) -> None:
    """Stage late and revised rates, publish the days that they change, and show by how much."""
    _write_or_show(
        repairs.restate_rates(_create_source(warehouse, args), warehouse), args.output
    )


def export_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the whole mart as a plain Parquet table that any tool can read."""
    publish.export_mart(warehouse, args.to)


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Import and publish a range of days."""
    imports.import_range(
        _create_source(warehouse, args), warehouse, args.first, args.last
    )
    publish.publish_range(warehouse, args.first, args.last, args.latest_rate)


def catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Import the days of one table that failed or never ran."""
    _write_or_show(
        imports.catch_up(_create_source(warehouse, args), warehouse, args.table),
        args.output,
    )


def rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Replace staging and the mart by what the source's whole history gives."""
    flows.rebuild(_create_source(warehouse, args), warehouse)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL on transactions, currencies, rejects, global_metrics and omissions."""
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def rejects(warehouse: Warehouse, args: Namespace) -> None:
    """Count what the loads have set aside, latest days first."""
    summary = summarize_rejects(warehouse.rejects().read())
    _write_or_show(summary.orderBy("extract_day", ascending=False), args.output)


def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders and files that no table uses any more. Nothing is removed."""
    print(*warehouse.superseded(), sep="\n")


def monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Follow a growing export of the source with all monitoring streams, or only the named ones."""
    export = Snapshot(warehouse.spark, args.export)
    jobs = (_MONITORS[name] for name in args.only or _MONITORS)
    running = [
        job(warehouse, export.source_stream(spec), args.every) for job, spec in jobs
    ]
    while running:
        running = [
            stream for stream in running if not stream.awaitTermination(timeout=1)
        ]


def publish_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep the mart current from a growing export of staging."""
    export = Snapshot(warehouse.spark, args.export)
    staged = export.staging_stream(TRANSACTIONS)
    staged_rates = export.staging(CURRENCIES)
    mart.start_publish_stream(
        warehouse, staged, staged_rates, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an export, for the given dates if it takes any."""
    run = QUERIES[args.name]
    dates = {
        name: value
        for option, name in _DATES.items()
        if (value := getattr(args, option))
    }
    if unknown := dates.keys() - signature(run).parameters:
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _write_or_show(run(spark, args.export, **dates), args.output)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    places = {"staging_place": args.staging, "marts_place": args.marts}
    return Warehouse(spark, args.warehouse, mart_name=args.mart_name, **places)


def _create_source(warehouse: Warehouse, args: Namespace) -> Source:
    if args.export:
        return Snapshot(warehouse.spark, args.export)
    return Database(warehouse.spark, **json.loads(Path(args.database).read_text()))


def _create_drop_folder(warehouse: Warehouse, args: Namespace) -> DropFolder | None:
    return (
        DropFolder(warehouse.spark, args.files, get_source_table(args.table))
        if args.files
        else None
    )


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows to a new folder, or show the first ones."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_SHOWN_ROWS, truncate=False)


def _build_option_parser(name: str, **settings: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **settings)
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[..., None], *options: ArgumentParser) -> None:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        added.set_defaults(run=run)

    source = ArgumentParser(add_help=False)
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument("--export", help="folder with a Parquet export of the source")
    either.add_argument(
        "--database", help="JSON file with the source's JDBC url and options"
    )
    as_date = {"type": date.fromisoformat, "help": "logical date, as yyyy-mm-dd"}
    day, first, last = (
        _build_option_parser(f"--{name}", required=True, **as_date) for name in _DATES
    )
    any_dates = [_build_option_parser(f"--{name}", **as_date) for name in _DATES]
    root = _build_option_parser(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    root.add_argument(
        "--staging", help="folder of the staging tables, if not under the root"
    )
    root.add_argument("--marts", help="folder of the marts, if not under the root")
    root.add_argument(
        "--mart-name", default=GLOBAL_METRICS.name, help="table name of the mart"
    )
    export = _build_option_parser(
        "--export", required=True, help="folder with a Parquet export"
    )
    table = _build_option_parser("--table", choices=SOURCE_TABLES, required=True)
    files = _build_option_parser(
        "--files", help="folder of delivered files, in place of the landing zone"
    )
    file_rows = _build_option_parser(
        "--file-rows", type=int, default=PAGE_ROWS, help="records per landing file"
    )
    latest = _build_option_parser(
        "--latest-rate", action="store_true", help="use only each day's last rate"
    )
    every = _build_option_parser(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    output = _build_option_parser(
        "--output", help="new folder for the whole result, as Parquet"
    )

    command(run_day, root, source, day, file_rows)
    command(extract_day, root, source, table, day, file_rows)
    command(load_day, root, table, day, files)
    command(load_waiting, root, table, files)
    command(load_range, root, table, first, last, files, output)
    command(reload_by_header, root, table, files)
    command(
        load_stream, root, table, _build_option_parser("--files", required=True), every
    )
    command(publish_day, root, day, latest)
    command(refresh, root, day, latest)
    command(restate, root, source, output)
    command(
        export_mart,
        root,
        _build_option_parser("--to", required=True, help="folder for the table"),
    )
    command(backfill, root, source, first, last, latest)
    command(catch_up, root, source, table, output)
    command(rebuild, root, source)
    command(rejects, root, output)
    command(superseded, root)
    command(
        monitor,
        root,
        export,
        every,
        _build_option_parser("--only", nargs="+", choices=_MONITORS),
    )
    command(publish_stream, root, export, every)
    command(sql, root, _build_option_parser("statement"), output)
    command(
        query,
        _build_option_parser("name", choices=QUERIES, metavar="name"),
        export,
        *any_dates,
        output,
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = build_session()
    args.run(_create_warehouse(spark, args) if "warehouse" in args else spark, args)
