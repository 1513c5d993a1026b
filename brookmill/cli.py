"""Run incremental ETL jobs against the tables in a warehouse folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from brookmill.operators.cdc import ChangeFeed
from brookmill.operators.describe import profile_table
from brookmill.operators.expiry import DEFAULT_RETENTION, expire_tables
from brookmill.operators.layout import TARGET_FILE_BYTES, cluster, compact
from brookmill.operators.merge import AmbiguousMergeError, Merge, merge_into
from brookmill.plans.bookstore.flow import BookstorePipeline, create_books_sales_view
from brookmill.session import build_session
from brookmill.sources.csv_files import CsvFormat
from brookmill.sources.files import (
    SOURCE_FILE_COLUMN,
    FileFormat,
    Readable,
    SchemaError,
    read_files,
)
from brookmill.sources.json_lines import JsonLines
from brookmill.sources.load_once import FileLoader
from brookmill.sources.sql import run_sql
from brookmill.streaming.changes import CurrentRows, RowHistory
from brookmill.streaming.ingest import Pace, ingest_files
from brookmill.tables import TableError, Warehouse

_MEBIBYTE = 1024 * 1024
_HOUR = timedelta(hours=1)


def bookstore(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh all bookstore datasets from the landing root, once or continuously."""
    flow = BookstorePipeline(warehouse, args.landing_root)
    if args.interval:
        with flow.start(args.interval) as job:
            while not job.await_termination(_HOUR.total_seconds()):
                flow.run_upkeep()
    else:
        flow.refresh()
        flow.row_counts().show()


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Append the files that have not been loaded yet to a table."""
    table = warehouse.table(args.table)
    if args.schema:
        table.create(f"{args.schema}, {SOURCE_FILE_COLUMN} STRING")
    result = FileLoader(table).load(
        args.folder, _readable(args), pattern=args.pattern, add_columns=args.add_columns
    )
    print(f"Loaded {result.rows_added} rows from {result.files_loaded} files.")


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream new files into a table that other streams can follow, adding a column for each new field."""
    table = warehouse.table(args.table)
    pace = Pace(files=args.files_per_increment)
    ingest_files(
        args.folder, _readable(args), table, args.interval, pace=pace
    ).awaitTermination()


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the rows of a folder into a table, creating it if it is absent."""
    source = read_files(warehouse.spark, args.folder, _build_file_format(args))
    table = warehouse.keyed_table(args.table, args.keys).create(source.schema)
    version = merge_into(
        table, source, Merge(args.keys, guard=args.guard, newest_by=args.newest_by)
    )
    print(f"Inserted {version.rows_inserted} rows and updated {version.rows_updated}.")


def apply_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Apply an ingested change feed to a table of current rows or of their history."""
    feed = ChangeFeed(
        args.keys, args.sequence, args.delete_when, args.truncate_when, args.exclude
    )
    target = (RowHistory if args.history else CurrentRows)(warehouse, args.table, feed)
    target.start(
        warehouse.table(args.feed_table).stream(), args.interval
    ).awaitTermination()


def optimize(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table as few large files, optionally clustered by some columns."""
    table = warehouse.open(args.table)
    file_bytes = args.file_mib * _MEBIBYTE
    version = (
        cluster(table, args.cluster_by, file_bytes)
        if args.cluster_by
        else compact(table, file_bytes)
    )
    print(f"Rewrote {version.table_rows} rows as version {version.version}.")


def expire(warehouse: Warehouse, args: Namespace) -> None:
    """Show how much of each table is live, retained and expired, and list the expired files in `expired_files_left`."""
    expire_tables(warehouse, args.retain_hours * _HOUR).orderBy(
        "table_name", "state"
    ).show(args.show_rows, False)


def describe(warehouse: Warehouse, args: Namespace) -> None:
    """Show a table's columns, null counts, size and location."""
    profile_table(warehouse.spark, warehouse.open(args.table).stored_name).show(
        args.show_rows, truncate=False
    )


def history(warehouse: Warehouse, args: Namespace) -> None:
    """Show the writes to a table, newest first."""
    writes = (
        warehouse.open(args.table)
        .history()
        .drop("folders")
        .orderBy("version", ascending=False)
    )
    writes.show(args.show_rows, truncate=False)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the warehouse's tables and views by their plain names."""
    warehouse.spark.catalog.setCurrentDatabase(warehouse.attach().database)
    create_books_sales_view(warehouse)
    run_sql(warehouse.spark, args.query, dict(args.parameter)).show(
        args.show_rows, truncate=False
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="brookmill", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the tables and checkpoints",
    )
    parser.add_argument(
        "--database",
        default="brookmill",
        help="the catalog database to list the tables in",
    )
    parser.add_argument(
        "--show-rows", type=int, default=100, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Warehouse, Namespace], None], *positional: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in positional:
            options.add_argument(name)
        if "folder" in positional:
            options.add_argument(
                "--format",
                required=True,
                help="json, csv, parquet, orc, text or binaryFile",
            )
            options.add_argument(
                "--schema", help="column definitions; inferred if left out"
            )
            options.add_argument(
                "--option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
            )
        if run in (load, ingest):
            options.add_argument("--delimiter", default=",")
        if run in (bookstore, ingest, apply_changes):
            options.add_argument(
                "--interval",
                help="keep running and look for input this often, e.g. '4 seconds'",
            )
        return options

    command(bookstore, "landing_root")

    options = command(load, "table", "folder")
    options.add_argument(
        "--pattern", help="load only the files whose names match this glob"
    )
    options.add_argument("--add-columns", action="store_true")

    command(ingest, "table", "folder").add_argument("--files-per-increment", type=int)

    options = command(merge, "table", "folder")
    options.add_argument("--keys", nargs="+", required=True)
    options.add_argument(
        "--guard",
        default="true",
        help="a condition on target.<column> that allows the update",
    )
    options.add_argument(
        "--newest-by",
        nargs="+",
        help="keep one source row per key, the greatest in these columns",
    )

    options = command(apply_changes, "table", "feed_table")
    options.add_argument("--keys", nargs="+", required=True)
    options.add_argument("--sequence", nargs="+", required=True)
    options.add_argument("--delete-when")
    options.add_argument("--truncate-when")
    options.add_argument("--exclude", nargs="+", default=[])
    options.add_argument(
        "--history",
        action="store_true",
        help="keep every version instead of the latest",
    )

    options = command(optimize, "table")
    options.add_argument("--cluster-by", nargs="+")
    options.add_argument("--file-mib", type=int, default=TARGET_FILE_BYTES // _MEBIBYTE)

    command(expire).add_argument(
        "--retain-hours", type=float, default=DEFAULT_RETENTION / _HOUR
    )
    command(describe, "table")
    command(history, "table")
    command(sql, "query").add_argument(
        "--parameter", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("brookmill").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(), args.warehouse, args.database), args)
    except (AmbiguousMergeError, SchemaError, TableError) as refusal:
        raise SystemExit(f"brookmill: {refusal}") from refusal


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_file_format(args: Namespace) -> FileFormat:
    return FileFormat(args.format, dict(args.option), args.schema)


def _readable(args: Namespace) -> Readable:
    """The library's own readers for plain CSV and JSON lines, and Spark's if options or other formats ask for it."""
    if args.format == "json" and not args.option and not args.schema:
        return JsonLines()
    if (
        args.format == "csv"
        and not args.option
        and (args.run is load or not args.schema)
    ):
        return CsvFormat(args.delimiter)
    return _build_file_format(args)
