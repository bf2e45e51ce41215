"""The command line: ``python -m lotkeeper <command>``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper import tables
from lotkeeper.jobs import (
    amendments,
    catalog,
    load,
    periodic,
    reports,
    retention,
    sales,
    stock,
)
from lotkeeper.jobs.replay import replay_feeds
from lotkeeper.plans.index import discover_queries, parse_parameters
from lotkeeper.rules import Mode
from lotkeeper.session import build_session
from lotkeeper.sources.deliveries import read_feed_stream
from lotkeeper.sources.exports import LiveTables, read_table, verify_schema
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.streaming import catalog as catalog_streams
from lotkeeper.streaming import reports as report_streams
from lotkeeper.streaming import sales as sale_streams
from lotkeeper.streaming import stock as stock_streams
from lotkeeper.streaming.running import run_available_now
from lotkeeper.tables import Table

_FEEDS_BY_NAME = {feed.name: feed for feed in tables.FEEDS}
_WAREHOUSE_TABLES_BY_NAME = {table.name: table for table in tables.KEPT}
_FEED_JOBS = {
    tables.PRODUCT_IMPORTS: catalog.import_products,
    tables.PRODUCT_REQUESTS: catalog.add_products,
    tables.PRODUCT_EDITS: catalog.update_products,
    tables.STOCK_UPDATES: stock.set_stock,
    tables.INCOMING_SALES: sales.apply_sales,
    tables.SALE_REQUESTS: sales.process_sales,
}
# Each streaming job: the feed it reads, the job, and the jobs that follow what it writes.
_STREAMING_JOBS = {
    "ingest-sales": (tables.INCOMING_SALES, sale_streams.ingest_sales),
    "take-sales": (
        tables.INCOMING_SALES,
        sale_streams.take_sales,
        sale_streams.alert_on_sales,
        sale_streams.switch_statuses_on_sales,
    ),
    "answer-requests": (tables.SALE_REQUESTS, sale_streams.answer_requests),
    "merge-edits": (tables.PRODUCT_EDITS, catalog_streams.merge_edits),
    "alert-on-updates": (tables.STOCK_UPDATES, stock_streams.alert_on_updates),
    "track-availability": (tables.STOCK_UPDATES, stock_streams.track_availability),
    "bundle-alerts": (tables.STOCK_UPDATES, stock_streams.bundle_alerts),
    "total-incoming-weeks": (
        tables.INCOMING_SALES,
        report_streams.total_incoming_weeks,
    ),
    "total-weeks": (tables.SALES, report_streams.total_weeks),
    "total-literal-weeks": (tables.SALES, report_streams.total_literal_weeks),
    "report-sales": (tables.SALES, report_streams.report_sales),
}
_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder that holds <table>.parquet for each table read",
    },
    "--warehouse": {"required": True, "help": "folder of the tables that jobs keep"},
    "--output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--as-of": {"required": True, "type": date.fromisoformat},
    "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.INTENDED},
    "--version": {"type": int, "help": "an earlier snapshot; by default the latest"},
    "--inbox": {
        "required": True,
        "help": "folder in which the feed's Parquet files arrive",
    },
    "--groups": {
        "required": True,
        "help": "Parquet files with the columns product_id and group",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; else stop when drained"
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotkeeper", description="Inventory keeping on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *names: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for name in names:
            added.add_argument(name, **_OPTIONS[name])
        return added

    command(_load, "--input", "--warehouse")
    command(_apply, "--input", "--warehouse", "--mode").add_argument(
        "feed", choices=_FEEDS_BY_NAME
    )
    command(_restock, "--input", "--warehouse")
    command(_correct, "--input", "--warehouse")
    command(_merge, "--groups", "--warehouse", "--as-of")
    command(_archive, "--warehouse", "--as-of")
    command(_schedule, "--input", "--warehouse", "--first-day", "--last-day", "--mode")
    command(_replay, "--input", "--warehouse", "--first-day", "--last-day")
    command(_purge, "--warehouse", "--as-of", "--mode")
    command(_stream, "--inbox", "--warehouse", "--every").add_argument(
        "job", choices=_STREAMING_JOBS
    )
    command(_sell, "--inbox", "--warehouse", "--every")
    command(_report, "--warehouse", "--output")
    show = command(_show, "--warehouse", "--version", "--output")
    show.add_argument("table", choices=_WAREHOUSE_TABLES_BY_NAME, metavar="table")
    command(_compact, "--warehouse")
    query = command(_query, "--output", "--set")
    for source in ("--input", "--warehouse"):
        query.add_argument(source, help=_OPTIONS[source]["help"])
    query.add_argument("name", choices=discover_queries(), metavar="name")
    command(_queries)
    return parser


def _load(options: argparse.Namespace) -> None:
    """Check the six stored tables and write them as a fresh snapshot."""
    load.load_inventory(_open_warehouse(options), options.input).show()


def _apply(options: argparse.Namespace) -> None:
    """Apply the new rows of one feed."""
    warehouse = _open_warehouse(options)
    feed = _FEEDS_BY_NAME[options.feed]
    mode = {"mode": options.mode} if feed is tables.SALE_REQUESTS else {}
    _FEED_JOBS[feed](
        warehouse, _read_verified_feed(warehouse, options.input, feed), **mode
    )


def _restock(options: argparse.Namespace) -> None:
    """Open a lot for each product without one that the stock updates give a quantity."""
    warehouse = _open_warehouse(options)
    stock.restock_products(
        warehouse, _read_verified_feed(warehouse, options.input, tables.STOCK_UPDATES)
    )


def _correct(options: argparse.Namespace) -> None:
    """Book the incoming sales that correct a recorded sale or replace a refused one."""
    warehouse = _open_warehouse(options)
    amendments.correct_sales(
        warehouse, _read_verified_feed(warehouse, options.input, tables.INCOMING_SALES)
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge each group of products into its lowest id, with their lots and history."""
    warehouse = _open_warehouse(options)
    groups = warehouse.spark.read.parquet(options.groups)
    amendments.merge_products(warehouse, groups, options.as_of)


def _archive(options: argparse.Namespace) -> None:
    """Move the obsolete products and their history to the archive tables."""
    amendments.archive_obsolete(_open_warehouse(options), options.as_of)


def _schedule(options: argparse.Namespace) -> None:
    """Do the unfinished scans, weekly reports and cleanups of a date range."""
    log = periodic.run_due_jobs(
        _open_warehouse(options), options.first_day, options.last_day, options.mode
    )
    log.orderBy("run_date", "job").show()


def _replay(options: argparse.Namespace) -> None:
    """Apply all six feeds in one time order, with the recurring jobs of a date range."""
    warehouse = _open_warehouse(options)
    feeds = {
        feed: _read_verified_feed(warehouse, options.input, feed)
        for feed in tables.FEEDS
    }
    replay_feeds(warehouse, feeds, options.first_day, options.last_day)


def _purge(options: argparse.Namespace) -> None:
    """Run one cleanup of obsolete products."""
    retention.purge_obsolete(
        _open_warehouse(options), options.as_of, options.mode
    ).show()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    warehouse = _open_warehouse(options)
    feed, job, *followers = _STREAMING_JOBS[options.job]
    first = job(warehouse, read_feed_stream(warehouse.spark, options.inbox, feed))
    _run_streams(options.every, first, *(follower(warehouse) for follower in followers))


def _sell(options: argparse.Namespace) -> None:
    """Stream the inbox's subfolders incoming_sales and sale_requests against one stock."""
    warehouse = _open_warehouse(options)
    streams = (
        read_feed_stream(warehouse.spark, f"{options.inbox}/{feed.name}", feed)
        for feed in (tables.INCOMING_SALES, tables.SALE_REQUESTS)
    )
    _run_streams(options.every, sale_streams.sell_side_by_side(warehouse, *streams))


def _run_streams(
    every: str | None, first: DataStreamWriter, *rest: DataStreamWriter
) -> None:
    if every is None:
        run_available_now(first)
        run_available_now(*rest)
        return
    for writer in (first, *rest):
        writer.trigger(processingTime=every).start()
    build_session().streams.awaitAnyTermination()


def _report(options: argparse.Namespace) -> None:
    """Give the stock report and the sales report of the latest snapshot."""
    both = reports.build_stock_and_sales_reports(_open_warehouse(options).snapshot())
    for name, rows in both._asdict().items():
        _write_or_show(rows, options.output and f"{options.output}/{name}")


def _show(options: argparse.Namespace) -> None:
    """Give one table of the warehouse, such as a report, a log or a quarantine."""
    snapshot = _open_warehouse(options).snapshot(options.version)
    _write_or_show(
        snapshot.read(_WAREHOUSE_TABLES_BY_NAME[options.table]), options.output
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the tables that many commits have split up."""
    load.compact(_open_warehouse(options))


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, or on a warehouse and a folder of feeds."""
    query = discover_queries()[options.name]
    source = options.input
    if options.warehouse:
        source = LiveTables(_open_warehouse(options).snapshot().read, options.input)
    if source is None:
        raise SystemExit("Name the tables with --input, --warehouse or both.")
    parameters = parse_parameters(query, options.set or ())
    _write_or_show(query(build_session(), source, **parameters), options.output)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    """The warehouse; a new one starts from the stored tables in the input folder."""
    export = getattr(options, "input", None)
    warehouse = Warehouse(build_session(), options.warehouse, export)
    if export is None and warehouse.snapshot().version == 0:
        raise SystemExit(
            f"{options.warehouse} holds no warehouse yet; run 'load' first."
        )
    return warehouse


def _read_verified_feed(warehouse: Warehouse, folder: str, feed: Table) -> DataFrame:
    verify_schema(warehouse.spark, folder, feed)
    return read_table(warehouse.spark, folder, feed)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()
