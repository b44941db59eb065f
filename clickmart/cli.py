"""The command line: one subcommand per job, for a scheduler or an operator to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clickmart.catalog import QUERIES
from clickmart.ingest.loads import get_raw_load
from clickmart.ingest.snapshot import load_raw_snapshot
from clickmart.jobs import history, incremental, refresh
from clickmart.plans.marts import MARTS
from clickmart.session import build_session
from clickmart.sources.bucket import Bucket
from clickmart.sources.inputs import batch_feed_reader, stream_feed_reader
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import landing, traffic, views
from clickmart.streaming.batches import await_all

_FEED_STREAMS = {
    "page_views": views.start_page_views,
    "hourly_funnel": views.start_hourly_funnel,
    "product_purchases": views.start_product_purchases,
    "active_clicks": traffic.start_active_clicks,
    "click_visits": traffic.start_click_visits,
}


def _bucket(location: str, args: argparse.Namespace) -> Bucket:
    return Bucket.at(location, args.anonymous, args.endpoint)


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the bucket, append it to history and republish the marts."""
    totals = refresh.bucket_to_marts(
        warehouse.spark, _bucket(args.source, args), warehouse.root, args.strict
    )
    totals.show(truncate=False)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the raw tables by the bucket's archives."""
    report = load_raw_snapshot(
        warehouse.spark, _bucket(args.source, args), warehouse.root, args.strict
    )
    report.groupBy("status").count().show()


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create history and empty marts from the raw tables."""
    history.init_history(warehouse, warehouse.read_raw, get_raw_load(warehouse))


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the raw tables to history."""
    history.append_history(warehouse, warehouse.read_raw, get_raw_load(warehouse))


def _import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take over the feeds of a data folder as history."""
    history.import_history(warehouse, batch_feed_reader(warehouse.spark, args.data))


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite history to the last row of each key."""
    history.compact_history(warehouse)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Republish marts from history."""
    refresh.refresh_marts(warehouse, names=args.marts)
    refresh.compute_mart_totals(warehouse).show(truncate=False)


def _expose(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Point views in the session's catalog at the marts, now and after every refresh."""
    refresh.create_mart_views(warehouse, args.database)


def _superseded(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the files and folders that later writes have replaced, and that may be deleted."""
    for path in warehouse.superseded_files():
        print(path)


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Apply new loads to the daily campaign mart."""
    print("Applied loads:", incremental.apply_new_loads(warehouse))


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on what lands in a data folder or, for archives, in the bucket."""
    streams = stream_feed_reader(warehouse.spark, args.data, args.files_per_batch)
    if args.job == "history":
        await_all(*landing.start_history_ingest(warehouse, streams, args.every))
    elif args.job == "archives" and args.every:
        await_all(
            landing.watch_bucket(
                warehouse, _bucket(args.data, args), args.every, args.files_per_batch
            )
        )
    elif args.job == "archives":
        landing.ingest_new_archives(
            warehouse, _bucket(args.data, args), args.files_per_batch
        )
    else:
        await_all(_FEED_STREAMS[args.job](warehouse, streams, args.every))


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a query on a data folder or a warehouse, and show or save its result."""
    query = QUERIES[args.name]
    stores = "warehouse_dir" in inspect.signature(query).parameters
    result = (
        query(warehouse.spark, args.data, warehouse.root)
        if stores
        else query(warehouse.spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmart", description="Clickstream warehouse and purchase analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add(command: Callable, needs_warehouse: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.add_argument(
            "--warehouse", required=needs_warehouse, help="the warehouse folder"
        )
        options.set_defaults(command=command)
        return options

    run, load = add(_run), add(_load)
    for options in (run, load):
        options.add_argument(
            "--source", required=True, help="the folder tree of *.jsonl.zip archives"
        )
        options.add_argument(
            "--strict",
            action="store_true",
            help="write nothing if any member is rejected",
        )
    for command in (_init, _append, _compact, _update, _superseded):
        add(command)
    add(_refresh).add_argument(
        "--marts", nargs="+", choices=MARTS, default=list(MARTS), metavar="MART"
    )
    add(_expose).add_argument(
        "--database", required=True, help="the database that the dashboard reads"
    )

    importing = add(_import)
    stream = add(_stream)
    query = add(_query, needs_warehouse=False)
    for options in (importing, stream, query):
        options.add_argument("--data", required=True, help="the folder to read")
    for options in (run, load, stream):
        options.add_argument(
            "--anonymous",
            action="store_true",
            help="read an S3 bucket without credentials",
        )
        options.add_argument(
            "--endpoint",
            help="the address of the S3-compatible store that holds the bucket",
        )
    stream.add_argument("job", choices=["history", "archives", *_FEED_STREAMS])
    stream.add_argument(
        "--every", help='keep running, with a batch this often, such as "5 minutes"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files of one table in a batch"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:38}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.command(Warehouse(spark, args.warehouse), args)
