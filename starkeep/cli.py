"""The command line: `python -m starkeep <command>`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

import starkeep
from starkeep.functions.dates import to_date_key
from starkeep.operators.calendar import Calendar
from starkeep.operators.scd import Policy
from starkeep.plans import exports, line_updates, upkeep
from starkeep.plans.load import STEPS, LoadResult, resume_load, run_load
from starkeep.plans.model import Load
from starkeep.plans.warehouse import Warehouse
from starkeep.queries import catalog
from starkeep.session import build_session
from starkeep.sources.source import Source
from starkeep.streaming import dimensions, orders

STREAMS = (
    "customer-sync",
    "product-history",
    "fact-merge",
    "order-join",
    "order-files",
    "change-counts",
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if a step of a load failed, otherwise 0."""
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    return options.run(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starkeep", description=starkeep.__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    locations = {
        "source": "folder with one <table>.parquet per source table, or catalog:<database>",
        "warehouse": "the warehouse's root folder",
    }

    def command(run, *needs: str) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.set_defaults(run=run)
        for name in needs:
            options.add_argument(f"--{name}", required=True, help=locations[name])
        return options

    adopt = command(_adopt, "warehouse")
    adopt.add_argument(
        "folder", help="holds dim_products, dim_customers and fact_orders"
    )

    load = command(_load, "source", "warehouse")
    load.add_argument(
        "--date",
        type=_make_date_parser("%Y%m%d"),
        default=dt.date.today(),
        metavar="yyyyMMdd",
        help="the day on which versions are opened and closed; default today",
    )
    load.add_argument(
        "--calendar",
        type=_make_date_parser("%m/%d/%Y"),
        nargs=2,
        metavar="MM/dd/yyyy",
        help="the calendar's first and last day; default as stored, or 1990 to 1999",
    )
    load.add_argument(
        "--only", nargs="+", choices=STEPS, default=STEPS, help="the tables to load"
    )
    load.add_argument(
        "--keep-history", action="store_true", help="leave closed versions alone"
    )
    load.add_argument(
        "--null-safe", action="store_true", help="merge changes to and from null"
    )
    load.add_argument(
        "--keys-at-order-date", action="store_true", help="don't move stored facts"
    )
    load.add_argument(
        "--max-loss", type=float, default=1.0, help="share a table may shrink by"
    )

    command(_resume, "source", "warehouse")
    retry = command(_retry, "source", "warehouse")

    stream = command(_stream, "source", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="compact the stream's tables so often",
    )

    for keying in (load, retry, stream):
        keying.add_argument(
            "--caseless-ids",
            action="store_true",
            help="match customer ids whatever their case",
        )

    command(_sql, "warehouse").add_argument("statement")

    export = command(_export, "warehouse")
    export.add_argument("folder")
    export.add_argument("--format", choices=exports.FORMATS, default="parquet")

    for run in (_show, _compact, _unused):
        command(run, "warehouse").add_argument(
            "table", help="such as quarantine/dim_customers"
        )

    query = command(_query)
    query.add_argument("name", choices=catalog.queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder with source and stored tables"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")

    command(_queries)
    return parser


def _adopt(options: argparse.Namespace) -> None:
    """start a warehouse from existing Parquet tables, without copying them"""
    _open_warehouse(options).adopt(options.folder)


def _load(options: argparse.Namespace) -> int:
    """bring the warehouse in step with a full extract"""
    policy = Policy(restamp_history=not options.keep_history)
    calendar = Calendar(*options.calendar) if options.calendar else None
    load = Load(
        to_date_key(options.date),
        calendar,
        products=policy,
        customers=replace(policy, caseless_ids=options.caseless_ids),
        null_safe=options.null_safe,
        keys_at_order_date=options.keys_at_order_date,
        max_loss=options.max_loss,
    )
    return _report_result(
        run_load(_open_source(options), _open_warehouse(options), load, options.only)
    )


def _resume(options: argparse.Namespace) -> int:
    """finish the latest load after a stop or a failed step"""
    return _report_result(resume_load(_open_source(options), _open_warehouse(options)))


def _retry(options: argparse.Namespace) -> None:
    """load the quarantined order lines and changes whose keys can now be found"""
    loaded = line_updates.retry_pending_lines(
        _open_source(options), _open_warehouse(options), _build_load_config(options)
    )
    print(f"{loaded.count()} facts loaded")


def _stream(options: argparse.Namespace) -> None:
    """run a streaming job on the files that land in the source folder"""
    source = _open_source(options)
    feed = partial(source.stream, files_per_batch=options.files_per_batch)
    into = {
        "warehouse": _open_warehouse(options),
        "interval": options.interval,
        "before_batch": source.check_streams,
        "compact_every": options.compact_every,
    }
    match options.name:
        case "customer-sync":
            query = dimensions.start_customer_sync(feed("customer_snapshots"), **into)
        case "product-history":
            categories = source["src_categories"]
            query = dimensions.start_product_history(
                feed("product_changes"), categories, **into
            )
        case "fact-merge":
            changes = feed("order_detail_changes")
            query = orders.start_fact_merge(
                changes, source, load=_build_load_config(options), **into
            )
        case "order-join":
            query = orders.start_order_join(
                feed("src_orders"), feed("src_order_details"), **into
            )
        case "order-files":
            query = orders.start_order_file_ingest(feed("order_exports"), **into)
        case _:
            query = orders.start_change_counts(feed("order_detail_changes"), **into)
    query.awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """run SQL that names dim_products, dim_customers, dim_dates and fact_orders"""
    warehouse = _open_warehouse(options)
    warehouse.publish_views()
    _show_rows(warehouse.spark.sql(options.statement))


def _export(options: argparse.Namespace) -> None:
    """write the four star-schema tables to plain folders"""
    exports.export_tables(_open_warehouse(options), options.folder, options.format)


def _show(options: argparse.Namespace) -> None:
    """print the first rows of a warehouse table"""
    _show_rows(_open_warehouse(options)[options.table])


def _compact(options: argparse.Namespace) -> None:
    """fold a table's changes into it, and join its many small parts"""
    upkeep.compact_table(_open_warehouse(options), options.table)


def _unused(options: argparse.Namespace) -> None:
    """list the folders that a table's latest state doesn't need"""
    for folder in _open_warehouse(options).table(options.table).unused_folders():
        print(folder)


def _query(options: argparse.Namespace) -> None:
    """run a ready-made query over a data folder"""
    result = catalog.queries()[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_rows(result)


def _queries(options: argparse.Namespace) -> None:
    """list the ready-made queries"""
    for name, query in catalog.queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _make_date_parser(pattern: str) -> Callable[[str], dt.date]:
    def parse(text: str) -> dt.date:
        try:
            return dt.datetime.strptime(text, pattern).date()
        except ValueError as error:
            raise argparse.ArgumentTypeError(error) from error

    return parse


def _build_load_config(options: argparse.Namespace) -> Load:
    return Load(customers=Policy(caseless_ids=options.caseless_ids))


def _open_source(options: argparse.Namespace) -> Source:
    return Source(build_session(), options.source)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _report_result(result: LoadResult) -> int:
    _show_rows(result.log.drop("load_id").orderBy("step"))
    return 0 if result.succeeded else 1


def _show_rows(rows: DataFrame) -> None:
    rows.show(truncate=80)
