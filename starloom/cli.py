"""The command line. Every command can be run again, so a scheduler may simply retry it."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from starloom.execution import run_concurrently
from starloom.functions.hours import validate_hour
from starloom.operators.reruns import get_latest_completed_reruns
from starloom.operators.snapshots import hours_in
from starloom.plans.config import StarConfig, load_config
from starloom.plans.history import backfill_runs
from starloom.plans.ingest import ingest, ingest_reruns
from starloom.plans.reports import report_orders
from starloom.plans.retention import expire_hours, list_obsolete_folders
from starloom.plans.star_run import (
    check_semantic_tables,
    resume_hour,
    run_hour,
    get_source_batches,
    read_stored_tables,
)
from starloom.plans.transforms import transform_to_table
from starloom.queries.catalogue import discover_queries
from starloom.session import build_session
from starloom.sources.generator import TableShape, generate_table
from starloom.sources.inputs import read_table, read_tables
from starloom.sources.warehouse import Warehouse
from starloom.streaming.files import run_available_now
from starloom.streaming.star import run_on_landing

Command = Callable[[Namespace], None]

_SHAPE_COUNTS = ("rows", "keys", "codes", "metrics")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(args: Namespace) -> tuple[Warehouse, StarConfig]:
    config = load_config(args.config)
    return Warehouse(_get_session(), args.root, config.dataset, args.landing), config


def _filter_hours_in_range(hours: Sequence[str], args: Namespace) -> list[str]:
    return [
        hour for hour in hours if (args.first or hour) <= hour <= (args.last or hour)
    ]


def _run(args: Namespace) -> None:
    """Run the star job for one hour."""
    warehouse, config = _open_warehouse(args)
    batches = get_source_batches(warehouse.spark, config, args.hour, args.data)
    run_hour(warehouse, config, args.hour, batches)


def _resume(args: Namespace) -> None:
    """Finish a stopped run from its landed batches."""
    resume_hour(*_open_warehouse(args), args.hour)


def _check(args: Namespace) -> None:
    """Fail unless every semantic table holds what the stored wide table gives."""
    compared = check_semantic_tables(*_open_warehouse(args)).collect()
    if stale := sorted({row.semantic_table for row in compared if not row.agrees}):
        raise ValueError(f"totals differ from the wide table in {', '.join(stale)}")


def _ingest(args: Namespace) -> None:
    """Land and load many hours of every source table."""
    warehouse, config = _open_warehouse(args)

    def ingest_table(name: str) -> None:
        rows = read_table(warehouse.spark, args.data, name)
        ingest(warehouse, name, rows, _filter_hours_in_range(hours_in(rows), args))

    run_concurrently(warehouse.spark, ingest_table, config.source_names)


def _backfill(args: Namespace) -> None:
    """Build the histories of the wide and semantic tables from the loaded hours."""
    warehouse, config = _open_warehouse(args)
    tables = read_stored_tables(warehouse, config)
    hours = _filter_hours_in_range(
        warehouse.partitioned(config.fact.name).hours(), args
    )
    backfill_runs(warehouse, config, tables, hours, only_missing=args.only_missing)


def _reruns(args: Namespace) -> None:
    """Apply the tables rerun_log and fact_reruns to the landed and loaded facts."""
    warehouse, config = _open_warehouse(args)
    reruns, log = read_tables(warehouse.spark, args.data, "fact_reruns", "rerun_log")
    ingest_reruns(warehouse, config.fact.name, reruns, get_latest_completed_reruns(log))


def _expire(args: Namespace) -> None:
    """Take old hours out of use, and print the folders that can then be deleted."""
    warehouse, config = _open_warehouse(args)
    for newest in warehouse.partitioned(config.fact.name).hours()[-1:]:
        for name in config.source_names:
            expire_hours(warehouse, name, newest, args.keep_hours)
            for path in list_obsolete_folders(warehouse, name):
                print(path)


def _compact(args: Namespace) -> None:
    """Merge a streamed table's small files, and print the folders that can then be deleted."""
    warehouse, config = _open_warehouse(args)
    table = warehouse.batched(args.table or config.fact.name)
    table.compact(_filter_hours_in_range(table.hours(), args), args.target_mib * 2**20)
    for path in table.unused_folders():
        print(path)


def _watch(args: Namespace) -> None:
    """Run the star job whenever an hour's batches have landed."""
    watcher = run_on_landing(*_open_warehouse(args))
    if args.once:
        run_available_now(watcher)
    else:
        watcher.trigger(processingTime=args.every).start().awaitTermination()


def _sql(args: Namespace) -> None:
    """Replace a table with the result of a query over the warehouse's tables."""
    warehouse, _ = _open_warehouse(args)
    warehouse.attach()
    transform_to_table(
        warehouse.replaced(args.table),
        query_file=args.query_file,
        query=args.query,
        params=dict(args.param),
    )


def _orders(args: Namespace) -> None:
    """Total the table order_docs and print the total order value."""
    warehouse = Warehouse(_get_session(), args.root, args.dataset)
    documents = read_table(warehouse.spark, args.data, "order_docs")
    report_orders(warehouse, "order_report", documents, strict=args.strict)


def _generate(args: Namespace) -> None:
    """Write a reproducible test table to a new Parquet folder."""
    shape = TableShape(**{count: getattr(args, count) for count in _SHAPE_COUNTS})
    generate_table(_get_session(), shape, args.seed).write.parquet(args.output)


def _query(args: Namespace) -> None:
    """Run a ready-made job, and preview its result or write all of it to a new Parquet folder."""
    result = discover_queries()[args.name](_get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(_: Namespace) -> None:
    """List the ready-made jobs."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _hour(text: str) -> str:
    try:
        return validate_hour(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _param(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "config": {"required": True, "help": "the star's TOML or YAML file"},
        "root": {"required": True, "help": "the warehouse folder"},
        "data": {"required": True, "help": "the folder of the source tables"},
        "hour": {"required": True, "type": _hour, "help": "the run key, yyyyMMddHH"},
        "first": {"type": _hour, "help": "the first hour to take"},
        "last": {"type": _hour, "help": "the last hour to take"},
    }

    def add(action: Command, *options: str) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in options:
            command.add_argument(f"--{option}", **shared[option])
        if "config" in options:
            command.add_argument(
                "--landing", help="the landing zone, if not inside the warehouse"
            )
        return command

    run = add(_run, "config", "root", "hour")
    run.add_argument(
        "--data", help="the folder of the source tables, unless all are generated"
    )
    add(_resume, "config", "root", "hour")
    add(_check, "config", "root")
    add(_ingest, "config", "root", "data", "first", "last")
    backfill = add(_backfill, "config", "root", "first", "last")
    backfill.add_argument(
        "--only-missing", action="store_true", help="skip hours already stored"
    )
    add(_reruns, "config", "root", "data")
    expire = add(_expire, "config", "root")
    expire.add_argument(
        "--keep-hours", type=int, required=True, help="before the latest facts"
    )
    compact = add(_compact, "config", "root", "first", "last")
    compact.add_argument("--table", help="the streamed table, if not the facts")
    compact.add_argument(
        "--target-mib", type=int, default=128, help="the size of a merged file"
    )
    watch = add(_watch, "config", "root")
    watch.add_argument("--once", action="store_true", help="catch up, then stop")
    watch.add_argument("--every", default="1 minute", help="how often to look")
    sql = add(_sql, "config", "root")
    sql.add_argument("--table", required=True, help="the table to replace")
    sql.add_argument("--query-file", help="a file with the query; wins over --query")
    sql.add_argument("--query", help="the query itself")
    sql.add_argument(
        "--param", type=_param, action="append", default=[], metavar="NAME=VALUE"
    )
    orders = add(_orders, "root", "data")
    orders.add_argument("--dataset", default="orders")
    orders.add_argument(
        "--strict", action="store_true", help="fail on any bad document"
    )
    generate = add(_generate)
    generate.add_argument("--output", required=True)
    generate.add_argument("--seed", type=int, default=0)
    for count in _SHAPE_COUNTS:
        generate.add_argument(
            f"--{count}", type=int, default=getattr(TableShape, count)
        )
    query = add(_query, "data")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--output")
    add(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        args.action(args)
    except (ValueError, FileNotFoundError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0
