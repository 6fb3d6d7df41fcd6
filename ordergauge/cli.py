"""Command-line interface. Each command is a function whose parameters define its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordergauge.catalog import discover_queries
from ordergauge.changes import backfill, capture, history, merge
from ordergauge.functions.delimited import CSV, FileFormat
from ordergauge.ingest import inspection, loader
from ordergauge.operators.dimensions import CALENDAR, Calendar
from ordergauge.plans import batch_run, conform, dashboard, marts, naming, star
from ordergauge.schemas import (
    LATE_ORDER_ITEMS,
    LATE_ORDER_REVIEWS,
    ORDER_CHANGES,
    ORDERS,
    RAW_SCHEMAS,
)
from ordergauge.session import build_session
from ordergauge.sources.compaction import compact_table
from ordergauge.sources.exports import Export
from ordergauge.sources.feeds import read_feed_batch
from ordergauge.sources.landing import TABLE_FILE_PATTERNS
from ordergauge.sources.store import Store
from ordergauge.sources.views import register_views
from ordergauge.streaming import (
    auto_load,
    daily_refresh,
    daily_run,
    daily_upsert,
    fact_append,
    fact_upsert,
    live_counts,
    overdue,
    reviews,
)
from ordergauge.streaming.run_log import get_run_history
from ordergauge.streaming.schedule import DAILY_SCHEDULE, Schedule


def _query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query on a data directory; use ``list`` to see the available queries."""
    return discover_queries()[query](spark, data_dir)


def _sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against a warehouse's raw and analytics databases."""
    paths = batch_run.Warehouse.at(warehouse_dir)
    Store(spark, paths.raw).show_as_views("raw")
    Store(spark, paths.analytics).show_as_views("analytics")
    return spark.sql(statement)


def _show(spark: SparkSession, location: str, stored_table: str) -> DataFrame:
    """Show a stored table."""
    return Store(spark, location).read(stored_table)


def _folders(spark: SparkSession, location: str, unused: bool = False) -> list[str]:
    """List the Parquet folders that make up the stored tables, or those no longer used."""
    store = Store(spark, location)
    if unused:
        return store.unused_folders()
    return [folder for table in store.tables for folder in store.folders(table)]


def _load(
    spark: SparkSession, landing: str, raw_dir: str, options: loader.LoadOptions
) -> DataFrame:
    """Load new files incrementally and report how many were rejected."""
    raw = loader.load_landing(spark, landing, raw_dir, options)
    return loader.summarize_load(raw, options.tables)


def _refused(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Show rejected files and their rejection reasons."""
    return loader.get_rejected_files(Store(spark, raw_dir))


def _profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile each loaded column: null count, distinct count and text size in bytes."""
    return loader.profile_loaded_columns(Store(spark, raw_dir))


def _runs(spark: SparkSession, analytics_dir: str, schedule: Schedule) -> DataFrame:
    """Show the daily run history, newest first, including idle runs and errors from failed runs."""
    return get_run_history(Store(spark, analytics_dir), schedule)


def _diff(
    spark: SparkSession, old_export: str, new_export: str, changes_feed: str
) -> DataFrame:
    """Append the diff between two Parquet snapshots of the orders to a change feed."""
    old, new = (
        read_feed_batch(spark, path, ORDERS) for path in (old_export, new_export)
    )
    return capture.publish_snapshot_diff(old, new, changes_feed)


def _merge(spark: SparkSession, changes_feed: str, raw_dir: str) -> Store:
    """Merge a change feed into the stored orders."""
    changes = read_feed_batch(spark, changes_feed, ORDER_CHANGES)
    return merge.merge_order_changes(spark, raw_dir, changes)


def _status_history(
    spark: SparkSession, changes_feed: str, analytics_dir: str
) -> Store:
    """Build the SCD2 order status history table from a change feed."""
    changes = read_feed_batch(spark, changes_feed, ORDER_CHANGES)
    return history.build_status_history(spark, changes, analytics_dir)


def _backfill(
    spark: SparkSession,
    items_feed: str,
    reviews_feed: str,
    raw_dir: str,
    analytics_dir: str,
) -> DataFrame:
    """Backfill the monthly fact partitions affected by late-arriving items and reviews."""
    late_items = read_feed_batch(spark, items_feed, LATE_ORDER_ITEMS)
    late_reviews = read_feed_batch(spark, reviews_feed, LATE_ORDER_REVIEWS)
    return backfill.backfill_months(
        spark, raw_dir, analytics_dir, late_items, late_reviews
    )


COMMANDS: dict[str, Callable] = {
    "query": _query,
    "sql": _sql,
    "show": _show,
    "register": register_views,
    "publish": naming.name_tables,
    "folders": _folders,
    "compact": compact_table,
    "run": batch_run.run_batch,
    "adopt": daily_run.adopt_tables,
    "daily": daily_run.run_daily,
    "daily-upsert": daily_upsert.run_daily_upsert,
    "files": inspection.list_files,
    "load": _load,
    "load-file": loader.load_file,
    "refused": _refused,
    "profile": _profile,
    "watch": auto_load.watch_landing,
    "truncate": loader.truncate_table,
    "build": star.build_star,
    "conform": conform.conform_star,
    "mart": marts.build_mart,
    "export": dashboard.export_model,
    "dashboard": dashboard.refresh_visuals,
    "append-orders": fact_append.append_new_orders,
    "refresh": daily_refresh.refresh_fact,
    "refresh-due": daily_refresh.refresh_due,
    "runs": _runs,
    "upsert": fact_upsert.upsert_fact,
    "backfill": _backfill,
    "capture": capture.capture_orders,
    "diff": _diff,
    "merge": _merge,
    "refresh-sellers": merge.refresh_sellers,
    "status-history": _status_history,
    "follow-seller-states": live_counts.follow_seller_states,
    "follow-deliveries": live_counts.follow_deliveries,
    "follow-feed-volume": live_counts.follow_feed_volume,
    "follow-open-orders": overdue.follow_open_orders,
    "follow-delivery-reviews": reviews.follow_delivery_reviews,
    "follow-current-reviews": reviews.follow_current_reviews,
}


def _get_docstring_summary(function: Callable) -> str:
    return " ".join(inspect.getdoc(function).split("\n\n")[0].replace("``", "").split())


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    match parameter.name:
        case "options":
            parser.add_argument(
                "--tables", nargs="+", choices=RAW_SCHEMAS, default=[*RAW_SCHEMAS]
            )
            parser.add_argument(
                "--by-header", action="store_true", help="bind columns by name"
            )
            parser.add_argument(
                "--quarantine", action="store_true", help="set bad records aside"
            )
            parser.add_argument(
                "--flat",
                nargs="*",
                type=_parse_table_pattern,
                metavar="TABLE=PATTERN",
                help="files lie side by side; by default each has its table's name in its own",
            )
            _add_format_arguments(parser)
        case "form":
            _add_format_arguments(parser)
        case "schedule":
            parser.add_argument(
                "--hour", type=int, default=DAILY_SCHEDULE.hour, help="of the daily run"
            )
            parser.add_argument(
                "--zone", default=DAILY_SCHEDULE.zone, help="of the data's wall clock"
            )
        case "target_bytes":
            parser.add_argument(
                flag, type=int, default=parameter.default, help="size of a file"
            )
        case "calendar":
            parser.add_argument(
                "--first-day", type=date.fromisoformat, default=CALENDAR.first
            )
            parser.add_argument(
                "--days", type=int, default=CALENDAR.days, help="calendar length"
            )
        case "files_per_batch":
            parser.add_argument(
                flag, type=int, help="bound micro-batches by files, not bytes"
            )
        case "scheduled_time":
            parser.add_argument(
                flag, type=datetime.fromisoformat, help="by default the latest"
            )
        case "since_version":
            parser.add_argument(
                flag, type=int, default=0, help="leave out the history before it"
            )
        case "query":
            parser.add_argument("query", choices=discover_queries(), metavar="query")
        case "table":
            parser.add_argument("table", choices=RAW_SCHEMAS)
        case "mart":
            parser.add_argument("mart", choices=marts.MARTS)
        case _ if parameter.default is False:
            parser.add_argument(flag, action="store_true")
        case positional_name:
            parser.add_argument(positional_name)


def _add_format_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--delimiter", default=CSV.delimiter)
    parser.add_argument("--header-lines", type=int, default=CSV.header_lines)
    parser.add_argument("--null-tokens", nargs="*", default=CSV.null_tokens)
    parser.add_argument(
        "--full-precision",
        action="store_true",
        help="admit exponents and fractions of a second",
    )


def _parse_table_pattern(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in RAW_SCHEMAS or not pattern:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(RAW_SCHEMAS)}, then =PATTERN"
        )
    return table, pattern


def _resolve_argument(
    spark: SparkSession, args: argparse.Namespace, name: str
) -> object:
    match name:
        case "options":
            patterns = (
                None if args.flat is None else TABLE_FILE_PATTERNS | dict(args.flat)
            )
            fmt = _resolve_argument(spark, args, "form")
            return loader.LoadOptions(
                args.tables, args.by_header, args.quarantine, fmt, patterns
            )
        case "form":
            return FileFormat(
                *[getattr(args, field.name) for field in fields(FileFormat)]
            )
        case "calendar":
            return Calendar(args.first_day, args.days)
        case "schedule":
            return Schedule(args.hour, args.zone)
        case "scheduled_time":
            return args.scheduled_time or _resolve_argument(
                spark, args, "schedule"
            ).latest_run(spark)
    return getattr(args, name)


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "ordergauge", description="Order-fulfilment analytics."
    )
    parser.add_argument(
        "--master", help="for instance local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    parser.add_argument(
        "--width", type=int, default=200, help="characters to print of a value"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    parser.add_argument("--log-level", default="ERROR", help="for Spark's own messages")
    parser.set_defaults(hour=DAILY_SCHEDULE.hour, zone=DAILY_SCHEDULE.zone)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(handler), description=handler.__doc__
        )
        for parameter in _get_command_parameters(handler):
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    handler = COMMANDS[args.command]
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    kwargs = {
        param.name: _resolve_argument(spark, args, param.name)
        for param in _get_command_parameters(handler)
    }
    match handler(spark, **kwargs):
        case DataFrame() as df if args.save:
            df.write.parquet(args.save)
        case DataFrame() as df:
            df.show(args.rows, truncate=args.width)
        case Store() as store:
            print(
                f"{store.location} is at version {store.version}: {', '.join(store.tables)}"
            )
        case Export() as export:
            print(*map(export.folder, export.schemas), sep="\n")
        case list() as names:
            print(*names, sep="\n")
        case int() as batch_count:
            print(f"micro-batches applied: {batch_count}")
