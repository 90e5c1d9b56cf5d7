"""Command-line interface for pipeline jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from editpulse import schemas
from editpulse.functions.edits import SITE_FAMILY
from editpulse.functions.times import DAY
from editpulse.operators import maintenance
from editpulse.operators.dashboard import PANELS, REPORT_COLUMNS, Dashboard
from editpulse.operators.minutes import BY_MINUTE, Windowing
from editpulse.plans.catalog import Query, all_queries
from editpulse.session import build_session
from editpulse.sources.capture import INGEST_BATCH_BYTES, stream_feed_files
from editpulse.sources.definitions import build_summary_definitions
from editpulse.sources.segments import SegmentStore
from editpulse.sources.tables import SummaryTables
from editpulse.sources.topics import open_topic
from editpulse.sources.warehouse import open_tables
from editpulse.streaming.guards import run_guarded_processor
from editpulse.streaming.ingest import run_ingest
from editpulse.streaming.processor import run_processor
from editpulse.streaming.runtime import StreamRun

Command = Callable[[SparkSession, argparse.Namespace], None]


def _read_edits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EDIT).parquet(path)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read line-delimited feed files and publish the article edits to a topic."""
    run = StreamRun(args.checkpoint, args.every)
    lines = stream_feed_files(spark, args.feed, args.batch_size)
    run_ingest(lines, open_topic(spark, args.topic), run, args.site_family)


def process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate a topic's edits into per-minute counts in the two summary tables."""
    run = StreamRun(args.checkpoint, args.every)
    messages = open_topic(spark, args.topic).stream(run.checkpoint, args.starting)
    tables = open_tables(spark, args.tables)
    window_config = Windowing(delay=args.delay)
    if args.quarantine:
        run_guarded_processor(messages, *tables, args.quarantine, run, window_config)
    else:
        run_processor(messages, *tables, run, window_config)


def define(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the warehouse DDL for the two summary tables."""
    for definition in build_summary_definitions(args.dataset, args.expiry_days):
        print(definition.statement())


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and replace the dashboard's five reports."""
    domain_table, page_table = open_tables(spark, args.tables)
    Dashboard(spark, args.dashboard).refresh(
        domain_table.read(), page_table.read(), args.as_of
    )


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one of the dashboard's saved reports, or a panel derived from them."""
    dashboard = Dashboard(spark, args.dashboard)
    view = (
        dashboard.panel(args.view, args.domain)
        if args.view in PANELS
        else dashboard.report(args.view)
    )
    view.show(args.rows, truncate=False)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill both summary tables from archived edits, recomputing whole hours."""
    maintenance.backfill(
        SummaryTables.under(spark, args.tables), _read_edits(spark, args.edits)
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of hours from deduplicated archived edits. Stop the processor first."""
    tables = SummaryTables.under(spark, args.tables)
    maintenance.repair(tables, _read_edits(spark, args.edits), args.start, args.end)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently merge a backlog of edits into the domain table."""
    table = SummaryTables.under(spark, args.tables).domain
    maintenance.merge_backlog(table, _read_edits(spark, args.edits))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the page table to one row per page and minute. Stop the processor first."""
    table = SummaryTables.under(spark, args.tables).page
    maintenance.compact_pages(table, table.read())


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directories of expired hourly partitions, for deletion."""
    for table in SummaryTables.under(spark, args.tables):
        maintenance.expire(
            table, args.as_of or datetime.now(UTC), print, args.keep_days * DAY
        )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directories of superseded table or dashboard versions, for deletion."""
    for path in SegmentStore(spark, args.folder).superseded():
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a feed capture, and print or save the result."""
    query_fn = all_queries()[args.name]
    result = query_fn(
        spark,
        args.data,
        **dict(_parse_keyword_arg(query_fn, setting) for setting in args.set),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_keyword_arg(query_fn: Query, setting: str) -> tuple[str, object]:
    """Parse `name=value` into a keyword argument for `query_fn`, using its type annotation."""
    name, _, raw_value = setting.partition("=")
    _, _, *params = inspect.signature(query_fn).parameters.values()
    param_types = {param.name: param.annotation for param in params}
    if name not in param_types:
        raise SystemExit(
            f"{query_fn.__name__} has no setting {name}; it has {list(param_types)}"
        )
    parsers = {
        datetime: _instant,
        datetime | None: _instant,
        timedelta: _seconds,
        int: int,
    }
    return name, parsers.get(param_types[name], str)(raw_value)


_ARGUMENTS = {
    "--feed": {
        "required": True,
        "help": "folder into which text files of feed lines are put",
    },
    "--topic": {
        "required": True,
        "help": "a folder, or kafka://servers/name?option=value",
    },
    "--tables": {
        "required": True,
        "help": "a folder; for process and refresh also warehouse://connector/prefix?option=value",
    },
    "--checkpoint": {
        "required": True,
        "help": "lasting folder for the stream's progress",
    },
    "--dashboard": {"required": True, "help": "folder of the saved reports"},
    "--edits": {"required": True, "help": "Parquet file or folder of decoded edits"},
    "--data": {"required": True, "help": "folder of a capture"},
    "--every": {
        "type": _seconds,
        "help": "seconds between batches; if absent, run just once",
    },
    "--delay": {
        "type": _seconds,
        "default": BY_MINUTE.delay,
        "help": "watermark delay in seconds",
    },
    "--batch-size": {
        "type": int,
        "default": INGEST_BATCH_BYTES,
        "help": "most bytes in a batch",
    },
    "--quarantine": {
        "help": "folder for messages with an implausible time; if absent, all count"
    },
    "--domain": {"help": "the domain whose leaderboard to show; default: all"},
    "--start": {
        "type": _instant,
        "required": True,
        "help": "the first hour, as an ISO time",
    },
    "--end": {"type": _instant, "required": True, "help": "the end of the last hour"},
    "--dataset": {
        "required": True,
        "help": "the warehouse's dataset that will hold the tables",
    },
    "--expiry-days": {"type": int, "default": maintenance.RETENTION.days},
    "--starting": {"choices": ("latest", "earliest"), "default": "latest"},
    "--site-family": {
        "default": SITE_FAMILY,
        "help": "text that a kept domain contains",
    },
    "--as-of": {
        "type": _instant,
        "help": "ISO time, UTC unless it says otherwise; default: now",
    },
    "--keep-days": {"type": float, "default": maintenance.RETENTION / DAY},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a keyword argument of the query; times in ISO form, lengths of time in seconds",
    },
    "folder": {"help": "folder of one table, or of the saved reports"},
    "view": {"choices": [*REPORT_COLUMNS, *PANELS]},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {
    ingest: (
        "--feed",
        "--topic",
        "--checkpoint",
        "--every",
        "--batch-size",
        "--site-family",
    ),
    process: (
        "--topic",
        "--tables",
        "--checkpoint",
        "--every",
        "--starting",
        "--delay",
        "--quarantine",
    ),
    define: ("--dataset", "--expiry-days"),
    refresh: ("--tables", "--dashboard", "--as-of"),
    show: ("view", "--dashboard", "--domain", "--rows"),
    backfill: ("--edits", "--tables"),
    repair: ("--edits", "--tables", "--start", "--end"),
    merge: ("--edits", "--tables"),
    compact: ("--tables",),
    expired: ("--tables", "--as-of", "--keep-days"),
    superseded: ("folder",),
    query: ("name", "--data", "--set", "--output", "--rows"),
}


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in `_COMMANDS`."""
    parser = argparse.ArgumentParser(prog="editpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    query_help = "\n".join(
        f"{name}: {_get_docstring_summary(query_fn)}"
        for name, query_fn in all_queries().items()
    )
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            epilog=query_help if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("editpulse").setLevel(logging.INFO)
    args.command(build_session(f"editpulse {args.command.__name__}"), args)
