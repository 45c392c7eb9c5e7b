"""Command-line interface: `python -m quotemill <command> --help`.

Each job function is a subcommand whose options are looked up by parameter name in `_PARAMETERS`.
Any other parameter becomes a boolean flag or a string or integer option.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.jobs import (
    alerts,
    collect,
    cycle,
    layout,
    legacy,
    load,
    maintenance,
    marts,
    publish,
    recovery,
    retries,
)
from quotemill.operators.alerts import Wording
from quotemill.plans.catalogue import all_queries
from quotemill.session import build_session
from quotemill.sinks.delivery import (
    ChannelSender,
    Sender,
    TokenProvider,
    Webhook,
    mock_sender,
)
from quotemill.sinks.table import Table, TableSpec
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources import transport
from quotemill.sources.csv_logs import LAYOUTS, CsvFolder, list_csv_files
from quotemill.sources.database import Database
from quotemill.sources.http_session import HttpSession
from quotemill.sources.parquet import read_with_schema_check
from quotemill.streaming.alerts import stream_delivery_watch, stream_price_alerts
from quotemill.streaming.batches import catch_up, keep_running
from quotemill.streaming.closing import stream_close_days
from quotemill.streaming.cycle import stream_feed_to_alerts
from quotemill.streaming.dedup import stream_dedup_bounded
from quotemill.streaming.feeds import stream_feed_sessions
from quotemill.streaming.files import stream_snapshot_files
from quotemill.streaming.marts import stream_daily_stats, stream_mart_refresh
from quotemill.streaming.quotes import stream_dedup, stream_ingest, stream_latest_prices
from quotemill.streaming.silence import stream_silence_alerts

BATCH_JOBS = (
    collect.poll_feeds,
    collect.fetch_and_land_feeds,
    collect.land_snapshot_files,
    collect.archive_csv_files,
    collect.export_archive_files,
    load.run_etl,
    load.clean_raw_log,
    load.load_raw_log,
    load.reload_raw_csv,
    load.bulk_append,
    publish.publish_guarded,
    legacy.collect_feed_prices,
    legacy.scrape_boards,
    legacy.scrape_page_prices,
    legacy.restore_legacy_from_csv,
    marts.run_mart,
    marts.update_mart,
    marts.run_series_mart,
    marts.publish_mart,
    alerts.run_alerts,
    alerts.update_alerts,
    alerts.run_alerts_any_channel,
    alerts.run_alerts_one_channel,
    alerts.send_outbox,
    retries.retry_parked_alerts,
    recovery.reopen_channels,
    recovery.resend_dead_letters,
    cycle.run_full_cycle,
    maintenance.ensure_tables,
    maintenance.answer_history_requests,
    maintenance.route_raw_log,
    maintenance.write_clustered,
    layout.write_curve_clustered,
    layout.update_curve_layout,
    maintenance.compact_quotes,
    maintenance.repair_quotes,
    maintenance.compact_archives,
    maintenance.migrate_legacy_quotes,
)
# These jobs do not depend on row order, so a backlog can be split into micro-batches at any point.
_UNORDERED_STREAM_JOBS = (
    stream_ingest,
    stream_latest_prices,
    stream_daily_stats,
    stream_delivery_watch,
    stream_feed_sessions,
)
STREAM_JOBS = (
    stream_feed_to_alerts,
    stream_snapshot_files,
    stream_dedup,
    stream_dedup_bounded,
    stream_close_days,
    stream_mart_refresh,
    stream_price_alerts,
    stream_silence_alerts,
    *_UNORDERED_STREAM_JOBS,
)
_STREAM_SCHEMAS = {
    "polls": schemas.FEED_POLLS,
    "raw": schemas.RAW_QUOTES,
    "quotes": schemas.QUOTES,
    "outbox": schemas.ALERT_OUTBOX,
    "attempts": schemas.DELIVERY_LOG,
}

_log = logging.getLogger(__name__)


class _Parameter(NamedTuple):
    """The CLI options for a job parameter and the factory that builds its value from them."""

    options: dict[str, dict[str, Any]]
    make: Callable[[SparkSession, argparse.Namespace], Any]


def _required_option(help_text: str) -> dict[str, Any]:
    return {"required": True, "help": help_text}


def _parquet_parameter(name: str, schema: str) -> _Parameter:
    return _Parameter(
        {name: _required_option(f"Parquet with columns: {schema}")},
        lambda spark, args: read_with_schema_check(spark, getattr(args, name), schema),
    )


def _parquet_or_table_parameter(name: str, schema: str, table: str) -> _Parameter:
    def read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        if getattr(args, name):
            return read_with_schema_check(spark, getattr(args, name), schema)
        return _warehouse(spark, args).ensure_table(table).read()

    option = {
        "help": f"Parquet with columns: {schema} (default: the warehouse's {table})"
    }
    return _Parameter({name: option, **_WAREHOUSE_OPTIONS}, read)


def _stream_parameter(name: str) -> _Parameter:
    def read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        source = Table(spark, getattr(args, name), TableSpec(_STREAM_SCHEMAS[name]))
        return source.read_stream(vars(args).get("max_batch_bytes"))

    help_text = f"folder or warehouse table where Parquet arrives with columns: {_STREAM_SCHEMAS[name]}"
    return _Parameter({name: _required_option(help_text)}, read)


def _scalar_parameter(parameter: inspect.Parameter) -> _Parameter:
    option = {"type": parameter.annotation}
    if parameter.annotation is bool:
        option = {"action": "store_true"}
    elif parameter.default is parameter.empty:
        option |= {"required": True}
    else:
        option |= {"default": parameter.default, "help": "default: %(default)r"}
    return _Parameter(
        {parameter.name: option}, lambda spark, args: getattr(args, parameter.name)
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    for table, path in args.adopt:
        warehouse.ensure_table(table).adopt(path)
    return warehouse


def _polls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    schema = schemas.FEED_POLLS if args.recorded else schemas.FEED_REQUESTS
    return read_with_schema_check(spark, args.polls, schema)


def _pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    schema = schemas.PAGE_FETCHES if args.recorded else schemas.PAGE_REQUESTS
    return read_with_schema_check(spark, args.pages, schema)


def _files(spark: SparkSession, args: argparse.Namespace) -> DataFrame | CsvFolder:
    if not args.layout:
        return read_with_schema_check(spark, args.files, schemas.CSV_FILES)
    source_factory = (
        list_csv_files if args.job is collect.archive_csv_files else CsvFolder
    )
    return source_factory(spark, args.files, args.layout, args.instrument)


def _transport(spark: SparkSession, args: argparse.Namespace) -> transport.Transport:
    limits = {"per_host": args.per_host, "n_threads": args.threads}
    if not args.recorded:
        limits["max_failures"] = args.max_failures
        if args.proxied:
            return transport.Pooled.around(transport.HttpTransport(), **limits)
        return transport.Pooled(HttpSession, **limits)
    if "pages" in args:
        return transport.Pooled.around(transport.recorded_page, **limits)
    if "polls" in args:
        return transport.Pooled.around(transport.recorded_poll, **limits)
    raise ValueError("this command's input holds no recorded replies")


def _retry(spark: SparkSession, args: argparse.Namespace) -> transport.RetryRule:
    return transport.RetryRule(
        args.retries, first_wait_seconds=0 if args.recorded else 1
    )


def _sender(spark: SparkSession, args: argparse.Namespace) -> Sender:
    if args.webhook == "rehearsal":
        return mock_sender
    return ChannelSender(
        Webhook(args.webhook), TokenProvider(args.token_folder, args.token_variable)
    )


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = {name: os.environ[env_var] for name, env_var in args.jdbc_property}
    return Database(spark, args.jdbc_url, properties, args.connections)


_REPEATABLE_PAIR_OPTION = {"nargs": 2, "action": "append", "default": []}
_WAREHOUSE_OPTIONS = {
    "warehouse": _required_option("folder of the stored tables"),
    "adopt": {
        **_REPEATABLE_PAIR_OPTION,
        "metavar": ("TABLE", "PATH"),
        "help": "start a warehouse table as this Parquet data, which is read in place",
    },
}
_PARAMETERS = {
    "warehouse": _Parameter(_WAREHOUSE_OPTIONS, _warehouse),
    "archive": _Parameter(
        {"archive": _required_option("folder of the archive")},
        lambda spark, args: Warehouse(spark, args.archive),
    ),
    "feeds": _parquet_parameter("feeds", schemas.FEEDS),
    "boards": _parquet_parameter("boards", schemas.BOARDS),
    "instruments": _parquet_parameter("instruments", schemas.INSTRUMENTS),
    "subscriptions": _parquet_parameter("subscriptions", schemas.SUBSCRIPTIONS),
    "requests": _parquet_parameter("requests", schemas.HISTORY_REQUESTS),
    "raw": _parquet_parameter("raw", schemas.RAW_QUOTES),
    "quotes": _parquet_or_table_parameter("quotes", schemas.QUOTES, "quotes"),
    "legacy": _parquet_or_table_parameter(
        "legacy", schemas.LEGACY_QUOTES, "legacy_quotes"
    ),
    "polls": _Parameter(
        _parquet_parameter("polls", schemas.FEED_REQUESTS).options, _polls
    ),
    "pages": _Parameter(
        _parquet_parameter("pages", schemas.PAGE_REQUESTS).options, _pages
    ),
    "files": _Parameter(
        {
            **_parquet_parameter("files", schemas.CSV_FILES).options,
            "layout": {
                "choices": LAYOUTS,
                "help": "read --files as CSV files of this layout",
            },
            "instrument": {"help": "the series in CSV files without a type column"},
        },
        _files,
    ),
    "transport": _Parameter(
        {
            "recorded": {
                "action": "store_true",
                "help": "replay the input's replies instead",
            },
            "proxied": {
                "action": "store_true",
                "help": "use the executors' proxy settings",
            },
            "per_host": {
                "type": int,
                "default": 4,
                "help": "connections to a host (default: 4)",
            },
            "threads": {
                "type": int,
                "default": 32,
                "help": "requests per task (default: 32)",
            },
            "max_failures": {
                "type": int,
                "default": 0,
                "help": "only probe a host after so many failed tries in a row (default: never)",
            },
        },
        _transport,
    ),
    "retry": _Parameter(
        {"retries": {"type": int, "default": 5, "help": "default: 5"}}, _retry
    ),
    "sender": _Parameter(
        {
            "webhook": _required_option(
                "URL to post alerts to, or 'rehearsal' to send nothing"
            ),
            "token_folder": {
                "help": "the executors' folder with a <channel>.token file each"
            },
            "token_variable": {
                "help": "their environment variable with the token for the rest"
            },
        },
        _sender,
    ),
    "wording": _Parameter(
        {
            name: {"default": default, "help": "default: %(default)r"}
            for name, default in vars(Wording()).items()
        },
        lambda spark, args: Wording(args.template, args.up, args.down, args.zone),
    ),
    "clock": _Parameter(
        {
            "clock": {
                "type": datetime.fromisoformat,
                "help": "time of the run (default: now)",
            }
        },
        lambda spark, args: args.clock or datetime.now(UTC).replace(microsecond=0),
    ),
    "fixed_clock": _Parameter(
        {
            "clock": {
                "type": datetime.fromisoformat,
                "help": "time of every batch (default: now)",
            }
        },
        lambda spark, args: args.clock,
    ),
    "database": _Parameter(
        {
            "jdbc_url": _required_option("a database that the executors can reach"),
            "jdbc_property": {
                **_REPEATABLE_PAIR_OPTION,
                "metavar": ("NAME", "VARIABLE"),
                "help": "take a property, such as password, from an environment variable",
            },
            "connections": {"type": int, "default": 8, "help": "default: 8"},
        },
        _database,
    ),
}


def _parameters(job: Callable) -> dict[str, _Parameter]:
    stream_params = (
        {name: _stream_parameter(name) for name in _STREAM_SCHEMAS}
        if job in STREAM_JOBS
        else {}
    )
    registry = _PARAMETERS | stream_params
    job_params = inspect.signature(job).parameters
    return {
        name: registry.get(name) or _scalar_parameter(param)
        for name, param in job_params.items()
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(
        **{name: p.make(spark, args) for name, p in _parameters(args.job).items()}
    )
    if args.job in BATCH_JOBS:
        _log.info("%s finished", args.job.__name__)
    elif args.every:
        keep_running(result, args.every)
    else:
        catch_up(result)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in Warehouse(spark, args.warehouse).ensure_table(args.table).superseded():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus `query` and `superseded`."""
    parser = argparse.ArgumentParser(
        "quotemill", description="Jobs and queries on price quotes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*BATCH_JOBS, *STREAM_JOBS):
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.set_defaults(run=_run_job, job=job)
        options = {
            n: o for p in _parameters(job).values() for n, o in p.options.items()
        }
        if job in STREAM_JOBS:
            options["every"] = {
                "help": "keep running at this interval, such as '1 hour'"
            }
        if job in _UNORDERED_STREAM_JOBS:
            options["max_batch_bytes"] = {
                "type": int,
                "help": "default: all that has arrived",
            }
        for option, settings in options.items():
            job_parser.add_argument("--" + option.replace("_", "-"), **settings)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--data", **_required_option("folder of <table>.parquet"))
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="List a table's folders that are not read."
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument("table")
    superseded_parser.add_argument("--warehouse", **_WAREHOUSE_OPTIONS["warehouse"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(), args)
