"""Jobs that load the legacy table of integer prices.

The table has no primary key: a row is inserted unless one with the same instrument, timestamp and
prices already exists.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import round_price, truncate_price
from quotemill.functions.times import DASHED_FORMAT, format_stamp, timestamp_literal
from quotemill.jobs.progress import iter_unprocessed_batches
from quotemill.operators.cleaning import (
    filter_accepted,
    validate_feed_records,
    validate_quotes,
    reject_where,
    rejected,
    with_integer_prices,
)
from quotemill.operators.incremental import insert_if_absent
from quotemill.session import materialize
from quotemill.sinks.numbered import with_surrogate_ids
from quotemill.sinks.table import Commit, Table
from quotemill.sinks.warehouse import Warehouse
from quotemill.sources.csv_logs import CsvFolder, read_csv_folder, read_quote_csv
from quotemill.sources.feeds import project_raw_with_defaults
from quotemill.sources.pages import BUY_SPAN, SELL_SPAN, extract_html_quotes
from quotemill.sources.transport import RetryRule, Transport, fetch_pages


def _insert_missing_rows(df: DataFrame, legacy: Table, label: str = "") -> Commit:
    missing_df = insert_if_absent(df, legacy.read_same_hours(df))
    order_by = ["ts", "instrument", "sell_price", "buy_price"]
    return legacy.append(
        with_surrogate_ids(missing_df, legacy, "legacy_id", order_by), label
    )


def _with_log_stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("stamp", format_stamp("ts", DASHED_FORMAT))


def collect_feed_prices(
    instruments: DataFrame, warehouse: Warehouse, source: str = "landing"
) -> DataFrame:
    """Log tracked prices from new snapshots and insert them, rounded to the nearest integer."""
    ensure_table = warehouse.ensure_table
    legacy = ensure_table("legacy_quotes")
    rejects = ensure_table("rejected_collected")
    commits = []
    for label, snapshots in iter_unprocessed_batches(
        warehouse, source, begun_in=rejects, done_in=legacy
    ):
        records = project_raw_with_defaults(snapshots, keep_broken=True)
        validated_df = with_integer_prices(
            validate_feed_records(records, instruments), round_price
        )
        validated_df = materialize(validated_df)
        rejects.append(rejected(validated_df), label)
        ensure_table("feed_log").append(
            _with_log_stamp(filter_accepted(validated_df)), label
        )
        commits.append(
            _insert_missing_rows(filter_accepted(validated_df), legacy, label)
        )
    return legacy.read_commits(commits)


def store_pages(
    pages: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    retry: RetryRule = RetryRule(),
) -> DataFrame:
    """Fetch the pages not yet fetched and store each outcome and raw response body."""
    pages_table = warehouse.ensure_table("pages")
    pending_df = pages.join(pages_table.read_same_hours(pages), "fetch_id", "left_anti")
    return pages_table.read_commits(
        [pages_table.append(fetch_pages(pending_df, transport, retry))]
    )


def scrape_page_prices(
    pages: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    retry: RetryRule = RetryRule(),
    sell_span: str = SELL_SPAN,
    buy_span: str = BUY_SPAN,
) -> DataFrame:
    """Fetch price pages, extract the buy and sell prices, then log and insert them."""
    store_pages(pages, transport, warehouse, retry)
    ensure_table = warehouse.ensure_table
    legacy = ensure_table("legacy_quotes")
    rejects = ensure_table("rejected_pages")
    commits = []
    for label, batch_df in iter_unprocessed_batches(
        warehouse, "pages", begun_in=rejects, done_in=legacy
    ):
        successful_df = batch_df.where(F.col("outcome") == "ok")
        validated_df = materialize(
            extract_html_quotes(successful_df, sell_span, buy_span)
        )
        rejects.append(rejected(validated_df), label)
        log_df = filter_accepted(validated_df).withColumnsRenamed(
            {"sell_price": "sell", "buy_price": "buy"}
        )
        ensure_table("scrape_log").append(_with_log_stamp(log_df), label)
        commits.append(
            _insert_missing_rows(filter_accepted(validated_df), legacy, label)
        )
    return legacy.read_commits(commits)


def scrape_boards(
    boards: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    clock: datetime,
    retry: RetryRule = RetryRule(),
    sell_span: str = SELL_SPAN,
    buy_span: str = BUY_SPAN,
) -> DataFrame:
    """Scrape a list of price boards once, using `clock` as the quote timestamp."""
    pages_table = warehouse.ensure_table("pages")
    pending_df = boards.withColumn("fetched_at", timestamp_literal(clock))
    pending_df = pending_df.join(
        pages_table.read_same_hours(pending_df),
        ["url", "instrument", "fetched_at"],
        "left_anti",
    )
    pages = with_surrogate_ids(
        pending_df, pages_table, "fetch_id", ["instrument", "url"]
    )
    return scrape_page_prices(pages, transport, warehouse, retry, sell_span, buy_span)


def restore_legacy_from_csv(
    files: DataFrame | CsvFolder, warehouse: Warehouse
) -> DataFrame:
    """Backfill rows missing from the legacy table using the feed and scrape CSV logs."""

    def round_or_truncate_price(price: Column) -> Column:
        is_feed = F.col("layout") == "feed"
        return F.when(is_feed, round_price(price)).otherwise(truncate_price(price))

    records = (
        read_csv_folder(files)
        if isinstance(files, CsvFolder)
        else read_quote_csv(files)
    )
    records = records.where(F.col("layout").isin("feed", "scrape"))
    validated_df = with_integer_prices(
        validate_quotes(records), round_or_truncate_price
    )
    is_missing_instrument = F.isnull("instrument") | (F.col("instrument") == "")
    validated_df = materialize(
        reject_where(validated_df, is_missing_instrument, "bad_instrument")
    )
    warehouse.ensure_table("rejected_csv").append_missing(rejected(validated_df))
    legacy = warehouse.ensure_table("legacy_quotes")
    return legacy.read_commits(
        [_insert_missing_rows(filter_accepted(validated_df), legacy)]
    )
