"""Ingestion queries that fetch, land, archive and read feeds, pages and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import collect, legacy
from quotemill.operators import feed_reports
from quotemill.operators.incremental import LEGACY_QUOTE_COLUMNS
from quotemill.plans.rehearsal import create_scratch_warehouse
from quotemill.session import new_scratch_path
from quotemill.sources import csv_logs, feeds, pages
from quotemill.sources.parquet import load, load_for_parsing
from quotemill.sources.transport import Pooled, RetryRule, recorded_page, recorded_poll

_NO_BACKOFF_RETRY = RetryRule(first_wait_seconds=0)


def fetch_and_land_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid feed responses and return the archive, flagging each feed's latest snapshot."""
    warehouse = create_scratch_warehouse(spark)
    polls = load(spark, data_dir, "feed_polls")
    return collect.fetch_and_land_feeds(
        polls, recorded_poll, warehouse, create_scratch_warehouse(spark)
    )


def archive_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest version of each CSV file by name and return the archive."""
    return collect.archive_csv_files(
        load(spark, data_dir, "csv_files"), create_scratch_warehouse(spark)
    )


def export_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and export the archives, returning each exported file's size and checksum."""
    archive = create_scratch_warehouse(spark)
    polls = load(spark, data_dir, "feed_polls")
    collect.fetch_and_land_feeds(
        polls, recorded_poll, create_scratch_warehouse(spark), archive
    )
    collect.archive_csv_files(load(spark, data_dir, "csv_files"), archive)
    return collect.export_archive_files(archive, new_scratch_path(spark, "export"))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fields of each feed record, emitting a marker row per malformed payload."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    return feeds.read_snapshots(polls)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from each feed's latest valid snapshot."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    records = feeds.latest_snapshot(polls)
    return records.select(
        "feed_id", "item_no", "poll_id", "stamp", "instrument", "buy", "sell"
    )


def append_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all feed records to the raw CSV log and read it back."""
    raw_log = create_scratch_warehouse(spark).ensure_table("raw_log")
    raw_log.append(load_for_parsing(spark, data_dir, "raw_quotes"))
    raw_log.append(feeds.project_raw(load_for_parsing(spark, data_dir, "feed_polls")))
    return raw_log.read()


def read_quote_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files of all layouts into one DataFrame, keeping quote fields as strings."""
    files = load_for_parsing(spark, data_dir, "csv_files")
    records = csv_logs.read_quote_csv(files)
    return records.select("file_id", "record_no", *csv_logs.QUOTE_COLUMNS)


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each page with up to five retries and return the stored outcome and response body."""
    fetches = load(spark, data_dir, "page_fetches")
    stored_pages = legacy.store_pages(
        fetches, recorded_page, create_scratch_warehouse(spark), _NO_BACKOFF_RETRY
    )
    return stored_pages.select("fetch_id", "url", "tries", "status", "outcome", "html")


def fetch_pages_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages with at most two connections per host and report traffic by host."""
    fetches = load(spark, data_dir, "page_fetches")
    pooled_transport = Pooled.around(recorded_page, per_host=2)
    stored_pages = legacy.store_pages(
        fetches, pooled_transport, create_scratch_warehouse(spark), _NO_BACKOFF_RETRY
    )
    return feed_reports.host_traffic(stored_pages)


def extract_html_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the buy and sell prices from each recorded page, or report the failure reason."""
    fetches = load_for_parsing(spark, data_dir, "page_fetches")
    return pages.extract_html_quotes(fetches)


def scrape_page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape all pages and return the rows inserted into the legacy table."""
    warehouse = create_scratch_warehouse(spark, data_dir, legacy_quotes="legacy_quotes")
    fetches = load(spark, data_dir, "page_fetches")
    inserted = legacy.scrape_page_prices(
        fetches, recorded_page, warehouse, _NO_BACKOFF_RETRY
    )
    return inserted.select(*LEGACY_QUOTE_COLUMNS)


def collect_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tracked feed prices into the legacy table and return the inserted rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, replies="feed_polls", legacy_quotes="legacy_quotes"
    )
    instruments = load(spark, data_dir, "instruments")
    return legacy.collect_feed_prices(instruments, warehouse, "replies").select(
        *LEGACY_QUOTE_COLUMNS
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, errors, and empty, malformed and valid responses per feed and day."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    return feed_reports.feed_health(polls)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive failed polls and the feed's recovery time."""
    return feed_reports.feed_outages(load(spark, data_dir, "feed_polls"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in each day's payloads, including those ignored on load."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    return feed_reports.feed_schema_drift(polls)


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of each feed's prices at capture time."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    return feed_reports.feed_staleness(polls)


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed's price deviates from other feeds' for the same instrument."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    return feed_reports.feed_disagreement(polls, load(spark, data_dir, "instruments"))
