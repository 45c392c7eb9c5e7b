"""Queries that run individual job steps in isolation, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.functions import names, prices, times
from quotemill.operators import alerts, cleaning, history, incremental, mart
from quotemill.operators.rows import prepare_for_skew_join
from quotemill.plans.rehearsal import create_scratch_warehouse
from quotemill.sinks import archive
from quotemill.sources import feeds, transport
from quotemill.sources.parquet import load, load_for_parsing


def fetch_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed responses from the transport, including failures."""
    polls = load(spark, data_dir, "feed_polls")
    return transport.fetch_feeds(polls, transport.recorded_poll).drop("error")


def drop_empty_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that contain a valid snapshot, with their record counts."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    snapshots = feeds.drop_empty_snapshots(polls)
    return snapshots.select("poll_id", "feed_id", "captured_at", "n_records")


def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each poll's snapshot name and parse the file name and capture time from it."""
    name = names.snapshot_name("feed_id", "captured_at")
    return load(spark, data_dir, "feed_polls").select(
        "poll_id",
        name.alias("name"),
        names.base_name(name).alias("file_name"),
        names.snapshot_time(name).alias("captured_at"),
    )


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded responses to the landing table and read it back."""
    landing = create_scratch_warehouse(spark).ensure_table("landing")
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    archive.land_snapshots(polls, landing)
    return landing.read().select("name", "poll_id", "body", "n_records")


def project_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each feed record to the raw log format."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    records = feeds.project_raw(polls)
    return records.select("poll_id", "item_no", "instrument", "buy", "sell", "stamp")


def default_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed price strings, defaulting missing ones to "0" as the legacy collector does."""
    polls = load_for_parsing(spark, data_dir, "feed_polls")
    records = feeds.project_raw_with_defaults(polls)
    return records.select("poll_id", "item_no", "buy", "sell")


def filter_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw log to tracked instruments."""
    raw = load(spark, data_dir, "raw_quotes")
    return cleaning.filter_instruments(raw, load(spark, data_dir, "instruments"))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sell price string with its parsed numeric value."""
    price = prices.parse_price(F.col("sell")).alias("price")
    return load(spark, data_dir, "raw_quotes").select("sell", price)


def truncate_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sell price with the truncated integer the scraper would store."""
    return parse_price(spark, data_dir).withColumn(
        "whole", prices.truncate_price(F.col("price"))
    )


def round_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sell price with the rounded integer the legacy collector would store."""
    return parse_price(spark, data_dir).withColumn(
        "whole", prices.round_price(F.col("price"))
    )


def normalize_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its normalized compact form."""
    compact = times.normalize_stamp(F.col("stamp")).alias("compact")
    return load(spark, data_dir, "raw_quotes").select("stamp", compact)


def parse_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed timestamp."""
    return normalize_stamp(spark, data_dir).withColumn(
        "ts", times.parse_stamp(F.col("compact"))
    )


def _read_valid_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_for_parsing(spark, data_dir, "raw_quotes")
    return cleaning.filter_accepted(cleaning.clean_quotes(raw))


def append_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid raw log rows to a clean CSV log, then read and parse them back."""
    clean_log = create_scratch_warehouse(spark).ensure_table("clean_log")
    clean_log.append(_read_valid_raw_quotes(spark, data_dir))
    return cleaning.validate_quotes(clean_log.read()).select(
        "instrument", "ts", "buy", "sell"
    )


def loaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (instrument, timestamp) keys that are already loaded."""
    return incremental.loaded_keys(load(spark, data_dir, "stored_quotes"))


def select_new_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw log rows whose (instrument, timestamp) key is not yet loaded."""
    valid_quotes = _read_valid_raw_quotes(spark, data_dir).select(
        "instrument", "ts", "buy", "sell"
    )
    return incremental.filter_new_quotes(
        valid_quotes, prepare_for_skew_join(loaded_keys(spark, data_dir))
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked raw quotes missing from the legacy table, with prices rounded to integers."""
    validated_quotes = cleaning.validate_quotes(filter_instruments(spark, data_dir))
    rounded_quotes = cleaning.filter_accepted(
        cleaning.with_integer_prices(validated_quotes, prices.round_price)
    )
    return incremental.insert_if_absent(
        rounded_quotes, load(spark, data_dir, "legacy_quotes")
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each legacy row the `seq` it would get if appended to the quotes table."""
    quotes_table = create_scratch_warehouse(
        spark, data_dir, quotes="stored_quotes"
    ).ensure_table("quotes")
    legacy_quotes = load(spark, data_dir, "legacy_quotes")
    return incremental.assign_ids(
        legacy_quotes, "seq", ["legacy_id"], quotes_table.last_id("seq")
    )


def _load_quote_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_quotes").select("seq", "ts")


def extract_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar fields from each stored quote's timestamp."""
    return _load_quote_times(spark, data_dir).withColumns(times.calendar_parts())


def quote_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the mart date for each stored quote."""
    return _load_quote_times(spark, data_dir).withColumn(
        "quote_date", times.quote_date()
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored quote's timestamp using the compact and dashed log patterns."""
    patterns = {"compact": times.COMPACT_FORMAT, "dashed": times.DASHED_FORMAT}
    formatted_columns = {
        name: times.format_stamp("ts", pattern) for name, pattern in patterns.items()
    }
    return _load_quote_times(spark, data_dir).withColumns(formatted_columns)


def local_display_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored quote's timestamp in local time, as displayed in alerts."""
    return _load_quote_times(spark, data_dir).withColumn(
        "local_time", times.format_local_time()
    )


def drop_null_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the quotes with null prices that the mart excludes."""
    return mart.drop_null_prices(load(spark, data_dir, "stored_quotes"))


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sell price per instrument and day, or null if the day has no sell price."""
    return mart.daily_average(load(spark, data_dir, "stored_quotes"))


def daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median sell price per instrument and day."""
    return mart.daily_median(load(spark, data_dir, "stored_quotes"))


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum sell price per instrument and day."""
    return mart.daily_range(load(spark, data_dir, "stored_quotes"))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the sell price per instrument and day."""
    return mart.daily_volatility(load(spark, data_dir, "stored_quotes"))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily mean and its percent change from the previous day with data."""
    return mart.day_over_day_change(
        mart.daily_average(drop_null_prices(spark, data_dir))
    )


def mean_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean percent change between consecutive quotes per instrument and day."""
    return mart.mean_pct_change(load(spark, data_dir, "stored_quotes"))


def safe_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's percent markup of sell over buy, or 0 where it is undefined."""
    markup = prices.safe_pct_change(F.col("sell"), F.col("buy")).alias("markup_pct")
    return load(spark, data_dir, "stored_quotes").select("seq", markup)


def conform_to_mart_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the daily means to the mart schema, filling missing columns with nulls."""
    mart_schema = StructType.fromDDL(schemas.DAILY_MART)
    return cleaning.conform_columns(daily_average(spark, data_dir), mart_schema)


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored mart by instrument and ascending date."""
    return mart.order_by_date(load(spark, data_dir, "stored_mart"))


def union_with_source_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily means of the live and legacy tables, tagging each row with its source."""
    legacy_quotes = load(spark, data_dir, "legacy_quotes").withColumnRenamed(
        "sell_price", "sell"
    )
    averages_by_source = {
        "live": daily_average(spark, data_dir),
        "legacy": mart.daily_average(legacy_quotes),
    }
    return mart.union_tagged(averages_by_source)


def latest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's two latest quotes by timestamp."""
    return history.latest_by_time(load(spark, data_dir, "stored_quotes"))


def flag_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each quote counts as a price change from the previous quote."""
    pairs = alerts.with_previous_prices(load(spark, data_dir, "stored_quotes"))
    return pairs.select("seq", prices.price_changed().alias("changed"))


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas and directions for each instrument's two latest quotes, even if unchanged."""
    pairs = alerts.with_deltas(
        history.latest_pair(load(spark, data_dir, "stored_quotes"))
    )
    return pairs.select(
        "instrument", "buy_delta", "sell_delta", "buy_mark", "sell_mark"
    )
