"""Queries for latest, historical and point-in-time price lookups."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import history
from quotemill.sources.parquet import load


def latest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest and previous quotes with a price change flag."""
    return history.latest_pair(load(spark, data_dir, "stored_quotes"))


def latest_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's last two inserted quotes and their lag behind its latest quote."""
    return history.latest_by_arrival(load(spark, data_dir, "stored_quotes"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full legacy history in reverse insertion order, numbered for pagination."""
    return history.price_history(load(spark, data_dir, "legacy_quotes"))


def history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each requested instrument and day."""
    requests = load(spark, data_dir, "history_requests")
    return history.history_json(requests, load(spark, data_dir, "legacy_quotes"))


def history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the JSON responses at 100 quotes per page, for days too large for one document."""
    requests = load(spark, data_dir, "history_requests")
    return history.history_pages(requests, load(spark, data_dir, "legacy_quotes"))


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the price as of each request's timestamp."""
    requests = load(spark, data_dir, "history_requests")
    return history.price_as_of(requests, load(spark, data_dir, "stored_quotes"))
