"""Queries for time series and market-wide price analysis."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import break_even, market, timeline, trends
from quotemill.sources.parquet import load


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each instrument to an hourly grid, forward-filling prices for up to a day."""
    return timeline.hourly_price_grid(load(spark, data_dir, "stored_quotes"))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive unchanged prices into validity intervals."""
    return timeline.price_validity_intervals(load(spark, data_dir, "stored_quotes"))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC candles per instrument and local trading day."""
    return timeline.price_candles(load(spark, data_dir, "stored_quotes"))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average sell price."""
    return timeline.time_weighted_average(load(spark, data_dir, "stored_quotes"))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price changes by local weekday and hour; -1 means all weekdays or all hours."""
    return timeline.intraday_profile(load(spark, data_dir, "stored_quotes"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day and 30-day moving averages and 30-day range of the daily means."""
    return trends.moving_averages(load(spark, data_dir, "stored_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers per day."""
    return trends.top_movers(load(spark, data_dir, "stored_quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown with its peak, trough and recovery dates."""
    return trends.max_drawdown(load(spark, data_dir, "stored_quotes"))


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted daily price and volatility per instrument."""
    return trends.smoothed_volatility(load(spark, data_dir, "stored_quotes"))


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread between sell and buy prices and count crossed quotes."""
    return market.daily_spread(load(spark, data_dir, "stored_quotes"))


def break_even_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time until the dealer's buy price first reaches each quote's sell price."""
    return break_even.break_even_times(load(spark, data_dir, "stored_quotes"))


def best_dealer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dealers with the lowest ask and highest bid per product, purity and hour."""
    quotes = load(spark, data_dir, "stored_quotes")
    return market.best_dealer_prices(quotes, load(spark, data_dir, "instruments"))


def premium_over_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comparable quote's premium over the reference price as of its timestamp."""
    quotes = load(spark, data_dir, "stored_quotes")
    return market.premium_over_reference(quotes, load(spark, data_dir, "instruments"))


def reference_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's correlation with and sensitivity to the reference price."""
    return market.reference_correlation(load(spark, data_dir, "stored_quotes"))


def mirrored_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of instruments that mirror each other's prices."""
    return market.find_mirrored_instruments(load(spark, data_dir, "stored_quotes"))
