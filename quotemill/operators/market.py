"""Compare instruments with one another and with the market's reference price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import is_tradable_quote, pct_change
from quotemill.functions.times import DAY_SECONDS, quote_date, seconds_between
from quotemill.operators.components import connected_components
from quotemill.operators.history import with_quote_as_of
from quotemill.operators.rows import (
    DAY_KEY,
    SERIES_KEY,
    TIME_ORDER,
    prepare_for_skew_join,
    last_per_key,
)
from quotemill.operators.trends import daily_prices, with_previous_day
from quotemill.session import materialize

MARKET_INSTRUMENT = "REF"
PRODUCT_KEY = ["product", "grade"]


def _filter_positive_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.where((F.col("buy") > 0) & (F.col("sell") > 0))


def daily_spread(quotes: DataFrame) -> DataFrame:
    """Summarize the bid-ask spread per instrument and day. Crossed quotes only affect the counts."""
    is_crossed = F.col("buy") > F.col("sell")
    spread = F.when(~is_crossed, F.col("sell") - F.col("buy"))
    return (
        _filter_positive_quotes(quotes)
        .groupBy("instrument", quote_date())
        .agg(
            F.count("*").alias("n_quotes"),
            F.count_if(is_crossed).alias("n_crossed"),
            F.min(spread).alias("min_spread"),
            F.avg(spread).alias("avg_spread"),
            F.max(spread).alias("max_spread"),
            F.avg(100 * spread / F.col("sell")).alias("avg_spread_pct"),
        )
    )


def best_dealer_prices(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find the dealers whose last quote has the best ask or bid per product, grade and hour."""
    hourly = quotes.where(is_tradable_quote()).withColumn(
        "hour_start", F.date_trunc("hour", "ts")
    )
    dealers = (
        instruments.where(F.col("kind") == "dealer")
        .select("instrument", *PRODUCT_KEY)
        .dropna()
    )
    return (
        last_per_key(hourly, [*SERIES_KEY, "hour_start"], TIME_ORDER)
        .join(dealers, SERIES_KEY)
        .groupBy(*PRODUCT_KEY, "hour_start")
        .agg(
            F.count("*").alias("n_offers"),
            F.min("sell").alias("best_sell"),
            F.min(F.struct("sell", "instrument"))["instrument"].alias("best_seller"),
            F.max("buy").alias("best_buy"),
            F.min(F.struct(-F.col("buy"), "instrument"))["instrument"].alias(
                "best_buyer"
            ),
        )
    )


def premium_over_reference(
    quotes: DataFrame,
    instruments: DataFrame,
    market: str = MARKET_INSTRUMENT,
    max_age_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Compute each positive sell price's premium over the as-of `market` price.

    Only instruments with the same product and grade as `market` are included.
    """
    is_market = F.col("instrument") == market
    valid_quotes = quotes.where(F.col("sell") > 0)
    peers = instruments.where(~is_market).join(
        instruments.where(is_market), PRODUCT_KEY, "left_semi"
    )
    peer_quotes = valid_quotes.join(peers, SERIES_KEY, "left_semi").select(
        "seq", "instrument", "ts", "sell"
    )
    ref_quote = F.when(
        seconds_between("in_force.ts", "ts") <= max_age_seconds, F.col("in_force")
    )
    return with_quote_as_of(
        peer_quotes, valid_quotes.where(is_market), [], "ts", "seq"
    ).select(
        *peer_quotes.columns,
        ref_quote["ts"].alias("ref_ts"),
        ref_quote["sell"].alias("ref_sell"),
        (F.col("sell") - ref_quote["sell"]).alias("premium"),
        pct_change(F.col("sell"), ref_quote["sell"]).alias("premium_pct"),
    )


def reference_correlation(
    quotes: DataFrame, market: str = MARKET_INSTRUMENT, min_days: int = 5
) -> DataFrame:
    """Compute the correlation and beta of each instrument's daily returns against `market`."""
    price = F.col("median_price")
    prev_price = F.col("prev_median_price")
    returns = materialize(
        with_previous_day(daily_prices(quotes), "median_price").select(
            *DAY_KEY, ((price - prev_price) / prev_price).alias("own")
        )
    )
    is_market = F.col("instrument") == market
    daily_market_returns = returns.where(is_market).select(
        "quote_date", F.col("own").alias("market")
    )
    instrument_varies, market_varies = (
        F.min(name) < F.max(name) for name in ("own", "market")
    )
    covariance = F.covar_pop("own", "market")
    correlation = F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market"))
    return (
        returns.where(~is_market)
        .join(F.broadcast(daily_market_returns), "quote_date")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.when(instrument_varies & market_varies, correlation).alias("correlation"),
            F.when(market_varies, F.try_divide(covariance, F.var_pop("market"))).alias(
                "beta"
            ),
        )
        .where(F.col("n_days") >= min_days)
    )


def daily_price_fingerprints(quotes: DataFrame, min_sells: int) -> DataFrame:
    """Fingerprint each instrument and day that has at least `min_sells` distinct sell prices.

    `pattern` is a 128-bit digest of the day's set of (hour, buy, sell). It is built by XORing
    hashes, so the set never needs to be collected or sorted.
    """
    prices = (
        _filter_positive_quotes(quotes)
        .groupBy("instrument", quote_date(), "sell", "buy")
        .agg(F.bit_or(F.expr("shiftleft(1, hour(ts))")).alias("hours"))
    )
    digest_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), "sell", "buy", "hours")) for seed in (1, 2)
    ]
    return (
        prices.groupBy(*DAY_KEY)
        .agg(
            F.struct(*digest_parts).alias("pattern"),
            F.count_distinct("sell").alias("n_sells"),
        )
        .where(F.col("n_sells") >= min_sells)
        .drop("n_sells")
    )


def find_mirrored_instruments(quotes: DataFrame, min_sells: int = 4) -> DataFrame:
    """Group instruments linked, directly or transitively, by a day of identical prices.

    Instruments sharing a fingerprint each link to the lowest code among them, avoiding pairwise edges.
    """
    join_keys = ["quote_date", "pattern"]
    fingerprints = materialize(daily_price_fingerprints(quotes, min_sells))
    shared_fingerprints = (
        fingerprints.groupBy(*join_keys)
        .agg(F.min("instrument").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    edges = fingerprints.join(
        prepare_for_skew_join(shared_fingerprints), join_keys
    ).select("instrument", "first")
    non_root_members = connected_components(edges).toDF("instrument", "group_code")
    group_sizes = non_root_members.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        quotes.select(*SERIES_KEY)
        .distinct()
        .join(non_root_members, SERIES_KEY, "left")
        .withColumn("group_code", F.coalesce("group_code", "instrument"))
        .join(prepare_for_skew_join(group_sizes), "group_code", "left")
        .select(
            "instrument",
            "group_code",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
