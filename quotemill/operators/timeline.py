"""Price time series: validity intervals, resampling, time-weighted averages and OHLC candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import both_prices_known, pct_change
from quotemill.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MARKET_ZONE,
    hour_number,
    to_local_time,
    seconds_between,
)
from quotemill.operators.rows import (
    DAY_KEY,
    QUOTE_KEY,
    SERIES_KEY,
    TIME_ORDER,
    last_per_key,
)
from quotemill.operators.series import collapse_runs, with_next, with_previous

ALL_SENTINEL = -1


def price_validity_intervals(quotes: DataFrame) -> DataFrame:
    """Build validity intervals for two-sided prices, keeping the last arrival per timestamp."""
    deduped = last_per_key(quotes.where(both_prices_known()), QUOTE_KEY, ["seq"])
    return collapse_runs(deduped, SERIES_KEY, ["ts"], ["buy", "sell"]).select(
        "instrument",
        F.col("first.ts").alias("valid_from"),
        F.col("last.ts").alias("last_seen_at"),
        F.col("following.ts").alias("valid_to"),
        "buy",
        "sell",
        F.col("n_rows").alias("n_quotes"),
    )


def hourly_price_grid(
    quotes: DataFrame, max_age_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Forward-fill prices to each full hour in an instrument's time span, up to `max_age_seconds`.

    Quotes are first reduced to one per hour, so the number of hours bounds the window size.
    """
    seconds = F.unix_seconds("ts")
    priced = quotes.where(both_prices_known()).withColumn(
        "hour", F.ceil(seconds / HOUR_SECONDS)
    )
    next_hour = F.lead("hour").over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    last_hour = F.least(
        F.coalesce(next_hour - 1, hour_number("ts")),
        F.floor((seconds + max_age_seconds) / HOUR_SECONDS),
    )
    grid_time = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS)
    return (
        last_per_key(priced, [*SERIES_KEY, "hour"], TIME_ORDER)
        .withColumn("last_hour", last_hour)
        .where(F.col("hour") <= F.col("last_hour"))
        .withColumn("hour", F.explode(F.sequence("hour", "last_hour")))
        .select(
            "instrument",
            grid_time.alias("grid_time"),
            "buy",
            "sell",
            seconds_between("ts", grid_time).alias("age_seconds"),
        )
    )


def time_weighted_average(
    quotes: DataFrame, max_age_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Compute the daily time-weighted average (TWAP) of positive sell prices.

    Each price is weighted by the seconds it was valid that day. It is valid until the next quote,
    or until midnight if there is none, but for at most `max_age_seconds`.
    """
    start, end = F.col("start"), F.col("end")
    first_day = F.floor(start / DAY_SECONDS)
    valid_until = F.coalesce(F.unix_seconds("next_ts"), (first_day + 1) * DAY_SECONDS)
    day_start = F.col("day") * DAY_SECONDS
    duration = F.least(end, day_start + DAY_SECONDS) - F.greatest(start, day_start)
    return (
        with_next(quotes.where(F.col("sell") > 0), SERIES_KEY, TIME_ORDER, "ts")
        .withColumn("start", F.unix_seconds("ts"))
        .withColumn("end", F.least(valid_until, start + max_age_seconds))
        .where(end > start)
        .withColumn(
            "day", F.explode(F.sequence(first_day, F.floor((end - 1) / DAY_SECONDS)))
        )
        .withColumn("quote_date", F.date_from_unix_date(F.col("day").cast("int")))
        .groupBy(*DAY_KEY)
        .agg(
            F.sum(duration).alias("covered_seconds"),
            (F.sum(duration * F.col("sell")) / F.sum(duration)).alias("weighted_sell"),
        )
    )


def price_candles(quotes: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Aggregate positive sell prices into OHLC candles per instrument and local day."""
    sell = F.col("sell")
    return (
        quotes.where(sell > 0)
        .groupBy("instrument", F.to_date(to_local_time("ts", zone)).alias("local_date"))
        .agg(
            F.min_by(sell, F.struct(*TIME_ORDER)).alias("open_price"),
            F.max(sell).alias("high_price"),
            F.min(sell).alias("low_price"),
            F.max_by(sell, F.struct(*TIME_ORDER)).alias("close_price"),
            F.min_by("ts", F.struct(-sell, "ts")).alias("high_at"),
            F.min_by("ts", F.struct(sell, "ts")).alias("low_at"),
            F.count("*").alias("n_quotes"),
        )
    )


def intraday_profile(quotes: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Summarize sell price changes by local weekday (1 is Monday) and hour, with subtotals."""
    local_ts = to_local_time("ts", zone)
    sell = F.col("sell")
    prev_sell = F.col("prev_sell")
    hourly_stats = (
        with_previous(quotes.where(sell > 0), SERIES_KEY, TIME_ORDER, "sell")
        .where(prev_sell.isNotNull())
        .groupBy(
            (F.weekday(local_ts) + 1).alias("weekday"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("steps"),
            F.count_if(sell != prev_sell).alias("moves"),
            F.sum(F.abs(pct_change(sell, prev_sell))).alias("moved_pct"),
        )
    )
    # `cube` emits no grand total for empty input, so add a zero row that affects no other result.
    zero_row = quotes.sparkSession.sql("VALUES (int(NULL), int(NULL), 0L, 0L, 0D)")
    return (
        hourly_stats.union(zero_row)
        .cube("weekday", "local_hour")
        .agg(
            F.sum("steps").alias("n_steps"),
            F.sum("moves").alias("n_moves"),
            F.try_divide(F.sum("moved_pct"), F.sum("moves")).alias("avg_move_pct"),
        )
        .where(
            (F.col("n_steps") > 0)
            | (F.grouping("weekday") + F.grouping("local_hour") == 2)
        )
        .fillna({"weekday": ALL_SENTINEL, "local_hour": ALL_SENTINEL})
    )
