"""Daily price trends. Quotes are aggregated by day first, so the day count bounds every window."""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import pct_change
from quotemill.operators.mart import (
    daily_average,
    daily_median,
    daily_window,
    drop_null_prices,
)
from quotemill.operators.rows import DAY_KEY, SERIES_KEY, top_per_key

# A weight this small is lost to double-precision rounding, yet its inverse does not overflow.
_NEGLIGIBLE = 1e-100


def daily_prices(quotes: DataFrame) -> DataFrame:
    """Compute the `median_price` of positive sell prices per instrument and day."""
    return daily_median(quotes.where(F.col("sell") > 0))


def with_previous_day(daily_df: DataFrame, *names: str) -> DataFrame:
    """Add `prev_<name>` from the previous calendar day, dropping rows where that day is missing."""
    lag_cols = {
        f"prev_{name}": F.lag(name).over(daily_window())
        for name in ("quote_date", *names)
    }
    return (
        daily_df.withColumns(lag_cols)
        .where(F.datediff("quote_date", "prev_quote_date") == 1)
        .drop("prev_quote_date")
    )


def moving_averages(quotes: DataFrame) -> DataFrame:
    """Compute daily means, their moving averages over 7 and 30 calendar days, and 30-day range."""
    by_day = Window.partitionBy(*SERIES_KEY).orderBy("day")
    window_7d = by_day.rangeBetween(-6, 0)
    window_30d = by_day.rangeBetween(-29, 0)
    daily_df = daily_average(drop_null_prices(quotes)).withColumn(
        "day", F.unix_date("quote_date")
    )
    return daily_df.select(
        *DAY_KEY,
        "avg_sell",
        F.avg("avg_sell").over(window_7d).alias("avg_7d"),
        F.avg("avg_sell").over(window_30d).alias("avg_30d"),
        F.min("avg_sell").over(window_30d).alias("low_30d"),
        F.max("avg_sell").over(window_30d).alias("high_30d"),
        F.count("*").over(window_30d).cast("int").alias("n_days_30d"),
    )


def top_movers(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Return each day's top `n` gainers and top `n` losers versus the previous calendar day."""
    change = F.col("change_pct")
    moves = (
        with_previous_day(daily_prices(quotes), "median_price")
        .withColumn(
            "change_pct", pct_change(F.col("median_price"), F.col("prev_median_price"))
        )
        .where(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    )
    top = top_per_key(
        moves, ["quote_date", "direction"], [F.abs(change).desc(), "instrument"], n
    )
    return top.select(
        "quote_date", "direction", "place", "instrument", "median_price", change
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown with its peak, trough and recovery dates."""
    price = F.col("median_price")
    day = F.col("quote_date")
    date_tiebreaker = -F.unix_date(day)
    peak = F.max(F.struct(price.alias("price"), date_tiebreaker, day)).over(
        daily_window()
    )
    drawdown_pct = 100 * (F.col("peak.price") - price) / F.col("peak.price")
    trough = F.max(F.struct(drawdown_pct.alias("fall"), date_tiebreaker, day, "peak"))
    has_recovered = (day > F.col("trough.quote_date")) & (
        price >= F.col("trough.peak.price")
    )
    has_drawdown = F.col("trough.fall") > 0
    return (
        daily_prices(quotes)
        .withColumn("peak", peak)
        .withColumn("trough", trough.over(Window.partitionBy(*SERIES_KEY)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("trough.fall").alias("drawdown_pct"),
            F.min(F.when(has_drawdown, F.col("trough.peak.quote_date"))).alias(
                "peak_date"
            ),
            F.min(F.when(has_drawdown, F.col("trough.quote_date"))).alias(
                "trough_date"
            ),
            F.min(F.when(has_drawdown & has_recovered, day)).alias("recovery_date"),
        )
    )


def smoothed_volatility(quotes: DataFrame, weight: float = 0.06) -> DataFrame:
    """Compute exponentially weighted (EWMA) price and volatility, giving the latest day `weight`.

    The recurrence is evaluated in one pass as a running sum of values divided by their decay
    factor. The factor resets in each block, and blocks are long enough that anything older than
    the previous block is negligible.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    decay = 1 - weight
    block_days = int(log(_NEGLIGIBLE) / log(decay))
    price = F.col("median_price")
    day_no = F.col("day_no")
    decay_factor = F.pow(decay, day_no % block_days)
    block_window = Window.partitionBy(*SERIES_KEY, "block").orderBy("day_no")
    prev_block_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("block").rangeBetween(-1, -1)
    )

    def compute_ewma(value: Column, first_day_no: int) -> Column:
        total = F.sum(
            F.when(day_no == first_day_no, value).otherwise(weight * value)
            / decay_factor
        )
        carry = decay**block_days * F.coalesce(
            total.over(prev_block_window), F.lit(0.0)
        )
        return decay_factor * (total.over(block_window) + carry)

    change = pct_change(price, F.lag(price).over(daily_window()))
    return (
        daily_prices(quotes)
        .withColumns(
            {"day_no": F.row_number().over(daily_window()) - 1, "change": change}
        )
        .withColumn("block", F.floor(day_no / block_days))
        .select(
            *DAY_KEY,
            price,
            compute_ewma(price, 0).alias("smooth_price"),
            F.sqrt(compute_ewma(F.pow("change", 2), 1)).alias("smooth_volatility"),
        )
    )
