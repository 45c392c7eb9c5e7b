"""Approximate aggregates from compact, mergeable sketches, for when exact ones are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import explode_calendar_periods, quote_date
from quotemill.operators.mart import drop_null_prices
from quotemill.operators.rows import QUOTE_KEY, SERIES_KEY

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_price_quantiles(quotes: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate monthly sell quantiles per instrument. Rank error is at most `n_sells / accuracy`."""
    quantiles = F.percentile_approx("sell", list(QUANTILES.values()), accuracy)
    return (
        drop_null_prices(quotes)
        .groupBy("instrument", F.trunc("quote_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_sells"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_quotes(quotes: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Count rows and estimate distinct instruments and quotes per day, week and month.

    HyperLogLog sketches are built once per day, then merged into longer periods. With 2**14
    buckets the standard error is 0.8%.
    """
    metric_keys = {"approx_instruments": SERIES_KEY, "approx_keys": QUOTE_KEY}
    daily_sketches = quotes.groupBy(quote_date()).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.xxhash64(*key), log2_buckets).alias(name)
            for name, key in metric_keys.items()
        ],
    )
    return (
        daily_sketches.select(
            "*", explode_calendar_periods("quote_date", ("day", "week", "month"))
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_keys
            ],
        )
    )
