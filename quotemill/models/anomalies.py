"""Detect quote anomalies by modelling how each instrument normally tracks the market.

An instrument's *premium* is the log ratio of its sell price to the market price in the same hour.
It is nearly constant for a healthy instrument, regardless of market moves. Baselines are medians,
so faults in the history do not mask themselves. A score of 1 or more is an anomaly:

* `unpriced`: a price is missing, zero or negative.
* `crossed`: the buy price exceeds the sell price.
* `mistyped`: the premium or spread is far from both its daily value and its historical baseline.
* `stuck`: the price has been unchanged for implausibly many days while the market moved.
* `drifting`: the premium has been off its baseline for over a day, ruling out a non-trading day.

Hours without a market quote are imputed with the nearest market price, however stale. Against a
constant market price the premium follows the instrument's own price, so typos remain detectable.
The drift tolerance is widened by `doubt`, an estimate of how far the market may have moved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import is_tradable_quote
from quotemill.functions.times import hour_number, quote_date
from quotemill.operators.market import MARKET_INSTRUMENT
from quotemill.operators.mart import daily_window
from quotemill.operators.rows import DAY_KEY, SERIES_KEY, prepare_for_skew_join
from quotemill.session import materialize

# Tolerance in median absolute deviations, followed by the minimum tolerances as log ratios.
_DEVIATION_THRESHOLD = 8
_LEAST_TYPO = 0.03
_LEAST_DRIFT = 0.015
_LEAST_MISSED_MOVE = 0.005
# A price is stuck when the probability of staying unchanged for that long falls below this.
_STUCK_PROBABILITY = 0.002
# Weight of the prior from instruments of the same kind, in days of an instrument's own history.
_PEER_DAYS = 5
# Uncertainty of an imputed market price, in large (p90) hourly moves per sqrt(elapsed hours).
_UNCERTAINTY_STEPS = 3


def _approx_median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 200)


def hourly_market_prices(
    quotes: DataFrame, market: str = MARKET_INSTRUMENT
) -> DataFrame:
    """Return `market_price` and its log uncertainty (`doubt`) for each `hour` with any quote.

    The row count is bounded by the time span. Uncertainty is infinite if the market has no quotes.
    """
    is_market = (F.col("instrument") == market) & is_tradable_quote()
    hourly_prices = quotes.groupBy(hour_number("ts").alias("hour")).agg(
        _approx_median(F.when(is_market, F.col("sell"))).alias("price")
    )
    observed = F.when(F.col("price").isNotNull(), F.struct("hour", "price"))
    global_window = Window.partitionBy(F.hash("hour") % 1)
    preceding = global_window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    following = global_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def hours_from(other: str) -> Column:
        return F.abs(F.col("hour") - F.col(f"{other}.hour"))

    hourly_move = F.abs(F.log("price") - F.log("before.price")) / F.sqrt(
        hours_from("before")
    )
    p90_move = F.percentile_approx(hourly_move, 0.9).over(global_window)
    drift_bound = _UNCERTAINTY_STEPS * p90_move * F.sqrt(hours_from("nearest"))
    gap_move = F.abs(F.log("after.price") - F.log("before.price"))
    uncertainty = F.when(F.col("price").isNotNull(), 0.0).otherwise(
        F.greatest(drift_bound, gap_move)
    )
    return (
        hourly_prices.withColumns(
            {
                "before": F.max(observed).over(preceding),
                "after": F.min(observed).over(following),
            }
        )
        .withColumn("nearest", F.coalesce(observed, "before", "after"))
        .select(
            "hour",
            F.col("nearest.price").alias("market_price"),
            uncertainty.alias("doubt"),
        )
        .fillna({"doubt": float("inf")})
    )


def with_premium(quotes: DataFrame, market: str = MARKET_INSTRUMENT) -> DataFrame:
    """Add `quote_date`, the `hourly_market_prices` columns, and log `premium` and `spread`."""
    ratios = {
        "premium": F.try_divide("sell", F.coalesce("market_price", F.lit(1.0))),
        "spread": F.try_divide("sell", "buy"),
    }
    return (
        quotes.withColumns({"hour": hour_number("ts"), "quote_date": quote_date()})
        .join(materialize(hourly_market_prices(quotes, market)), "hour", "left")
        .withColumns(
            {
                n: F.when(is_tradable_quote(), F.log(ratio))
                for n, ratio in ratios.items()
            }
        )
    )


def summarise_days(priced_quotes: DataFrame) -> DataFrame:
    """Aggregate premium, spread and unchanged-price run statistics per instrument and day.

    `days_still` counts consecutive days that repeat the previous day's price. `spell_days` and
    `missed_move` cover the whole run, so all of a stuck run is flagged, not just its end.
    """
    window = daily_window()
    is_unchanged = F.coalesce(
        F.col("only_price") == F.lag("only_price").over(window), F.lit(False)
    )
    run_start = F.max(F.when(~F.col("still"), F.struct("day_no", "day_premium"))).over(
        window
    )
    rolling_median = F.percentile("day_premium", 0.5).over(window.rowsBetween(-1, 1))
    days_unchanged = F.col("day_no") - F.col("start.day_no")

    def max_over_run(value: Column) -> Column:
        run_max = F.max(value).over(Window.partitionBy(*SERIES_KEY, "start.day_no"))
        return F.when(F.col("still"), run_max).otherwise(0)

    return materialize(
        priced_quotes.where(is_tradable_quote())
        .groupBy(*DAY_KEY)
        .agg(
            _approx_median("premium").alias("day_premium"),
            F.min("spread").alias("day_spread"),
            F.max("doubt").alias("day_doubt"),
            F.when(F.min("sell") == F.max("sell"), F.min("sell")).alias("only_price"),
        )
        .withColumns({"still": is_unchanged, "day_no": F.row_number().over(window)})
        .withColumns({"start": run_start, "lasting_premium": rolling_median})
        .select(
            *DAY_KEY,
            "day_premium",
            "lasting_premium",
            "day_spread",
            "day_doubt",
            days_unchanged.alias("days_still"),
            max_over_run(days_unchanged).alias("spell_days"),
            max_over_run(F.abs(F.expr("day_premium - start.day_premium"))).alias(
                "missed_move"
            ),
        )
    )


def fit_profiles(daily_stats: DataFrame, instruments: DataFrame) -> DataFrame:
    """Estimate each instrument's baseline premium and spread, `scatter` and `pause_chance`.

    `scatter` is the median absolute deviation of the premium. Only days whose market uncertainty
    is close to the minimum in the instrument's history are used.
    """
    instrument_window = Window.partitionBy(*SERIES_KEY)
    median_premium = F.median("day_premium").over(instrument_window)
    instrument_stats = (
        daily_stats.where(F.col("days_still") <= 1)
        .withColumn("least_doubt", F.min("day_doubt").over(instrument_window))
        .where(F.col("day_doubt") <= F.col("least_doubt") + _LEAST_DRIFT)
        .withColumn("usual_premium", median_premium)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.min("usual_premium").alias("usual_premium"),
            _approx_median("day_spread").alias("usual_spread"),
            _approx_median(F.abs(F.col("day_premium") - F.col("usual_premium"))).alias(
                "scatter"
            ),
            F.avg("days_still").alias("pause_chance"),
        )
        .join(instruments.select(*SERIES_KEY, "kind"), SERIES_KEY, "left")
        .fillna({"kind": "unlisted"})
    )
    instrument_stats = materialize(instrument_stats)
    peer_stats = instrument_stats.groupBy("kind").agg(
        _approx_median("scatter").alias("peer_scatter"),
        F.avg("pause_chance").alias("peer_pause_chance"),
    )
    weight = F.col("n_days") / (F.col("n_days") + _PEER_DAYS)
    smoothed = [
        (weight * F.col(name) + (1 - weight) * F.col(f"peer_{name}")).alias(name)
        for name in ("scatter", "pause_chance")
    ]
    with_peers = instrument_stats.join(prepare_for_skew_join(peer_stats), "kind")
    return with_peers.select(*SERIES_KEY, "usual_premium", "usual_spread", *smoothed)


def score_quotes(
    priced_quotes: DataFrame, daily_stats: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each quote with its `expected_sell`, `score` and `anomaly` type (null if normal)."""

    def deviation_score(
        column: str, *baselines: str, min_tolerance: Column | float
    ) -> Column:
        deviations = [F.abs(F.col(column) - F.col(baseline)) for baseline in baselines]
        tolerance = F.greatest(
            _DEVIATION_THRESHOLD * F.col("scatter"), F.lit(min_tolerance)
        )
        return F.array_min(F.array(*deviations)) / tolerance

    unchanged_probability = F.greatest("pause_chance", F.lit(0.05))
    min_drift = _LEAST_DRIFT + F.col("doubt")
    scores = {
        "unpriced": F.when((F.col("buy") > 0) & (F.col("sell") > 0), 0.0).otherwise(
            1.0
        ),
        "crossed": F.when(F.col("buy") > F.col("sell"), F.try_divide("buy", "sell")),
        "mistyped": F.greatest(
            deviation_score(
                "premium", "day_premium", "usual_premium", min_tolerance=_LEAST_TYPO
            ),
            deviation_score(
                "spread", "day_spread", "usual_spread", min_tolerance=_LEAST_TYPO
            ),
        ),
        "stuck": F.least(
            F.col("spell_days") * F.log(_STUCK_PROBABILITY, unchanged_probability),
            F.col("missed_move") / _LEAST_MISSED_MOVE,
        ),
        "drifting": F.least(
            deviation_score("premium", "usual_premium", min_tolerance=min_drift),
            deviation_score(
                "lasting_premium", "usual_premium", min_tolerance=min_drift
            ),
        ),
    }
    days_with_profiles = materialize(daily_stats.join(profiles, SERIES_KEY, "left"))
    return (
        priced_quotes.join(days_with_profiles, DAY_KEY, "left")
        .withColumns(scores)
        .select(
            "seq",
            "instrument",
            "ts",
            "buy",
            "sell",
            (F.col("market_price") * F.exp("usual_premium")).alias("expected_sell"),
            F.greatest(*scores).alias("score"),
            F.coalesce(*[F.when(F.col(name) >= 1, name) for name in scores]).alias(
                "anomaly"
            ),
        )
    )


def detect_quote_anomalies(
    quotes: DataFrame, instruments: DataFrame, market: str = MARKET_INSTRUMENT
) -> DataFrame:
    """Fit a profile for each instrument on `quotes`, then score the same quotes."""
    priced_quotes = with_premium(quotes, market)
    daily_stats = summarise_days(priced_quotes)
    return score_quotes(
        priced_quotes, daily_stats, fit_profiles(daily_stats, instruments)
    )
