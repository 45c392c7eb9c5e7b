"""Forecast each instrument's median sell price one day ahead.

Prices behave like a random walk, so the best predictor is the last close. The baseline, yesterday's
median, lags that by half a day. A regression pooled over all instruments corrects it using three
log ratios from the previous day: the instrument's close to its median, the market's close to its
median, and the instrument's premium over the market to its usual premium, which identifies a dealer
that is lagging the market.

Faulty quotes create outliers in both the features and the returns, but no days are dropped. Each
ratio is soft-clipped with tanh at two scales, so the model learns how much to weight large values,
and the fit minimises the Huber loss, which bounds the influence of any single return.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import quote_date
from quotemill.operators.market import MARKET_INSTRUMENT
from quotemill.operators.mart import daily_window
from quotemill.operators.rows import DAY_KEY, TIME_ORDER
from quotemill.operators.trends import daily_prices, with_previous_day
from quotemill.session import materialize

# Cap on relative errors in reports; larger errors are attributed to faulty quotes.
ERROR_CAP = 0.05
_RATIO_FEATURES = ("drift", "market_drift", "lag")
_IRLS_ITERATIONS = 4
_RIDGE_PENALTY = 1e-4


def build_forecast_examples(
    quotes: DataFrame, market: str = MARKET_INSTRUMENT
) -> DataFrame:
    """Return each day's `actual` price with the previous calendar day's `baseline` and ratios."""
    closes = (
        quotes.where(F.col("sell") > 0)
        .groupBy("instrument", quote_date())
        .agg(F.max_by("sell", F.struct(*TIME_ORDER)).alias("close"))
    )
    drift = F.log("close") - F.log("median_price")
    daily = materialize(
        daily_prices(quotes).join(closes, DAY_KEY).withColumn("drift", drift)
    )
    market_daily = daily.where(F.col("instrument") == market).select(
        "quote_date",
        F.col("median_price").alias("market"),
        F.col("drift").alias("market_drift"),
    )
    median_premium = F.percentile("premium", 0.5).over(
        daily_window().rowsBetween(-6, 0)
    )
    daily_features = (
        daily.join(F.broadcast(market_daily), "quote_date", "left")
        .fillna({"market_drift": 0.0})
        .withColumn("premium", F.log("median_price") - F.log("market"))
        .withColumn("lag", F.coalesce(median_premium - F.col("premium"), F.lit(0.0)))
    )
    return with_previous_day(daily_features, "median_price", *_RATIO_FEATURES).select(
        *DAY_KEY,
        F.col("median_price").alias("actual"),
        F.col("prev_median_price").alias("baseline"),
        *[F.col(f"prev_{name}").alias(name) for name in _RATIO_FEATURES],
    )


def fit_huber(
    examples: DataFrame, features: Sequence[Column], label: Column, huber_delta: float
) -> list[float]:
    """Fit linear model weights by iteratively reweighted least squares (IRLS).

    The loss is quadratic for residuals up to `huber_delta`, and linear beyond. Returns zeros if
    there is no usable training data.
    """
    n = len(features)
    training_df = examples.select(*features, label).toDF(
        *[f"x{i}" for i in range(n + 1)]
    )
    sum_exprs = [f"sum(trust * x{i} * x{j})" for i in range(n) for j in range(n + 1)]
    weights = np.zeros(n)
    for _ in range(_IRLS_ITERATIONS):
        residual = F.col(f"x{n}") - sum(
            float(w) * F.col(f"x{i}") for i, w in enumerate(weights)
        )
        weighted_df = training_df.withColumn(
            "trust", 1 / F.greatest(F.abs(residual), F.lit(huber_delta))
        )
        moments = np.array(
            [value or 0.0 for value in weighted_df.selectExpr(*sum_exprs).first()]
        )
        gram, target = np.hsplit(moments.reshape(n, n + 1), [n])
        if not gram.any():
            break
        weights = np.linalg.solve(
            gram + _RIDGE_PENALTY * gram.trace() * np.eye(n), target
        ).ravel()
    # Floating-point sums vary slightly with partitioning; round to keep forecasts deterministic.
    return weights.round(4).tolist()


def forecast_daily_price(
    quotes: DataFrame,
    train_before: date,
    market: str = MARKET_INSTRUMENT,
    scales: Sequence[float] = (0.03, 0.3),
    huber_delta: float = 0.001,
) -> DataFrame:
    """Train on days before `train_before` and return a `forecast` for each day from then on.

    `scales` are the log ratios at which the soft-clipped features saturate.
    """
    examples = materialize(build_forecast_examples(quotes, market))
    is_training = F.col("quote_date") < train_before
    features = [
        scale * F.tanh(F.col(name) / scale)
        for name in _RATIO_FEATURES
        for scale in scales
    ]
    log_return = F.log("actual") - F.log("baseline")
    weights = fit_huber(examples.where(is_training), features, log_return, huber_delta)
    predicted_return = sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    forecast = (F.col("baseline") * F.exp(predicted_return)).alias("forecast")
    return examples.where(~is_training).select(*DAY_KEY, "actual", "baseline", forecast)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean capped relative error of the forecasts and the baseline."""

    def mean_error(column: str) -> Column:
        error = F.abs(F.col(column) - F.col("actual")) / F.col("actual")
        return F.avg(F.least(error, F.lit(ERROR_CAP)))

    return forecasts.agg(
        F.count("*").alias("n_rows"),
        mean_error("forecast").alias("model_error"),
        mean_error("baseline").alias("baseline_error"),
    )
