"""Queries for ML models, trained on earlier quotes and evaluated on later ones."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import anomalies, clusters, forecast, price_change
from quotemill.operators.mart import union_tagged
from quotemill.sources.parquet import load

TRAIN_BEFORE = date(2024, 2, 1)

_log = logging.getLogger(__name__)


def forecast_daily_price(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast the next day's median sell price and log the model and baseline errors."""
    forecasts = forecast.forecast_daily_price(
        load(spark, data_dir, "stored_quotes"), train_before
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "price forecast: %s",
            forecast.evaluate_forecasts(forecasts).first().asDict(),
        )
    return forecasts


def predict_price_change(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each held-out poll's price change probability; log model and baseline errors."""
    quotes = load(spark, data_dir, "stored_quotes")
    model, predictions = price_change.predict_price_change(quotes, train_before)
    if _log.isEnabledFor(logging.INFO):
        _log.info("change prediction: %s", model.errors(predictions).first().asDict())
    return predictions


def model_errors(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the held-out errors of both predictive models and their baselines."""
    quotes = load(spark, data_dir, "stored_quotes")
    forecasts = forecast.forecast_daily_price(quotes, train_before)
    model, predictions = price_change.predict_price_change(quotes, train_before)
    errors = {
        "daily_price": forecast.evaluate_forecasts(forecasts),
        "price_change": model.errors(predictions),
    }
    return union_tagged(errors, "model")


def cluster_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into four clusters by pricing behaviour."""
    return clusters.cluster_instruments(load(spark, data_dir, "stored_quotes"))


def learn_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores and label quotes that look stuck, crossed, mistyped or drifting."""
    quotes = load(spark, data_dir, "stored_quotes")
    return anomalies.detect_quote_anomalies(
        quotes, load(spark, data_dir, "instruments")
    )
