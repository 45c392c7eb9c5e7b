"""Tests for model accuracy on held-out data and for target leakage."""

from collections import Counter
from math import exp, isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.models import anomalies, clusters, forecast, price_change
from quotemill.plans.learning import TRAIN_BEFORE, model_errors
from quotemill.sources.parquet import load
from tests.builders import at, instruments, quotes, table
from tests.comparison import assert_same_rows, tuples


@pytest.fixture(scope="module")
def history(spark, small_data):
    return load(spark, small_data, "stored_quotes")


def randomize_prices_from(history, cutoff_ts):
    """Add pseudo-random noise to sell prices at or after `cutoff_ts`."""
    noise = 1 + F.pmod(F.hash("seq"), 1000) / 10_000
    factor = F.when(F.col("ts") >= cutoff_ts, noise).otherwise(1)
    return history.withColumn("sell", F.col("sell") * factor)


def test_both_models_beat_their_baselines(spark, medium_data):
    errors = tuples(model_errors(spark, medium_data))
    assert len(errors) == 2
    for model, n_rows, error, baseline_error in errors:
        assert n_rows > 1000
        assert error < 0.8 * baseline_error, model


def test_forecasts_are_independent_of_same_day_prices_and_partitioning(history):
    def forecast_through_cutoff(df):
        forecasts = forecast.forecast_daily_price(df, TRAIN_BEFORE).drop("actual")
        return tuples(forecasts.where(F.col("quote_date") <= at(35).date()))

    expected = forecast_through_cutoff(history)
    assert expected and all(isfinite(row[-1]) and row[-1] > 0 for row in expected)
    assert (
        forecast_through_cutoff(randomize_prices_from(history, at(35)).repartition(5))
        == expected
    )


@pytest.mark.parametrize("first_day", [25, 31])
def test_forecast_falls_back_to_baseline_with_insufficient_training_data(first_day):
    daily_quotes = quotes(
        *[("A", at(day), None, 100.0 + day % 3) for day in range(first_day, 34)]
    )
    forecasts = tuples(forecast.forecast_daily_price(daily_quotes, TRAIN_BEFORE))
    assert forecasts and all(
        baseline == predicted for *_, baseline, predicted in forecasts
    )


def test_forecast_predicts_large_moves_and_is_robust_to_outliers():
    """Use a synthetic series that moves up to 8% at each close and has a few 10x outlier days."""
    rng, price, rows = Random(1), 100.0, []
    for day in range(-200, 60):
        close, typo_factor = price * exp(rng.uniform(-0.08, 0.08)), (
            10 if day % 40 == 20 else 1
        )
        rows += [
            ("A", at(day, n), None, typo_factor * x)
            for n, x in enumerate([price, price, close])
        ]
        price = close
    forecasts = tuples(forecast.forecast_daily_price(quotes(*rows), TRAIN_BEFORE))
    assert (
        max(abs(actual / baseline - 1) for *_, actual, baseline, _ in forecasts) > 0.05
    )
    assert all(
        abs(predicted / actual - 1) < 0.002 for *_, actual, _, predicted in forecasts
    )


def test_price_change_probabilities_have_no_target_leakage(history):
    (cutoff_ts,) = tuples(
        history.dropna().where(F.col("ts") >= at(35)).agg(F.min("ts"))
    )[0]

    def predict_through_cutoff(df):
        _, predictions = price_change.predict_price_change(df, TRAIN_BEFORE)
        return predictions.where(F.col("ts") <= cutoff_ts).drop("changed")

    assert_same_rows(
        predict_through_cutoff(randomize_prices_from(history, cutoff_ts)),
        predict_through_cutoff(history),
    )


def test_unseen_instrument_gets_a_probability(history):
    unseen_quotes = quotes(("NEW", at(40), 1.0, 2.0), ("NEW", at(900), 1.0, 3.0))
    _, predictions = price_change.predict_price_change(
        history.union(unseen_quotes), TRAIN_BEFORE
    )
    assert predictions.where("instrument = 'NEW'").count() == 1
    assert all(0 <= value <= 1 for (value,) in tuples(predictions, "probability"))


def test_clusters_converge_and_explain_most_of_the_variance(spark, medium_data):
    clustered = clusters.cluster_instruments(
        load(spark, medium_data, "stored_quotes")
    ).toPandas()
    points = clustered[list(clusters.BEHAVIOUR_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = clustered["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "values", [[1.0] * 5, [1.0, 2.0], [1.0] * 300 + [1.001, 1.002, 9.0]]
)
def test_each_distinct_point_gets_its_own_cluster_when_k_is_large_enough(values):
    points = table("x double, constant double", [(value, 0.1) for value in values])
    cluster_ids = (
        clusters.with_clusters(points, ["x", "constant"], 4)
        .select("cluster")
        .distinct()
    )
    assert cluster_ids.count() == len(set(values))


def test_clustering_raises_when_unexplained_variance_exceeds_limit(monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_STARTS", 2)
    points = table("x double", [(float(n),) for n in range(8)])
    with pytest.raises(ValueError, match="at most 10%"):
        clusters.with_clusters(points, ["x"], 2, max_unexplained=0.1)


@pytest.mark.parametrize(
    "outage", [range(20, 30), range(40)], ids=["ten days", "throughout"]
)
def test_detects_mistyped_price_during_reference_feed_outage(outage):
    """Use a synthetic market that rises 0.4% a day, even while the reference feed is down."""
    rows = []
    for step in range(40 * 8):
        day = step // 8
        market_price = 30_000 * exp(0.0005 * step)
        sell = market_price * (10.2 if step == 27 * 8 else 1.02)
        rows.append(("A", at(hour=3 * step), 0.99 * sell, sell))
        if day not in outage:
            rows.append(("REF", at(hour=3 * step), 0.99 * market_price, market_price))
    scored = anomalies.detect_quote_anomalies(quotes(*rows), instruments("A", "REF"))
    assert tuples(scored.dropna(subset="anomaly"), "ts", "anomaly") == [
        (at(27), "mistyped")
    ]


def test_detects_injected_anomalies_with_few_false_positives():
    """Use a synthetic market with no dealer updates on Sundays and one anomaly type per faulty dealer."""
    rng = Random(4)
    market_price = 30_000.0
    prices = {}
    rows = []
    labels = []
    for step in range(60 * 8):
        day, hour = divmod(step * 3, 24)
        market_price *= exp(rng.gauss(0.0003, 0.003))
        for code in ("REF", "SOUND", "TYPOS", "CROSSED", "STUCK", "DRIFTING"):
            is_stuck = code == "STUCK" and 38 <= day < 50
            is_drifting = code == "DRIFTING" and day >= 49
            if code == "REF" or not (day % 7 == 6 or is_stuck):
                prices[code] = round(
                    market_price * rng.gauss(1.07 if is_drifting else 1.02, 0.0005), -1
                )
            buy, sell, label = prices[code] - 100, prices[code], None
            if code == "TYPOS" and step % 37 == 0:
                sell, label = sell * 10, "mistyped"
            if code == "CROSSED" and step % 41 == 0:
                buy, label = sell + 10, "crossed"
            rows.append((code, at(day, hour), buy, sell))
            labels.append("stuck" if is_stuck else "drifting" if is_drifting else label)
    scored = anomalies.detect_quote_anomalies(quotes(*rows), instruments(*prices))
    predictions = tuples(scored, "seq", "anomaly", "score")
    assert all(
        (score >= 1) == (anomaly is not None) for _, anomaly, score in predictions
    )
    hits = Counter(
        label for label, (_, anomaly, _) in zip(labels, predictions) if label == anomaly
    )
    recall = {label: hits[label] / n for label, n in Counter(labels).items()}
    assert recall[None] >= 0.995
    assert recall["mistyped"] == recall["crossed"] == 1
    assert recall["drifting"] >= 0.8
    assert recall["stuck"] >= 0.9
