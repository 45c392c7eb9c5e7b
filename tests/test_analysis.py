"""Tests for hand-calculated metrics, connected components, and sketch error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pytest import approx

from quotemill.operators import mart, sketches
from quotemill.operators.components import connected_components
from quotemill.operators.history import latest_by_arrival, latest_by_time
from quotemill.operators.market import find_mirrored_instruments, reference_correlation
from quotemill.sources.parquet import load
from tests.builders import at, quotes, table
from tests.comparison import tuples


def build_hourly_quotes(instrument: str, prices_by_day: dict[int, list]) -> list[tuple]:
    """Build quote rows spaced one hour apart within each day."""
    return [
        (instrument, at(day, hour), 1.0, sell)
        for day, prices in prices_by_day.items()
        for hour, sell in enumerate(prices)
    ]


def test_daily_mart_handles_gaps_nulls_and_zero_base_price():
    prices = {0: [100, 110, 120, 150], 1: [132, None], 2: [None], 4: [0], 5: [50, 70]}
    metrics = tuples(
        mart.daily_mart(quotes(*build_hourly_quotes("A", prices))),
        "quote_date",
        *mart.MART_METRICS,
    )
    assert [row[1:] for row in metrics] == [
        (115, 120, 100, 150, approx(21.602469), 0),
        (132, 132, 132, 132, 0, 10),
        (0, 0, 0, 0, 0, -100),
        (60, 60, 50, 70, approx(14.142136), 0),
    ]


def test_constant_price_has_exactly_zero_volatility_and_change():
    history = quotes(*build_hourly_quotes("A", {0: [25641.08] * 7, 1: [25641.08] * 11}))
    assert (
        tuples(mart.daily_mart(history), "volatility", "price_change")
        == [(0.0, 0.0)] * 2
    )
    assert set(tuples(mart.rolling_volatility(history), "rolling_stddev")) == {
        (None,),
        (0.0,),
    }


def test_volatility_is_numerically_stable_for_large_prices():
    history = quotes(*build_hourly_quotes("A", {0: [1e12, 1e12 + 1, 1e12 + 2]}))
    assert tuples(mart.daily_mart(history), "volatility") == [(1.0,)]


def test_series_metrics():
    history = quotes(
        *build_hourly_quotes("A", {0: [10, 20, 30, 40, 50, 80], 1: [10, 20], 2: [120]})
    )
    assert [row[2:] for row in tuples(mart.series_metrics(history))] == [
        approx((38.333333, 35, 53.666667, 19.416559)),
        (15, 15, 100, 0),
        (120, 120, 0, 0),
    ]


def test_latest_by_time_differs_from_latest_by_arrival_for_late_data():
    history = quotes(*[("A", at(0, hour), 1.0, 1.0) for hour in (10, 12, 11)])
    assert tuples(latest_by_time(history), "place", "seq") == [(1, 2), (2, 3)]
    by_arrival = tuples(latest_by_arrival(history), "place", "seq", "seconds_behind")
    assert by_arrival == [(1, 3, 3600), (2, 2, 0)]


def test_constant_instrument_has_zero_beta_and_null_correlation():
    reference_rows = build_hourly_quotes(
        "REF", {day: [100 + day * day] for day in range(6)}
    )
    constant_rows = build_hourly_quotes("FLAT", {day: [5] for day in range(6)})
    assert tuples(reference_correlation(quotes(*reference_rows, *constant_rows))) == [
        ("FLAT", 5, None, 0.0)
    ]


def test_connected_components_on_long_chain_and_sparse_graph():
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(220)]
    components = defaultdict(set)
    for edge in edges:
        merged = components[edge[0]] | components[edge[1]] | set(edge)
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )
    assert tuples(connected_components(table("a int, b int", edges))) == expected


def test_mirror_matching_is_transitive_and_requires_same_day_and_hours():
    varied = [2, 3, 4, 5]
    other_varied = [6, 7, 8, 9]
    low_variation = [2, 2, 3, 4]
    history = quotes(
        *build_hourly_quotes("C", {0: varied}) * 2,
        *build_hourly_quotes("B", {0: varied, 1: other_varied}),
        *build_hourly_quotes("A", {1: other_varied, 2: low_variation}),
        *build_hourly_quotes("DULL", {2: low_variation}),
        *build_hourly_quotes("LATER", {0: [None, *varied], 3: varied}),
    )
    mirrored = [(code, "A", 3) for code in "ABC"]
    singletons = [(code, code, 1) for code in ("DULL", "LATER")]
    assert tuples(find_mirrored_instruments(history)) == mirrored + singletons


def test_quantile_rank_error_is_within_one_percent(spark, medium_data):
    history = load(spark, medium_data, "stored_quotes")
    groups = defaultdict(list)
    for sell, instrument, ts in tuples(
        history.dropna(subset="sell"), "sell", "instrument", "ts"
    ):
        groups[instrument, ts.date().replace(day=1)].append(sell)
    quantile_rows = tuples(sketches.approx_price_quantiles(history.repartition(7)))
    assert len(quantile_rows) == len(groups)
    for instrument, month, n_sells, *values in quantile_rows:
        group = groups[instrument, month]
        assert n_sells == len(group)
        for probability, value in zip(sketches.QUANTILES.values(), values):
            ranks = range(bisect_left(group, value) + 1, bisect_right(group, value) + 1)
            assert any(
                abs(rank - probability * n_sells) <= 0.01 * n_sells + 1
                for rank in ranks
            )
