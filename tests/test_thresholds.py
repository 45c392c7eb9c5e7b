from itertools import accumulate, groupby
from random import Random

import pytest

from quotemill.operators import crossings
from quotemill.operators.break_even import break_even_times
from quotemill.operators.thresholds import threshold_alerts
from quotemill.sources.parquet import load
from tests.builders import at, quotes
from tests.comparison import tuples


def compute_reference_alerts(quotes_df) -> list[tuple]:
    alerts = []
    sorted_rows = tuples(quotes_df.where("sell > 0"), "instrument", "ts", "seq", "sell")
    for _, instrument_rows in groupby(sorted_rows, lambda row: row[0]):
        anchor, alert_no = next(instrument_rows)[-1], 1
        for instrument, ts, seq, sell in instrument_rows:
            if 200 * abs(sell - anchor) >= anchor:
                pct_change = 100 * (sell - anchor) / anchor
                alerts.append((seq, instrument, ts, sell, anchor, pct_change, alert_no))
                anchor, alert_no = sell, alert_no + 1
    return sorted(alerts)


def test_alerts_when_cumulative_change_meets_or_exceeds_threshold():
    sell_prices = [1000.0, 1003.0, None, 0.0, 1005.0, 1001.0, 999.0]
    quotes_df = quotes(
        *[("A", at(day), None, sell) for day, sell in enumerate(sell_prices)]
    )
    alerts = tuples(threshold_alerts(quotes_df), "alert_no", "anchor_sell", "sell")
    assert alerts == [(1, 1000.0, 1005.0), (2, 1005.0, 999.0)]


@pytest.fixture
def long_series(short_slices, monkeypatch):
    monkeypatch.setattr(crossings, "QUESTIONS_PER_COPY", 20)
    rng = Random(3)
    price_series = {
        "WALK": accumulate(rng.choices([-2, -1, 0, 1, 2], k=600), initial=1000),
        "CLIMB": (1000 + n / 7 for n in range(600)),
        "CALM": (1000 + rng.random() for _ in range(600)),
        "REBOUND": [*range(1600, 1000, -1), 1500],
        "WILD": (rng.choice([1, 997, 1000, 1002, 1004, 1e6]) for _ in range(600)),
    }
    return quotes(
        *[
            (instrument, at(second=2 * n // 3), sell - 0.5, float(sell))
            for instrument, prices in price_series.items()
            for n, sell in enumerate(prices)
        ]
    )


def test_partitioned_alerts_match_sequential_reference(long_series):
    assert tuples(threshold_alerts(long_series)) == compute_reference_alerts(
        long_series
    )


def test_partitioned_break_even_times_match_sequential_reference(long_series):
    deduped = list({row[1:3]: row for row in tuples(long_series)}.values())
    expected = []
    for n, (seq, code, _, _, sell) in enumerate(deduped):
        matches = (
            (ts, buy)
            for _, c, ts, buy, _ in deduped[n + 1 :]
            if c == code and buy >= sell
        )
        expected.append((seq, *next(matches, (None, None))))
    assert (
        tuples(break_even_times(long_series), "seq", "even_ts", "even_buy") == expected
    )


def test_alerts_match_reference_on_sample_data(spark, medium_data):
    quotes_df = load(spark, medium_data, "stored_quotes")
    assert tuples(threshold_alerts(quotes_df)) == compute_reference_alerts(quotes_df)
