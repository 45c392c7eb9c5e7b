"""Tests for prefiltering, which compares a load only with the stored rows it could match."""

import pytest

from quotemill.jobs import alerts, load
from quotemill.operators import rows
from tests.builders import at, quotes
from tests.comparison import tuples


@pytest.mark.parametrize("n_words, most", [(1, 20_000), (rows.SCREEN_WORDS, 210)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most
):
    monkeypatch.setattr(rows, "SCREEN_WORDS", n_words)
    stored_df = spark.range(20_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    candidates = rows.bloom_prefilter(
        stored_df, stored_df.where("id % 100 = 0"), ["key"]
    ).collect()
    assert {row.id for row in candidates} >= set(range(0, 20_000, 100)) and len(
        candidates
    ) <= most


def test_finds_latest_quotes_without_sorting_full_history(warehouse, monkeypatch):
    input_counts = []
    original_latest_by_time = alerts.latest_by_time
    monkeypatch.setattr(
        alerts,
        "latest_by_time",
        lambda df: input_counts.append(df.count()) or original_latest_by_time(df),
    )
    history = [("A", at(day), 1.0, float(day)) for day in (*range(12), 20)]
    warehouse.ensure_table("quotes").append(quotes(*history, ("B", at(), 1.0, 5.0)))
    latest = tuples(alerts.newest_quotes(warehouse), "instrument", "sell")
    assert latest == [("A", 11), ("A", 20), ("B", 5)] and input_counts == [3]
