"""Streaming tests with synthetic late and duplicate rows, interrupted before each write."""

import pytest

from quotemill import schemas
from quotemill.jobs.alerts import queue_new_changes
from quotemill.jobs.maintenance import repair_quotes
from quotemill.operators.mart import daily_mart
from quotemill.sinks.table import Table
from quotemill.streaming import quotes
from tests.builders import at, instruments, table
from tests.comparison import tuples

ON_TIME = [
    (1, "A", at(0, 10), 1.0, 100.0),
    (2, "A", at(0, 10), 1.0, 50.0),
    (3, "A", at(9), 1.0, 120.0),
]
LATE = [
    (4, "A", at(0, 11), 1.0, 200.0),
    (5, "A", at(9), 1.0, 7.0),
    (6, "A", at(30), 1.0, 60.0),
]


def test_repair_between_load_and_enqueue_does_not_drop_alerts(warehouse):
    def enqueue_alerts():
        channels_df = table(
            "instrument string, channel string", [("A", "one"), ("A", "team")]
        )
        queue_new_changes(channels_df, instruments("A"), warehouse, at())

    def append_quote(seq, sell):
        row = (seq, "A", at(sell), 1.0, sell)
        warehouse.ensure_table("quotes").append(table(schemas.QUOTES, [row]))

    append_quote(1, 101.0)
    enqueue_alerts()
    append_quote(2, 101.0)
    append_quote(3, 151.0)
    repair_quotes(warehouse)
    append_quote(4, 160.0)
    enqueue_alerts()
    changes = tuples(warehouse.ensure_table("price_alerts").read(), "prev_sell", "sell")
    assert changes == [(101, 151), (151, 160)]
    assert warehouse.ensure_table("alert_outbox").read().count() == 4
