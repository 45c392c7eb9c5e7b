"""Tests for streaming watermarks, timeouts and windows across restarts, using synthetic input."""

from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.session import get_shared_dir
from quotemill.sinks.table import Table, TableSpec
from quotemill.streaming.dedup import stream_dedup_bounded
from tests.builders import at, table
from tests.comparison import tuples
from tests.stops import unreadable

YEAR_1900 = at(-45290)
FIRST_DAYS = [
    pytest.param(0, id="2024"),
    pytest.param(-45290, id="1900", marks=pytest.mark.slow),
]


def raw_quote_batch(ingest_hour: float, *rows: tuple) -> tuple[str, list]:
    """Build a raw quote batch from (instrument, ts, buy) tuples ingested at the given hour."""
    records = [
        (code, buy, None, f"{ts:%Y%m%d%H%M%S}", at(0, ingest_hour))
        for code, ts, buy in rows
    ]
    return schemas.RAW_QUOTES, records


def quote_batch(*rows: tuple) -> tuple[str, list]:
    """Build a quote batch from (seq, instrument, ts, sell) tuples."""
    return schemas.QUOTES, [(seq, code, ts, None, sell) for seq, code, ts, sell in rows]


def test_dedup_state_is_bounded_and_on_time_rows_skip_lookup(
    spark, tmp_path, warehouse
):
    source = Table(spark, str(tmp_path / "inbox"), TableSpec(schemas.RAW_QUOTES))
    source.append(table(*raw_quote_batch(0, ("wrong clock", at(9000), "1"))))
    initial_temp_dirs = set(Path(get_shared_dir(spark)).glob("step-*"))
    query = stream_dedup_bounded(
        source.read_stream(), warehouse, memory_seconds=5400
    ).start()
    try:
        query.processAllAvailable()
        for hour in range(1, 9):
            rows = [
                (code, at(0, hour - age), "1") for code in "ABC" for age in (0, 0, 1)
            ]
            with unreadable(Path(warehouse.root).glob("first_seen/*/*/*.parquet")):
                source.append(table(*raw_quote_batch(hour, *rows)))
                while (
                    sum(progress.numInputRows > 0 for progress in query.recentProgress)
                    <= hour
                ):
                    query.processAllAvailable()
    finally:
        query.stop()
    state_sizes = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert (
        max(state_sizes)
        <= 1 + 3 * 3
        < warehouse.ensure_table("first_seen").read().count()
        == 1 + 3 * 9
    )
    assert set(Path(get_shared_dir(spark)).glob("step-*")) <= initial_temp_dirs
