"""Builders for small test tables. All codes, prices, addresses and payloads are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(day: float = 0, hour: float = 0, second: float = 0) -> datetime:
    """Return the timestamp at the given offset from Monday, 1 January 2024, UTC."""
    return START + timedelta(days=day, hours=hour, seconds=second)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def texts(values: Iterable[str | None]) -> DataFrame:
    return table("id int, text string", enumerate(values))


def quotes(*rows: tuple) -> DataFrame:
    """Quotes of (instrument, ts, buy, sell), arriving in the order given from seq 1."""
    return table(schemas.QUOTES, [(seq, *row) for seq, row in enumerate(rows, 1)])


def instruments(*tracked_codes: str, kind: str = "dealer") -> DataFrame:
    rows = [(code, kind, "bar", "99.99", None, True) for code in tracked_codes]
    return table(
        schemas.INSTRUMENTS, [*rows, ("OFF", "ornament", None, None, None, False)]
    )


def payload(*records: tuple) -> str:
    """Serialize (instrument, buy, sell) tuples as a JSON feed response body."""
    return json.dumps(
        [dict(zip(("GoldType", "Buy", "Sell"), record)) for record in records]
    )


def polls(*rows: tuple, first_id: int = 1) -> DataFrame:
    """Build feed polls from (feed_id, captured_at, status, body) tuples."""
    poll_rows = [
        (n, r[0], "https://feed.example", *r[1:]) for n, r in enumerate(rows, first_id)
    ]
    return table(schemas.FEED_POLLS, poll_rows)


def page(sell: str, buy: str) -> str:
    return f'<p><span id="lblBLSell">{sell}</span><br><span id="lblBLBuy">{buy}</span>'
