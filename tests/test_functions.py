"""Tests for column functions. The malformed input strings are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from quotemill.functions import messages, names, prices, times
from tests.builders import at, table, texts
from tests.comparison import tuples


def apply_to_cases(column_fn, cases: dict) -> dict:
    return dict(tuples(texts(cases).select("text", column_fn(F.col("text")))))


def test_parse_price_accepts_only_finite_ascii_decimals():
    valid = {
        "43,160.52": 43160.52,
        " 12\n": 12,
        "1,2,3": 123,
        "1e3": 1000,
        "5.": 5,
        "-.5": -0.5,
    }
    invalid = [
        None,
        "",
        "n/a",
        "nan",
        "inf",
        "1e999",
        "12d",
        "0x1p3",
        "1_000",
        "๑๒",
        "1 2",
        ".",
    ]
    invalid += ["\N{NO-BREAK SPACE}1", "\x001", "1e", "9" * 50_000 + "x"]
    cases = valid | dict.fromkeys(invalid)
    assert apply_to_cases(prices.parse_price, cases) == cases


@pytest.mark.parametrize(
    "convert, expected",
    [
        (prices.truncate_price, [43160, 2, -2, 2**31 - 1, -(2**31), None]),
        (prices.round_price, [43161, 3, -3, None, -(2**31), None]),
    ],
)
def test_converts_prices_to_integers(convert, expected):
    cases = ["43,160.52", "2.5", "-2.5", "2147483647.5", "-2147483648.4", "1e300"]
    actual = apply_to_cases(lambda text: convert(prices.parse_price(text)), cases)
    assert actual == dict(zip(cases, expected))


def test_parse_stamp_accepts_only_valid_timestamps():
    valid = {"20240101000005": at(second=5), "2024-02-29 01:00:00": at(59, 1)}
    invalid = [
        None,
        "",
        "2024-01-01T00:00:00",
        "20230229000000",
        "20240101240000",
        "202401011636",
    ]
    invalid += [
        "20240101000060",
        "00000101000000",
        "20240101000000\n",
        "๒๐๒๔๐๑๐๑๐๐๐๐๐๐",
    ]
    cases = valid | dict.fromkeys(invalid)
    assert (
        apply_to_cases(
            lambda text: times.parse_stamp(times.normalize_stamp(text)), cases
        )
        == cases
    )


def test_feed_timestamps_are_parsed_strictly_as_local_time():
    cases = {
        "2024-01-01T07:00:00": at(),
        "2024-1-1T7:00:00": None,
        "2024-02-30T07:00:00": None,
    }
    assert apply_to_cases(times.parse_local_time, cases) == cases


def test_alerts_use_local_time_and_mart_date_uses_utc():
    result = table("ts timestamp", [(at(0, 17, 1),)]).select(
        times.format_local_time(), times.quote_date()
    )
    assert tuples(result) == [("02/01/2024 00:00", date(2024, 1, 1))]


def test_naive_datetime_is_treated_as_utc(spark):
    assert tuples(
        spark.range(1).select(times.timestamp_literal(datetime(2024, 1, 1)))
    ) == [(at(),)]


def test_snapshot_time_requires_exact_timestamp_suffix():
    cases = {
        "x_20240101000000.json": at(),
        "120240101000000.json": None,
        "20240101000000": None,
    }
    assert apply_to_cases(names.snapshot_time, cases) == cases


def test_format_plain_decimal_returns_shortest_form_without_exponent():
    rng = Random(1)
    numbers = [
        0.0,
        31250.0,
        0.1 + 0.2,
        1e7,
        1e-3,
        9.99e-4,
        2e23,
        -1.5e-10,
        2.0**-44,
        1e300,
        1e-300,
    ]
    numbers += [rng.choice([1, -1]) * 10 ** rng.uniform(-12, 15) for _ in range(3000)]
    formatted = table("x double", [(x,) for x in numbers]).select(
        "x", messages.format_plain_decimal("x")
    )
    for number, text in formatted.collect():
        shortest = format(Decimal(repr(number)), "f")
        assert text == (shortest if "." in shortest else f"{shortest}.0")


def test_template_fields_are_substituted_verbatim():
    cases = {"{x} 5%": "{ {x} 5% } 100%"}
    assert (
        apply_to_cases(
            lambda x: messages.fill_template("{{ {x} }} 100%", {"x": x}), cases
        )
        == cases
    )
    with pytest.raises(ValueError, match="unknown template field"):
        messages.fill_template("{y}", {})
