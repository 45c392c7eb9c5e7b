"""Generate a full set of synthetic input tables that exercise edge cases.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values are common. The
data is skewed: one instrument, one feed and one channel each account for about a third of their
table. Malformed payloads and strings are intentional.
"""

import csv
import io
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from quotemill.schemas import INPUT_TABLES
from quotemill.sources.csv_logs import LAYOUTS
from tests.builders import arrow_table, at, page

INSTRUMENT_CODES = ["REF"] * 4 + [
    "A",
    "A ",
    "a",
    "",
    "ทอง",
    'B,"1"',
    "BOARD",
    "\U0001f600",
]
PRICES = [
    None,
    0.0,
    -100.0,
    100.0,
    100.0,
    100.25,
    100.5,
    101.0,
    101.0,
    102.0,
    99.75,
    12345678.5,
]
PRICE_TEXTS = [
    "100",
    "1,01",
    " 100.5\n",
    "+2.5",
    "-2.5",
    ".5",
    "5.",
    "1e2",
    "3e9",
] * 3 + [
    None,
    "",
    "nan",
    "1e999",
    "12d",
    "๑๒",
    "1\N{NO-BREAK SPACE}",
    'say "x",\r\ny\nz',
    "1 0",
]
BODIES = [
    None,
    "",
    "[]",
    " [\n] ",
    "null",
    "{}",
    "[1]",
    "[{},null]",
    "[{}] x",
    "[{'a':1}]",
    "[{",
]
STATUSES = [200] * 6 + [None, 204, 399, 400, 404, 500, 503]


def _random_time(rng: Random):
    day = rng.choice([0, 6, 25, 26, 27, 28, 29, 30, 31, 32, 33, 35, 70])
    return at(day, rng.choice([0, 2, 6, 10, 12, 17, 23]), rng.choice([0, 0, 1, 3599]))


def _random_stamp(rng: Random) -> str | None:
    formats = ["%Y%m%d%H%M%S"] * 8 + [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%Y%m%d%H%M",
    ]
    stamp = _random_time(rng).strftime(rng.choice(formats))
    return rng.choice(
        [stamp] * 20 + [None, "", "20240230000000", "20240101240000", stamp + "\n"]
    )


def _random_body(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(BODIES)
    records = []
    for _ in range(rng.randint(1, 3)):
        record = {
            "GoldType": rng.choice([*INSTRUMENT_CODES, None, 7]),
            "Buy": rng.choice([*PRICE_TEXTS, 100, 100.5, True]),
            "Sell": rng.choice([*PRICE_TEXTS, 101, [1, "2"], {"Sell": "1"}]),
            "sell": "1",
            "BuyChange": rng.choice([1, -2.5, "3", None, False]),
            "TimeUpdate": rng.choice(
                [f"{_random_time(rng):%Y-%m-%dT%H:%M:%S}", "2024-01-01", 5]
            ),
        }
        records.append(
            {key: value for key, value in record.items() if rng.random() < 0.9}
        )
    return json.dumps(
        records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_csv_file(rng: Random, file_id: int) -> tuple:
    layout = rng.choice(list(LAYOUTS))
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(LAYOUTS[layout])
    for _ in range(rng.choice([0, 25])):
        values = {
            "instrument": rng.choice([*INSTRUMENT_CODES, "ELEVEN CHAR"]),
            "stamp": _random_stamp(rng),
        }
        fields = [
            values.get(name, rng.choice(PRICE_TEXTS))
            for name in LAYOUTS[layout].values()
        ]
        writer.writerow(
            rng.choice([fields] * 9 + [[], fields[:2], fields * 2, LAYOUTS[layout]])
        )
    path = f"{rng.choice(['', 'a/', 'b/'])}{rng.choice(['x', 'X', 'y z', 'ก'])}.csv"
    content = rng.choice([buffer.getvalue()] * 8 + [None, ""])
    return (
        file_id,
        path,
        layout,
        rng.choice([*INSTRUMENT_CODES, None]),
        at(rng.randrange(3)),
        content,
    )


def _generate_table_rows(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def generate_ids(n: int) -> list[int]:
        return sorted(rng.sample(range(-(2**61), 2**61), n))

    instruments = [
        ("REF", "reference", "bar", "96", "{sell} 5%", True),
        ("A", "dealer", "bar", "96", "", True),
        ("A ", "dealer", "bar", "96", " padded ", True),
        ("", "dealer", "bar", None, None, True),
        ("ทอง", "dealer", "bar", "96", "ทองคำ", False),
        ("\U0001f600", "dealer", "bar", "96", None, True),
        ("BOARD", "board", None, None, None, True),
        ("QUIET", "board", None, None, None, True),
    ]
    channels = [
        f"{n}@{host}.example" for n in "112" for host in ("push", "expired", "down")
    ]
    quotes = [
        (pick(INSTRUMENT_CODES), _random_time(rng), pick(PRICES), pick(PRICES))
        for _ in range(1500)
    ]
    quotes.sort(key=lambda row: row[1].timestamp() + pick([0, 0, 0, 7200, 5e5]))
    quotes += [("COPY", *row[1:]) for row in quotes if row[0] == "A"] + [
        ("ONE", at(), None, None)
    ]
    outbox = [
        (
            n,
            pick(INSTRUMENT_CODES),
            at(pick([1, 2])),
            pick(channels),
            at(pick([6, 7]), 0, pick([-1, 1])),
            "m",
        )
        for n in generate_ids(90)
    ]
    outbox = [(*row[:-1], "ท" * (1000 + min(n % 4, 1))) for n, row in enumerate(outbox)]
    deliveries = [
        (pick(outbox), pick([-601, -600, 0, 5, 600, 601, 9e5])) for _ in range(120)
    ]
    mart_keys = sorted(
        {(pick(INSTRUMENT_CODES), at(rng.randrange(24, 37)).date()) for _ in range(60)}
    )
    integer_prices = [0, 100, 101, -3]
    return {
        "instruments": instruments,
        "stored_quotes": [
            (n, *row) for n, row in zip(generate_ids(len(quotes)), quotes)
        ],
        "raw_quotes": [
            (
                pick([*INSTRUMENT_CODES, None, "ELEVEN CHAR"]),
                pick(PRICE_TEXTS),
                pick(PRICE_TEXTS),
            )
            + (_random_stamp(rng), at(40, rng.randrange(5)))
            for _ in range(900)
        ],
        "feed_polls": [
            (
                n,
                pick([1, 1, 2, 3, -4, 5]),
                "u",
                _random_time(rng),
                pick(STATUSES),
                _random_body(rng),
            )
            for n in generate_ids(500)
        ],
        "page_fetches": [
            (
                n,
                "u",
                pick(INSTRUMENT_CODES),
                _random_time(rng),
                rng.choices(STATUSES[5:], k=pick([0, 2, 8])),
            )
            + (pick([None, "", page("1,01.9", "100"), page("x", "1")]),)
            for n in generate_ids(60)
        ],
        "csv_files": [_random_csv_file(rng, n) for n in generate_ids(60)],
        "legacy_quotes": [
            (
                n,
                pick(INSTRUMENT_CODES),
                _random_time(rng),
                pick(integer_prices),
                pick(integer_prices),
            )
            for n in generate_ids(600)
        ],
        "stored_mart": [
            (n, *key, *rng.choices(PRICES, k=6), at(40))
            for n, key in zip(generate_ids(len(mart_keys)), mart_keys)
        ],
        "subscriptions": [
            (
                pick([1, 2, 3]),
                pick(INSTRUMENT_CODES),
                pick(["personal", "group"]),
                pick(channels),
            )
            + (pick([True, True, False, None]),)
            for _ in range(150)
        ],
        "alert_outbox": outbox + outbox[:20],
        "delivery_log": [
            (
                n,
                pick([alert[0]] * 9 + [0]),
                at(0, 0, (alert[4] - at()).total_seconds() + delay),
            )
            + (pick([200, 200, 202, None]), None)
            for n, (alert, delay) in zip(generate_ids(len(deliveries)), deliveries)
        ],
        "history_requests": [
            (
                n,
                pick([*INSTRUMENT_CODES, None, "?"]),
                pick([_random_time(rng).date(), None]),
                _random_time(rng),
            )
            for n in generate_ids(200)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    for name, rows in _generate_table_rows(Random(seed)).items():
        pq.write_table(
            arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)
