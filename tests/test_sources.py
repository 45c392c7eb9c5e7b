"""Tests for feed, CSV log and HTML sources. Malformed payloads and markup cases are synthetic."""

import csv
import io
import json
import re
from html.parser import HTMLParser
from random import Random

import pytest

from quotemill import schemas
from quotemill.plans.collection import scrape_page_prices
from quotemill.sources import csv_lines, feeds
from quotemill.sources.csv_logs import (
    LAYOUTS,
    QUOTE_COLUMNS,
    CsvFolder,
    list_csv_files,
    read_csv_folder,
    read_quote_csv,
)
from quotemill.sources.pages import extract_html_quotes
from quotemill.sources.parquet import load, read_with_schema_check
from tests.builders import at, payload, polls, table
from tests.comparison import tuples

MALFORMED_BODIES = [
    "",
    "null",
    '{"GoldType":"A"}',
    '[{"GoldType":"A"}',
    '[{"GoldType":"A"}]]',
    '[{"GoldType":"A"}][{}]',
    '[{"GoldType":"A"}],[{}]',
    '[{"GoldType":"A"}],[]]} junk',
    '[{"GoldType":"A"},]',
    '[{1.5:"A"}]',
    '[{"Buy":1.}]',
    '[{"Buy":-}]',
    '[{"GoldType":"A"},null]',
    '[{"GoldType":"A"},"B"]',
    '[[{"GoldType":"A"}]]',
    "[{'GoldType':'A'}]",
    '[{"Buy":NaN}]',
    '[{"Buy":01}]',
    '[{"Buy":"\\x"}]',
]


def test_each_malformed_payload_yields_one_corrupt_record():
    bodies = [*MALFORMED_BODIES, None, " [ ] "]
    records_df = feeds.read_snapshots(polls(*[(1, at(), 200, body) for body in bodies]))
    expected = [(n + 1, -1, True, None) for n in range(len(MALFORMED_BODIES))]
    assert tuples(records_df, "poll_id", "item_no", "corrupt", "gold_type") == expected


def test_text_fields_are_preserved_and_numeric_fields_require_json_numbers():
    first = {"GoldType": " ก\n", "Buy": 12.0, "Sell": {"a": [1, "2"]}, "BuyChange": "3"}
    second = {"goldtype": "x", "Branch": {"Sell": "1"}, "Buy": True, "BuyChange": -2}
    body = json.dumps([first, second], indent=2)
    records_df = feeds.read_snapshots(polls((1, at(), 200, body), (1, at(), 500, body)))
    assert tuples(records_df, "item_no", "gold_type", "buy", "sell", "buy_change") == [
        (0, " ก\n", "12.0", '{"a":[1,"2"]}', None),
        (1, None, "true", None, -2.0),
    ]


@pytest.mark.parametrize(
    "reader",
    ["read_snapshots", "project_raw", "project_raw_with_defaults", "latest_snapshot"],
)
def test_numeric_literals_are_preserved_verbatim(reader):
    numbers = [
        "28460.50",
        "12345678.5",
        "1e999",
        "-0",
        "1E+2",
        "0.1234567890123456789012345",
    ]
    pairs = [(number, f'{{"Buy":[{number},"1.50"]}}') for number in numbers]
    objects = [
        rf'{{"GoldType": "\": 1.50,\\", "Buy" : {b} , "Sell":{s}}}' for b, s in pairs
    ]
    records_df = getattr(feeds, reader)(polls((1, at(), 200, f"[{','.join(objects)}]")))
    records_df = records_df.withColumnRenamed("gold_type", "instrument")
    expected = [(n, '": 1.50,\\', *pair) for n, pair in enumerate(pairs)]
    assert tuples(records_df, "item_no", "instrument", "buy", "sell") == expected


def test_missing_price_defaults_to_zero_and_explicit_null_is_preserved():
    records_df = feeds.project_raw_with_defaults(
        polls((1, at(), 200, payload(("A", None))))
    )
    assert tuples(records_df, "buy", "sell") == [(None, "0")]


def test_latest_snapshot_ignores_newer_empty_or_failed_polls():
    polls_df = polls(
        (1, at(2), 200, payload(("OLD",))),
        (1, at(2), 200, payload(("RETRY",))),
        (1, at(1), 200, payload(("LATE",))),
        (1, at(3), 200, "[]"),
        (1, at(4), 503, payload(("FAILED",))),
    )
    assert tuples(feeds.latest_snapshot(polls_df), "instrument") == [("RETRY",)]


def test_snapshot_timestamp_is_parsed_from_filename(spark, tmp_path):
    (tmp_path / "prices_20240102000000.json").write_text(payload(("A", "1", "2")))
    records_df = feeds.project_raw(
        feeds.read_snapshot_files(spark, str(tmp_path), feed_id=9)
    )
    assert tuples(records_df, "feed_id", "captured_at", "sell") == [(9, at(1), "2")]
    (tmp_path / "undated.json").write_text("[]")
    with pytest.raises(Exception, match="no capture stamp"):
        feeds.read_snapshot_files(spark, str(tmp_path), feed_id=9).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trips_with_stdlib_writer(spark, tmp_path, line_end, quoting):
    rng = Random(5)
    tokens = ['"', ",", "\n", "\r\n", "\r", " ", "\\", "ก", "1"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2 + n % 5)]
        for n in range(400)
    ]
    records.append(['a,"\n' * 30_000, "long"])
    content = io.StringIO()
    writer = csv.writer(content, lineterminator=line_end, quoting=quoting)
    writer.writerows([LAYOUTS["raw"], *records[:9], [], LAYOUTS["raw"], *records[9:]])
    files_df = table(
        schemas.CSV_FILES, [(1, "x.csv", "raw", "UNUSED", at(), content.getvalue())]
    )
    expected = [
        (n, len(record), *[field or None for field in [*record, "", ""][:4]])
        for n, record in enumerate(records, 1)
    ]
    assert (
        tuples(read_quote_csv(files_df), "record_no", "n_fields", *QUOTE_COLUMNS)
        == expected
    )

    (tmp_path / "x.csv").write_bytes(content.getvalue().encode())
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    folder_df = read_csv_folder(CsvFolder(split_session, str(tmp_path), "raw"))
    assert tuples(folder_df, "record_no", "n_fields", *QUOTE_COLUMNS) == expected


@pytest.mark.parametrize(
    ("stray", "closer"),
    [('A,1,5",x', ""), ('A,"1,5,x', ""), ('A,"1,5,x', 'B,1,5",x\n')],
)
def test_unbalanced_quote_does_not_merge_records(
    spark, tmp_path, monkeypatch, stray, closer
):
    """Cover quote characters that are mid-field, unclosed, or closed past the record size limit."""
    monkeypatch.setattr(csv_lines, "MAX_RECORD_BYTES", 5000)
    valid_lines = [f"B,{n},2,20240101000000" for n in range(1000)]
    lines = [
        'A,"two\nlines",2,x',
        *valid_lines[:3],
        stray,
        *valid_lines[3:],
        *closer.split(),
    ]
    (tmp_path / "x.csv").write_text("\n".join([*lines, ""]))
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    records_df = csv_lines.read_records(
        split_session.read.text(str(tmp_path)), lambda s: s != ""
    )
    assert tuples(records_df, "record_no", "text") == list(enumerate(lines, 1))


def test_csv_readers_handle_bom_empty_file_and_missing_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "timestamp,sell_price,buy_price\nt,2,1", encoding="utf-8-sig"
    )
    (tmp_path / "empty.csv").touch()
    for folder, expected in {
        tmp_path: [("BOARD", "1", "2", "t")],
        tmp_path / "gone": [],
    }.items():
        args = spark, str(folder), "scrape", "BOARD"
        for df in (
            read_quote_csv(list_csv_files(*args)),
            read_csv_folder(CsvFolder(*args)),
        ):
            assert tuples(df, *QUOTE_COLUMNS) == expected


def test_schema_check_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("seq").write.parquet(str(tmp_path / "quotes"))
    with pytest.raises(ValueError, match="missing columns: instrument, ts, buy, sell"):
        read_with_schema_check(spark, str(tmp_path / "quotes"), schemas.QUOTES)


SELL_MARKUP = {
    '<span id="ID"> 44,050.75 </span>': 44050,
    "<SPAN class=x Id = 'ID'><b>44</b>,<!-- 9 -->050</SPAN >": 44050,
    '<span title="a > b" hidden id=ID>&nbsp;4&#44;4&#x30;5&comma;0&#160;\n</span>': 44050,
    '<!-- <span id="ID">1</span> --><span id="ID">2</span><span id="ID">3</span>': 2,
    "<script>a='<!--<span id=ID>1</span>'</script><span id=ID>2</span>": 2,
    "<!-- <script> --> a < b <span id=ID>2</span><script></script>": 2,
    "<a title='<span id=ID>1</span><!--'><span class=box><span id=ID>-2.9</span></span>": -2,
    "<p>" + "<b>filler</b> " * 40_000 + "<span id=ID>2</span>": 2,
    '<span id="ID2">1</span><span data-id="ID">1</span><div id="ID">1</div>': "missing",
    '<span title=" id=ID ">1</span><spanner id="ID">1</spanner><span id=" ID">1</span>': "missing",
    '<span id="lblblsell">1</span>': "missing",
    '<span id="ID"><span>44</span>,050</span>': "nested",
    '<span id="ID">closed</span>': "not_a_number",
    '<span id="ID"></span>': "not_a_number",
    '<span id="ID">&lt;b&gt;1</span>': "not_a_number",
    '<span id="ID">&#38;#49;</span>': "not_a_number",
    '<span id="ID">2147483648</span>': "not_a_number",
}


def test_price_extraction_handles_markup_edge_cases():
    pages = [
        "<span id=lblBLBuy>1</span>" + m.replace("ID", "lblBLSell") for m in SELL_MARKUP
    ]
    fetches = [(n, "u", "A", at(), [], html) for n, html in enumerate([*pages, None])]
    extracted_df = extract_html_quotes(table(schemas.PAGE_FETCHES, fetches))
    outcomes = tuples(
        extracted_df, "fetch_id", "sell_price", "buy_price", "reject_reason"
    )
    assert outcomes == [
        (n, None, None, outcome) if isinstance(outcome, str) else (n, outcome, 1, None)
        for n, outcome in enumerate([*SELL_MARKUP.values(), "missing"])
    ]


class SpanReader(HTMLParser):
    def __init__(self, html: str | None, span_id: str):
        super().__init__()
        self.span_id = span_id
        self.text = None
        self.inside = False
        self.nested = False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        self.nested |= tag == "span" and self.inside
        if (
            tag == "span"
            and self.text is None
            and dict(attrs).get("id") == self.span_id
        ):
            self.text, self.inside = "", True

    def handle_endtag(self, tag):
        self.inside &= tag != "span"

    def handle_data(self, data):
        if self.inside:
            self.text += data


def parsed_outcome(html: str | None) -> tuple:
    spans = [SpanReader(html, span_id) for span_id in ("lblBLSell", "lblBLBuy")]
    if any(span.text is None for span in spans):
        return None, None, "missing"
    if any(span.nested for span in spans):
        return None, None, "nested"
    numbers = [span.text.replace(",", "").strip() for span in spans]
    if all(
        re.fullmatch(r"[-+]?[0-9]+\.?[0-9]*", n) and abs(float(n)) < 2**31
        for n in numbers
    ):
        return *[int(float(number)) for number in numbers], None
    return None, None, "not_a_number"


def test_scraping_sample_pages_inserts_only_new_prices(spark, small_data):
    expected = set()
    fetches_df = load(spark, small_data, "page_fetches")
    for _, _, instrument, ts, statuses, html in tuples(fetches_df):
        terminal = [
            status
            for status in statuses[:6]
            if status not in (None, 500, 502, 503, 504)
        ]
        sell, buy, reject_reason = parsed_outcome(html)
        if terminal and terminal[0] < 400 and not reject_reason:
            expected.add((instrument, ts, sell, buy))
    existing = set(tuples(load(spark, small_data, "legacy_quotes").drop("legacy_id")))
    assert (
        tuples(scrape_page_prices(spark, small_data))
        == sorted(expected - existing)
        != []
    )


def test_extraction_matches_stdlib_html_parser_on_sample_pages(spark, medium_data):
    fetches_df = load(spark, medium_data, "page_fetches")
    expected = [
        (n, *parsed_outcome(html)) for n, html in tuples(fetches_df, "fetch_id", "html")
    ]
    assert tuples(extract_html_quotes(fetches_df).drop("instrument", "ts")) == expected
