"""Tests for batch job output, crash recovery, and idempotency. All input is synthetic."""

import os
from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.jobs import alerts, collect, legacy, load, maintenance
from quotemill.jobs.progress import make_commit_label
from quotemill.operators.mart import daily_mart
from quotemill.sinks.delivery import mock_sender
from quotemill.sources.csv_logs import LAYOUTS, CsvFolder
from quotemill.sources.feeds import project_raw
from quotemill.sources.transport import Reply, RetryRule, recorded_page, recorded_poll
from tests.builders import at, instruments, page, payload, polls, quotes, table
from tests.comparison import tuples
from tests.stops import run_with_injected_crashes, unreadable


def read_table_rows(warehouse, name: str, *columns: str) -> list[tuple]:
    return tuples(warehouse.ensure_table(name).read(), *columns)


def count_rows_per_commit(target_table) -> list[int]:
    return [
        target_table.read_commits([commit]).count() for commit in target_table.commits()
    ]


def csv_files(*rows: tuple):
    """Build a CSV files DataFrame from (file_id, path, layout, content), with mtimes in ID order."""
    return table(
        schemas.CSV_FILES, [(*row[:3], "BOARD", at(row[0]), row[3]) for row in rows]
    )


def test_later_response_replaces_archived_payload_with_same_name(warehouse):
    def run(responses):
        return collect.fetch_and_land_feeds(
            responses, recorded_poll, warehouse, warehouse
        )

    first_batch = polls(
        (1, at(), 200, " [{}] "), (1, at(8), 200, "[{},{}]"), (1, at(9), 200, "[]")
    )
    assert run_with_injected_crashes(lambda: run(first_batch))[1] == 3
    run(polls((1, at(), 200, '[{"new":1}]'), (1, at(), 500, "[{}]"), first_id=10))
    assert tuples(
        run(first_batch), "name", "poll_id", "body", "n_records", "is_latest"
    ) == [
        ("1/20240101000000.json", 10, '[{"new":1}]', 1, False),
        ("1/20240109000000.json", 2, "[{},{}]", 2, True),
    ]


@pytest.mark.slow
def test_hourly_run_archives_only_new_payloads(warehouse):
    archive = warehouse.ensure_table("feed_archive")
    for hour in range(4):
        responses = polls(
            *[(n, at(0, hour), 200, "[{}]") for n in range(10)], first_id=10 * hour
        )
        collect.fetch_and_land_feeds(responses, recorded_poll, warehouse, warehouse)
    assert count_rows_per_commit(archive) == [10] * 4


@pytest.mark.slow
def test_etl_resumes_partial_batch_then_loads_backlog_in_one_batch(warehouse):
    replies_table, raw_log, quotes_table = map(
        warehouse.ensure_table, ("replies", "raw_log", "quotes")
    )
    batches = [
        polls((1, at(n), 200, payload(("A", "1", "2"))), first_id=n) for n in range(5)
    ]
    commits = [replies_table.append(batch) for batch in batches]
    raw_log.append(
        project_raw(replies_table.read_commits(commits[:2])),
        make_commit_label("replies", commits[1]),
    )
    load.run_etl(instruments("A"), warehouse, "replies")
    assert (
        count_rows_per_commit(raw_log) == count_rows_per_commit(quotes_table) == [2, 3]
    )


@pytest.mark.slow
def test_feeds_and_boards_are_fetched_once_per_run_timestamp(warehouse):
    feeds = table(schemas.FEEDS, [(7, "feed")])
    boards = table(schemas.BOARDS, [("board", "B")])
    bodies = {"feed": "[{}]", "board": page("2", "1")}

    def fake_transport(request, attempt):
        return Reply(200, bodies[request["url"]])

    for hour in (0, 0, 1):
        collect.poll_feeds(feeds, fake_transport, warehouse, warehouse, at(0, hour))
        legacy.scrape_boards(boards, fake_transport, warehouse, at(0, hour))
    expected = [(1, at()), (2, at(0, 1))]
    assert (
        read_table_rows(warehouse, "feed_archive", "poll_id", "captured_at") == expected
    )
    assert read_table_rows(warehouse, "pages", "fetch_id", "fetched_at") == expected
    assert read_table_rows(warehouse, "legacy_quotes", "legacy_id", "ts") == expected


def test_csv_archive_upserts_by_name_and_skips_missing_files(warehouse):
    first_batch = csv_files((1, "a/x.csv", "raw", "old"), (2, "y.csv", "raw", "ก\r\n"))
    second_batch = csv_files((3, "b/x.csv", "raw", ""), (4, "y.csv", "raw", None))
    for files in (first_batch, second_batch, first_batch):
        archived = collect.archive_csv_files(files, warehouse)
    assert tuples(archived) == [("x.csv", 3, "", 0), ("y.csv", 2, "ก\r\n", 5)]
    maintenance.compact_archives(warehouse)
    assert count_rows_per_commit(warehouse.ensure_table("csv_archive")) == [2, 1, 0, 2]


def test_load_raw_log_deduplicates_across_timestamp_formats(warehouse):
    raw_df = table(
        schemas.RAW_QUOTES,
        [
            ("A", "9", "9", "20240102000000", at(5)),
            ("A", "10", "10", "2024-01-02 00:00:00", at(5)),
            ("A", "1", "1", "20240101000000", at(6)),
            *[("A", None, "1", "20240103000000", at(6))] * 2,
        ],
    )
    loaded, _ = run_with_injected_crashes(
        lambda: load.load_raw_log(raw_df, instruments("A"), warehouse)
    )
    assert tuples(loaded, "arrival_no", "ts", "buy") == [
        (1, at(1), 9.0),
        (2, at(), 1.0),
    ]
    assert load.load_raw_log(raw_df, instruments("A"), warehouse).isEmpty()
    assert (
        read_table_rows(warehouse, "rejected_raw", "reject_reason")
        == [("bad_buy",)] * 2
    )


def test_bulk_load_is_atomic(warehouse):
    records = ["A,1,,20240101000000"] * 2
    records += ['A,"1,0",2,20240101000000', "A,1,2,2024-01-01", ",1,2,"]
    header = "GoldType,Buy,Sell,Timestamp,Day,Month,Year,Hour,Minute,Second"
    content = "\n".join([header, *[f"{record},,,,,," for record in records], "A,1"])
    deleted_file_versions = [(2, "b", "clean", content), (3, "b", "clean", None)]
    files = csv_files((1, "a", "clean", content), *deleted_file_versions)
    run_with_injected_crashes(
        lambda: load.bulk_append(files, warehouse, load_id="january")
    )
    load.bulk_append(files, warehouse, load_id="january")
    assert read_table_rows(warehouse, "quotes") == [
        (n, "A", at(), 1.0, None) for n in (1, 2)
    ]
    reasons = [
        reason
        for (reason,) in read_table_rows(warehouse, "rejected_csv", "reject_reason")
    ]
    assert reasons == ["bad_buy", "bad_field_count", "bad_instrument", "bad_stamp"]
    with pytest.raises(ValueError, match="unknown table"):
        load.bulk_append(files, warehouse, table="prices")


def test_files_on_disk_are_sequenced_by_modification_time(spark, warehouse, tmp_path):
    for day, name in enumerate("dbfaec", 1):
        path = tmp_path / f"{name}.csv"
        records = [f"A,1,{day}.{n},2024010{day}000000,,,,,," for n in (1, 2)]
        path.write_text("\n".join([",".join(LAYOUTS["clean"]), *records]))
        os.utime(path, (day, day))
    loaded = load.bulk_append(CsvFolder(spark, str(tmp_path), "clean"), warehouse)
    sell_prices = [sell for _, sell in tuples(loaded, "seq", "sell")]
    assert sell_prices == sorted(sell_prices) and len(sell_prices) == 12


def test_reload_raw_csv_keeps_first_valid_record_per_key(warehouse):
    header = "GoldType,Buy,Sell,Timestamp\n"
    files = csv_files(
        (1, "z", "raw", header + "A,7,7,20240109000000"),
        (
            2,
            "z",
            "raw",
            header + "A,x,1,20240102000000\nA,9,9,2024-01-02 00:00:00,surplus",
        ),
        (
            3,
            "a",
            "raw",
            header + 'A,1,1,20240102000000\n\nA,"1,000",2,20240101000000\nOFF,,,',
        ),
    )
    run_with_injected_crashes(
        lambda: load.reload_raw_csv(files, instruments("A"), warehouse)
    )
    assert read_table_rows(warehouse, "quotes") == [
        (1, "A", at(1), 9, 9),
        (2, "A", at(), 1000, 2),
    ]
    assert read_table_rows(warehouse, "clean_log", "buy") == [("1000.0",), ("9.0",)]
    assert read_table_rows(warehouse, "rejected_csv", "file_id", "record_no") == [
        (2, 1)
    ]


def test_collector_logs_exact_prices_and_stores_integer_prices(warehouse):
    body = payload(
        ("A", "1.5", "2.5"), ("A", "2", "3"), ("A", "7"), ("A", None), ("A", 1, "3e9")
    )
    collect.land_feeds(polls((1, at(), 200, body)), recorded_poll, warehouse)
    run_with_injected_crashes(
        lambda: legacy.collect_feed_prices(instruments("A"), warehouse)
    )
    assert legacy.collect_feed_prices(instruments("A"), warehouse).isEmpty()
    assert read_table_rows(warehouse, "legacy_quotes") == [
        (1, "A", at(), 0, 7),
        (2, "A", at(), 3, 2),
    ]
    assert read_table_rows(warehouse, "feed_log", "sell") == [
        ("0.0",),
        ("2.5",),
        ("3.0",),
    ]
    reasons = read_table_rows(warehouse, "rejected_collected", "reject_reason")
    assert reasons == [("bad_buy",), ("out_of_range",)]


@pytest.mark.slow
def test_scraper_and_restore_insert_only_missing_rows(warehouse):
    pages = [page("2.9", "1"), page("2", "1"), page("3", "1"), page("closed", "1")]
    rows = [(n, "u", "BOARD", at(), [503, 200], html) for n, html in enumerate(pages)]
    fetches = table(schemas.PAGE_FETCHES, rows)
    retry_policy = RetryRule(first_wait_seconds=0)

    def scrape():
        return legacy.scrape_page_prices(
            fetches, recorded_page, warehouse, retry_policy
        )

    run_with_injected_crashes(scrape)
    assert scrape().isEmpty()
    assert len(read_table_rows(warehouse, "pages")) == 4
    assert len(read_table_rows(warehouse, "scrape_log")) == 3
    assert read_table_rows(warehouse, "rejected_pages", "fetch_id") == [(3,)]

    csv_log = "timestamp,sell_price,buy_price\n2024-01-01 00:00:00,3.7,1\n2024-01-01 00:00:00,4.7,1\n"
    for _ in range(2):
        legacy.restore_legacy_from_csv(
            csv_files((1, "x", "scrape", csv_log)), warehouse
        )
    stored_rows = read_table_rows(warehouse, "legacy_quotes", "legacy_id", "sell_price")
    assert stored_rows == [(1, 2), (2, 3), (3, 4)]


def test_route_partitions_can_be_read_independently(spark, warehouse):
    raw_df = table(
        schemas.RAW_QUOTES, [(code, "", None, "x", at()) for code in ("A", "a", "OFF")]
    )
    maintenance.route_raw_log(raw_df, instruments("A"), warehouse)
    (partition_path,) = Path(warehouse.root).glob("routed_quotes/*/route=*")
    assert partition_path.name == "route=dealer"
    assert tuples(spark.read.parquet(str(partition_path))) == [
        ("A", "", None, "x", at())
    ]


def test_clean_and_rejected_rows_are_written_to_separate_partitions(spark, warehouse):
    raw_df = table(
        schemas.RAW_QUOTES, [("A", "1", sell, "20240101000000", at()) for sell in "2x"]
    )
    load.clean_raw_log(raw_df, warehouse)
    for outcome, expected in {"clean": ("2", 2.0), "rejected": ("x", None)}.items():
        partition_path = f"{warehouse.root}/checked_quotes/*/outcome={outcome}"
        assert tuples(spark.read.parquet(partition_path), "raw_sell", "sell") == [
            expected
        ]


def test_alert_reruns_retry_only_failed_deliveries(warehouse, tmp_path):
    history = quotes(("A", at(), 100.0, 110.0), ("A", at(0, 17), 105.0, 110.0))
    subscriptions = table(
        schemas.SUBSCRIPTIONS,
        [
            (1, "A", "personal", "one@push.example", True),
            (1, "A", "group", "team@down.example", True),
            (2, "A", "personal", "alone@push.example", True),
            (2, "A", "group", "team@down.example", None),
        ],
    )
    sent_log = tmp_path / "sent"

    def healthy_sender(alert_id, channel, message):
        with sent_log.open("a") as file:
            file.write(f"{alert_id} {channel}\n")
        return 200

    def run(sender):
        return alerts.run_alerts(
            history, subscriptions, instruments("A"), warehouse, sender, at(1)
        )

    message = "A changed 02/01/2024 00:00\nwas: sell 110.0 buy 100.0\n"
    message += "sell 110.0 down 0.0\nbuy 105.0 up 5.0"
    first_run, _ = run_with_injected_crashes(lambda: run(mock_sender))
    assert tuples(first_run, "channel", "delivered", "message") == [
        ("one@push.example", True, message),
        ("team@down.example", False, message),
    ]
    run(healthy_sender)
    assert tuples(run(healthy_sender), "delivered") == [(True,), (True,)]
    assert sent_log.read_text() == "2 team@down.example\n"
    attempts = read_table_rows(
        warehouse, "delivery_log", "attempt_id", "alert_id", "status"
    )
    # The run after the last injected crash also retries the failed delivery.
    assert attempts == [(1, 1, 200), (2, 2, None), (3, 2, None), (4, 2, 200)]


@pytest.mark.parametrize("job", ["both channels", "any channel", "one channel"])
def test_correction_with_same_timestamp_triggers_separate_alert(warehouse, job):
    channel = "desk@push.example"
    boards = instruments("B", kind="board")
    subscriptions = table(
        schemas.SUBSCRIPTIONS,
        [(1, "B", kind, channel, True) for kind in ("personal", "group")],
    )
    sell_prices = [(at(), 100), (at(9), 101), (at(9), 150)]

    def run_and_check_delivery(new_ids: range, sender) -> bool:
        rows = [
            (n, "B", ts, sell, sell)
            for n, (ts, sell) in enumerate(sell_prices[: new_ids.stop])
        ]
        legacy_df = table(schemas.LEGACY_QUOTES, rows)
        common_args = (warehouse, sender, at(10))
        if job == "one channel":
            result = alerts.run_alerts_one_channel(
                legacy_df, boards, *common_args, channel
            )
            return result.first().outcome == "sent"
        if job == "any channel":
            return (
                alerts.run_alerts_any_channel(legacy_df, subscriptions, *common_args)
                .first()
                .delivered
            )
        warehouse.ensure_table("quotes").append(
            table(schemas.QUOTES, rows[new_ids.start :])
        )
        return (
            alerts.update_alerts(subscriptions, boards, *common_args).first().delivered
        )

    assert run_and_check_delivery(range(2), mock_sender)
    assert not run_and_check_delivery(range(2, 3), lambda *args: 503)
    assert run_and_check_delivery(range(3, 3), mock_sender)
    attempts = read_table_rows(
        warehouse, "delivery_log", "attempt_id", "alert_id", "status"
    )
    assert attempts == [(1, 1, 200), (2, 2, 503), (3, 2, 200)]


def test_price_changes_in_initial_load_trigger_alerts(warehouse):
    args = table(schemas.SUBSCRIPTIONS, []), instruments("A"), warehouse, at()
    alerts.queue_new_changes(*args)
    warehouse.ensure_table("quotes").append(
        quotes(("A", at(), 1.0, 2.0), ("A", at(1), 1.0, 3.0))
    )
    alerts.queue_new_changes(*args)
    assert read_table_rows(warehouse, "price_alerts", "seq", "sell_delta") == [(2, 1.0)]


def test_send_outbox_reads_only_new_and_pending_alerts(warehouse):
    def enqueue_and_send(*new_alerts):
        rows = [
            (n, "A", at(day), f"x@{host}.example", at(), "m")
            for n, day, host in new_alerts
        ]
        warehouse.ensure_table("alert_outbox").append(table(schemas.ALERT_OUTBOX, rows))
        return tuples(
            alerts.send_outbox(warehouse, mock_sender, at()), "alert_id", "ok"
        )

    assert enqueue_and_send((1, 0, "push"), (2, 0, "down")) == [(1, True), (2, False)]
    old_log_files = [*Path(warehouse.root).glob("delivery_log/*/*.parquet")]
    assert enqueue_and_send((3, 0, "push"), (4, 0, "down")) == [(2, False)]
    with unreadable(
        [*old_log_files, *Path(warehouse.root).glob("alert_outbox/*/*/*.parquet")]
    ):
        assert enqueue_and_send((5, 30, "push")) == [(2, False), (5, True)]


@pytest.mark.parametrize(
    "channel, outcome, n_attempts",
    [("", "no_channel", 0), ("desk@expired.example", "failed", 1)],
)
def test_operator_alerts_without_a_working_channel(
    warehouse, channel, outcome, n_attempts
):
    history = table(
        schemas.LEGACY_QUOTES, [(1, "B", at(1), 2, 1), (2, "B", at(), 3, 1)]
    )
    boards = instruments("B", kind="board")
    result = alerts.run_alerts_one_channel(
        history, boards, warehouse, mock_sender, at(), channel
    )
    assert tuples(result, "outcome") == [(outcome,)]
    errors = read_table_rows(warehouse, "delivery_log", "error")
    assert errors == [("HTTP status 401: invalid access token",)] * n_attempts


def test_unreadable_history_fails_job_but_writes_error_responses(warehouse):
    legacy_table = warehouse.ensure_table("legacy_quotes")
    legacy_table.append(table(schemas.LEGACY_QUOTES, [(1, "A", at(), 2, 1)]))
    requests = table(
        schemas.HISTORY_REQUESTS, [(n, "A", at().date(), at()) for n in (1, 2)]
    )
    with unreadable(Path(warehouse.root).rglob("*.parquet")):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            maintenance.answer_history_requests(
                requests, legacy_table.read(), warehouse
            )
    error_body = '{"status":"error","message":"The price history could not be read"}'
    responses = warehouse.ensure_table("history_replies").read()
    assert tuples(responses) == [("A", at().date(), "error", 0, error_body)]
