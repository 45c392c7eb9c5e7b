"""Tests for parking and retrying alerts against a reference model. Messages are synthetic."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from quotemill import schemas
from quotemill.jobs.alerts import send_outbox
from quotemill.jobs.retries import retry_parked_alerts, retry_report
from quotemill.sinks.table import Table
from tests.builders import at, table
from tests.comparison import tuples
from tests.stops import run_with_injected_crashes, unreadable


def enqueue_alerts(warehouse, *alerts: tuple[int, str]) -> None:
    rows = [
        (n, "A", at(second=n), channel, at(), f"message {n}") for n, channel in alerts
    ]
    warehouse.ensure_table("alert_outbox").append(table(schemas.ALERT_OUTBOX, rows))


def make_failing_sender(*failing_ids: int):
    """Build a sender that fails for `failing_ids` (202 if odd, raises if even) and accepts the rest."""

    def sender(alert_id: int, channel: str, message: str) -> int:
        if alert_id in failing_ids and alert_id % 2 == 0:
            raise ConnectionError("made-up outage")
        return (
            200
            if alert_id not in failing_ids and message == f"message {alert_id}"
            else 202
        )

    return sender


def read_logged_attempts(warehouse) -> list[tuple]:
    log = warehouse.ensure_table("delivery_log").read()
    return tuples(log.selectExpr("run_no", "alert_id", "status <=> 200 AS ok"))


def test_retries_match_reference_model_as_new_alerts_arrive(warehouse):
    rng = Random(8)
    pending = defaultdict(list)
    consecutive_failures = defaultdict(int)
    next_run = defaultdict(int)
    expected = []
    for run_no in range(1, 7):
        if run_no in (1, 2, 4):
            alerts = [
                (100 * run_no + n, f"channel {rng.randrange(12)}") for n in range(40)
            ]
            enqueue_alerts(warehouse, *alerts, *alerts[:5])
            for alert_id, channel in alerts:
                pending[channel].append(alert_id)
        failing_ids = [
            n for ids in pending.values() for n in ids if rng.random() < 0.35
        ]
        for channel in [channel for channel in pending if next_run[channel] <= run_no]:
            while pending[channel] and pending[channel][0] not in failing_ids:
                expected.append((run_no, pending[channel].pop(0), True))
                consecutive_failures[channel] = 0
            if pending[channel]:
                expected.append((run_no, pending[channel][0], False))
                consecutive_failures[channel] += 1
                next_run[channel] = run_no + 2 ** (consecutive_failures[channel] - 1)
        assert (
            retry_parked_alerts(warehouse, make_failing_sender(*failing_ids), at())
            == run_no
        )

    assert read_logged_attempts(warehouse) == sorted(expected)
    undelivered = tuples(
        retry_report(warehouse).where("delivered_run IS NULL"), "alert_id", "next_run"
    )
    assert undelivered == sorted(
        (n, next_run[channel]) for channel in pending for n in pending[channel]
    )
    attempt_ids = tuples(warehouse.ensure_table("delivery_log").read(), "attempt_id")
    assert undelivered and len(set(attempt_ids)) == len(expected)


def waves(warehouse) -> list[list[int]]:
    log = warehouse.ensure_table("delivery_log")
    batches = [
        tuples(log.read_commits([commit]), "alert_id") for commit in log.commits()
    ]
    return [[alert_id for (alert_id,) in batch] for batch in batches if batch]


def test_large_backlog_is_sent_in_batches_until_first_failure(warehouse, short_slices):
    enqueue_alerts(warehouse, *[(n, "hot") for n in range(1, 131)], (200, "quiet"))
    retry_parked_alerts(warehouse, make_failing_sender(80), at(), wave_size=40)
    assert waves(warehouse) == [[*range(1, 41), 200], [*range(41, 81)]]
    retry_parked_alerts(warehouse, make_failing_sender(), at(), wave_size=40)
    assert waves(warehouse)[2:] == [[80], [*range(81, 121)], [*range(121, 131)]]


def test_crash_between_batches_does_not_repeat_logged_attempts(warehouse, monkeypatch):
    original_append = Table.append

    def append_or_crash(target_table, df, label=""):
        if label.endswith("wave-1"):
            raise InterruptedError
        return original_append(target_table, df, label)

    enqueue_alerts(
        warehouse,
        *[(n, "sound") for n in range(1, 6)],
        *[(n, "dead") for n in range(6, 10)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_crash)
        retry_parked_alerts(warehouse, make_failing_sender(7), at(), wave_size=2)
    assert retry_parked_alerts(warehouse, make_failing_sender(), at(), wave_size=4) == 1
    assert waves(warehouse) == [[1, 2, 6, 7], [3, 4, 5]]
    undelivered = retry_report(warehouse).where("delivered_run IS NULL")
    assert tuples(undelivered, "alert_id", "n_attempts") == [(7, 1), (8, 0), (9, 0)]


def test_run_with_no_alerts_due_only_advances_schedule(warehouse):
    log = warehouse.ensure_table("delivery_log")
    assert [
        retry_parked_alerts(warehouse, make_failing_sender(), at()) for _ in range(3)
    ] == [1, 2, 3]
    assert len(log.commits()) == 1
    enqueue_alerts(warehouse, (1, "a"), (2, "a"))
    send_outbox(warehouse, make_failing_sender(2), at())
    retry_parked_alerts(warehouse, make_failing_sender(), at())
    assert read_logged_attempts(warehouse)[2:] == [(4, 2, True)]


def test_failing_channel_is_probed_once_per_run_without_scanning_backlog(warehouse):
    enqueue_alerts(warehouse, *[(n, "dead") for n in range(1, 200)])
    retry_parked_alerts(warehouse, make_failing_sender(1), at())
    root = Path(warehouse.root)
    with unreadable(root.glob("*alert*/**/*.parquet")):
        for _ in range(2):
            retry_parked_alerts(
                warehouse, make_failing_sender(1), at(), max_rest_runs=1
            )
    retry_parked_alerts(warehouse, make_failing_sender(), at())
    probes = [(run_no, 1, False) for run_no in (1, 2, 3)]
    assert read_logged_attempts(warehouse) == probes + [
        (4, n, True) for n in range(1, 200)
    ]
    assert warehouse.ensure_table("channel_breakers").read().isEmpty()


def test_crashed_run_resumes_without_resending_or_skipping_alerts(
    warehouse, monkeypatch
):
    enqueue_alerts(warehouse, (1, "a"), (2, "a"), (3, "a"), (4, "b"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("quotemill.sinks.table.Table.replace", lambda *_: 1 / 0)
        retry_parked_alerts(warehouse, make_failing_sender(2), at())
    enqueue_alerts(warehouse, (5, "b"), (4, "b"))
    assert retry_parked_alerts(warehouse, make_failing_sender(), at()) == 1
    assert run_with_injected_crashes(
        lambda: retry_parked_alerts(warehouse, make_failing_sender(), at())
    ) == (2, 3)
    first_run_attempts = [(1, 1, True), (1, 2, False), (1, 4, True)]
    assert read_logged_attempts(warehouse) == first_run_attempts + [
        (2, n, True) for n in (2, 3, 5)
    ]


def test_alerts_delivered_by_another_job_are_not_resent(warehouse):
    enqueue_alerts(warehouse, (1, "a"), (2, "a"), (3, "a"))
    retry_parked_alerts(warehouse, make_failing_sender(1), at())
    send_outbox(warehouse, make_failing_sender(3), at())
    retry_parked_alerts(warehouse, make_failing_sender(), at())
    assert read_logged_attempts(warehouse)[3:] == [(1, 1, False), (2, 3, True)]


def test_new_messages_can_bypass_open_circuit_breaker(warehouse):
    enqueue_alerts(warehouse, (1, "a"), (2, "a"), (3, "a"))
    retry_parked_alerts(warehouse, make_failing_sender(1, 3), at(), try_all_new=True)
    enqueue_alerts(warehouse, (4, "a"))
    retry_parked_alerts(warehouse, make_failing_sender(1), at(), try_all_new=True)
    enqueue_alerts(warehouse, (5, "a"))
    retry_parked_alerts(warehouse, make_failing_sender(5), at(), try_all_new=True)
    breakers = warehouse.ensure_table("channel_breakers").read()
    assert tuples(breakers, "alert_id", "n_failures", "next_run") == [(1, 2, 4)]
    retry_parked_alerts(warehouse, make_failing_sender(), at(), try_all_new=True)
    report = tuples(retry_report(warehouse), "alert_id", "n_attempts", "delivered_run")
    assert report == [(1, 3, 4), (2, 1, 1), (3, 2, 4), (4, 1, 2), (5, 2, 4)]
