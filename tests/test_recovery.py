"""Tests for dead-letter handling and reopening channels. Messages and addresses are synthetic."""

import pytest

from quotemill.jobs.alerts import send_outbox
from quotemill.jobs.recovery import (
    get_alert_states,
    reopen_channels,
    resend_dead_letters,
)
from quotemill.jobs.retries import retry_parked_alerts, retry_report
from tests.builders import at
from tests.comparison import tuples
from tests.stops import run_with_injected_crashes
from tests.test_retries import read_logged_attempts, enqueue_alerts


def make_status_sender(statuses: dict[int, int]):
    """Build a sender that returns the status mapped to each alert ID, defaulting to 200."""
    return lambda alert_id, channel, message: statuses.get(alert_id, 200)


def dead_letters(warehouse) -> list[tuple]:
    dead_letters_df = warehouse.ensure_table("dead_letters").read()
    return tuples(dead_letters_df, "alert_id", "message", "refused_run", "status")


def test_rejected_message_does_not_block_queue_at_any_position(warehouse):
    def run_retries(statuses: dict[int, int]) -> int:
        sender = make_status_sender(statuses)
        return retry_parked_alerts(warehouse, sender, at(), wave_size=2, max_refusals=1)

    enqueue_alerts(warehouse, *[(n, "a") for n in range(1, 7)])
    run_retries({2: 413, 3: 503})
    run_with_injected_crashes(lambda: run_retries({3: 400, 5: 422}))
    first_run_attempts = [(1, 1, True), (1, 2, False), (1, 3, False)]
    second_run_ids = [3, 4, 5, 6]
    assert read_logged_attempts(warehouse) == first_run_attempts + [
        (2, n, n % 2 == 0) for n in second_run_ids
    ]
    rejected = [
        (2, "message 2", 1, 413),
        (3, "message 3", 2, 400),
        (5, "message 5", 2, 422),
    ]
    assert dead_letters(warehouse) == rejected
    assert warehouse.ensure_table("channel_breakers").read().isEmpty()


def test_backlog_is_retained_when_channel_rejects_all_messages(warehouse):
    enqueue_alerts(warehouse, *[(n, "a") for n in range(1, 6)])
    sender = make_status_sender(dict.fromkeys(range(1, 6), 400))
    with pytest.raises(ValueError, match="max_refusals"):
        retry_parked_alerts(warehouse, sender, at(), wave_size=2, max_refusals=2)
    retry_parked_alerts(warehouse, sender, at(), max_refusals=2)
    assert tuples(get_alert_states(warehouse).drop("channel")) == [
        (1, "dead_letter", 1, 400),
        (2, "dead_letter", 1, 400),
        (3, "parked", 1, 400),
        (4, "parked", 0, None),
        (5, "parked", 0, None),
    ]
    assert tuples(retry_report(warehouse).where("next_run = 2"), "alert_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_dead_letter_is_retained_when_crashed_run_resumes_with_dead_lettering_disabled(
    warehouse,
):
    enqueue_alerts(warehouse, (1, "a"), (2, "a"))
    refusal_limits = iter([1, 1])
    sender = make_status_sender({1: 413})
    run_with_injected_crashes(
        lambda: retry_parked_alerts(
            warehouse, sender, at(), max_refusals=next(refusal_limits, 0)
        )
    )
    assert read_logged_attempts(warehouse) == [(1, 1, False), (1, 2, True)]
    assert dead_letters(warehouse) == [(1, "message 1", 1, 413)]


def test_dead_letters_are_delivered_once_across_jobs(warehouse):
    enqueue_alerts(warehouse, (1, "a"), (2, "a"), (3, "b"))
    sender = make_status_sender(dict.fromkeys((1, 2, 3), 413))
    retry_parked_alerts(warehouse, sender, at(), try_all_new=True, max_refusals=1)
    run_with_injected_crashes(
        lambda: resend_dead_letters(
            warehouse, make_status_sender({2: 503}), at(), like="a"
        )
    )
    assert dead_letters(warehouse) == [
        (2, "message 2", 1, 503),
        (3, "message 3", 1, 413),
    ]

    send_outbox(warehouse, make_status_sender({2: 503}), at())
    assert resend_dead_letters(warehouse, make_status_sender({}), at()).isEmpty()
    log = warehouse.ensure_table("delivery_log").read()
    assert tuples(log.where("status = 200"), "alert_id") == [(1,), (2,), (3,)]
    assert log.select("attempt_id").distinct().count() == log.count()
    assert (
        tuples(get_alert_states(warehouse), "state", "last_status")
        == [("delivered", 200)] * 3
    )


def test_next_run_probes_reopened_channels_while_others_stay_in_backoff(warehouse):
    enqueue_alerts(
        warehouse, (1, "a@renewed"), (2, "a@renewed"), (3, "b@renewed"), (4, "c@other")
    )
    for _ in range(2):
        retry_parked_alerts(
            warehouse, make_status_sender({1: 401, 3: 401, 4: 401}), at()
        )
    reopen_channels(warehouse, like="%@renewed")
    assert retry_parked_alerts(warehouse, make_status_sender({3: 401}), at()) == 3
    assert read_logged_attempts(warehouse)[6:] == [
        (3, 1, True),
        (3, 2, True),
        (3, 3, False),
    ]
    breakers = warehouse.ensure_table("channel_breakers").read()
    assert tuples(breakers, "channel", "next_run") == [("b@renewed", 7), ("c@other", 4)]
