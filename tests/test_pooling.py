"""Tests for concurrent fetching with stubbed network calls. All hosts are fictional."""

import threading
import time
from contextlib import contextmanager
from email.message import Message
from email.utils import formatdate
from functools import partial
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest

from quotemill import lanes, schemas
from quotemill.lanes import DeferredCall, partition_by_lane, run_in_lanes
from quotemill.sinks.delivery import send_messages
from quotemill.sources import http_session
from quotemill.sources.http_session import HttpSession
from quotemill.sources.transport import (
    CIRCUIT_OPEN_ERROR,
    RetryAfterReply,
    HostCircuitBreakers,
    Pooled,
    Reply,
    RetryRule,
    fetch_feeds,
    fetch_pages,
    host,
    parse_http_reply,
    recorded_poll,
)
from tests.builders import at, table
from tests.comparison import tuples


def peak_concurrency(intervals: list[tuple[float, float]]) -> int:
    events = sorted(
        [(start, 1) for start, _ in intervals] + [(end, -1) for _, end in intervals]
    )
    return max(accumulate(delta for _, delta in events))


def build_page_requests(*urls: str):
    return table(
        schemas.PAGE_REQUESTS, [(n, url, "A", at()) for n, url in enumerate(urls)]
    )


def test_lanes_preserve_order_and_do_not_block_each_other():
    released = threading.Event()
    calls = [("slow", partial(released.wait, 30)), ("slow", lambda: "after")]
    calls += [("quick", partial(int, n)) for n in range(50)]
    results = run_in_lanes(calls, n_threads=2)
    assert [next(results) for _ in range(50)] == list(range(50))
    released.set()
    assert list(results) == [True, "after"]


def test_deferred_call_does_not_block_its_lane_or_a_thread():
    calls = [("a", partial(DeferredCall, 0.3, time.monotonic))]
    calls += [("a", lambda: "same"), ("b", lambda: "other")]
    started_at = time.monotonic()
    *other_results, retried_at = run_in_lanes(calls, n_threads=1)
    assert sorted(other_results) == ["other", "same"] and retried_at >= started_at + 0.3


def test_lookahead_is_bounded_by_call_count(monkeypatch):
    monkeypatch.setattr(lanes, "LOOKAHEAD", 5)
    numbers = iter(range(100))
    results = run_in_lanes((("lane", partial(int, n)) for n in numbers), n_threads=4)
    assert (next(results), next(numbers)) == (0, 5)


def test_lookahead_is_bounded_by_bytes_without_dropping_pages(monkeypatch):
    def generate_calls():
        for row, n_bytes in lanes.iter_rows_with_size([pages]):
            consumed_ids.append(row["id"])
            yield "lane", partial(DeferredCall, 0, partial(row.get, "id")), n_bytes

    monkeypatch.setattr(lanes, "LOOKAHEAD_BYTES", 50_000)
    pages = pa.record_batch({"id": range(300), "html": ["x" * 10_000] * 300})
    consumed_ids = []
    results = run_in_lanes(generate_calls(), n_threads=4)
    assert (next(results), len(consumed_ids)) == (0, 5)
    assert list(results) == list(range(1, 300))


def test_long_lane_does_not_starve_short_lanes():
    calls = table("id int, peer string", enumerate(["hot"] * 500 + ["a", "b", "a"]))
    ordered_ids = [
        row.id for row in partition_by_lane(calls, 1, ["peer"], "id").collect()
    ]
    assert sorted(ordered_ids[:5]) == [0, 1, 500, 501, 502] and ordered_ids[5:] == list(
        range(2, 500)
    )


def test_per_host_limit_is_enforced_across_tasks_with_one_session_each(spark, tmp_path):
    @contextmanager
    def slow_session():
        def fetch(request, attempt):
            started_at = time.time()
            time.sleep(0.1)
            return Reply(200, f"{started_at} {time.time()}")

        yield fetch
        (tmp_path / f"closed-{time.time_ns()}").touch()

    urls = [
        f"https://{name}:{n}/"
        for n in range(15)
        for name in ("hot.example", "me@HOT.example")
    ]
    urls += [f"http://site{n}.example/" for n in range(300)]
    fetched = fetch_pages(build_page_requests(*urls), Pooled(slow_session, per_host=3))
    intervals = {}
    for name, timestamps in fetched.select(host(), "html").collect():
        intervals.setdefault(name, []).append(tuple(map(float, timestamps.split())))
    n_tasks = spark.sparkContext.defaultParallelism
    assert (
        len(intervals["hot.example"]) == 30
        and peak_concurrency(intervals["hot.example"]) <= 3
    )
    assert (
        peak_concurrency(sum(intervals.values(), []))
        > n_tasks
        >= len(list(tmp_path.iterdir()))
        > 0
    )


def test_partition_size_stays_bounded_as_call_count_grows(spark, monkeypatch):
    monkeypatch.setattr("quotemill.session.TASK_BYTES", 100_000)
    n_calls = 200 * spark.sparkContext.defaultParallelism
    calls = spark.range(n_calls).selectExpr(
        "id", "'http://site' || id || '.example/' AS peer", "repeat('x', 1000) AS text"
    )
    metadata_exprs = [
        "1L AS feed_id",
        "timestamp_seconds(id) AS captured_at",
        "200 AS status",
    ]
    polls = calls.selectExpr(
        "id AS poll_id", "peer AS url", "text AS body", *metadata_exprs
    )
    sent = send_messages(
        calls.toDF("alert_id", "channel", "message"), lambda *args: 200
    )
    for df, id_column in [
        (fetch_feeds(polls, recorded_poll), "poll_id"),
        (sent, "attempt_id"),
    ]:
        partitions, ids = zip(
            *df.selectExpr("spark_partition_id()", id_column).collect()
        )
        assert (
            len(ids) == len(set(ids)) == n_calls
            and max(map(partitions.count, set(partitions))) < 130
        )


def test_retry_backoff_does_not_delay_other_hosts():
    def fetch(request, attempt):
        is_down = "down" in request["url"] and attempt < 3
        return Reply(503 if is_down else 200, str(time.time()))

    urls = ["http://down.example/"] * 40 + [
        f"http://site{n}.example/" for n in range(40)
    ]
    single_thread_pool = Pooled.around(fetch, n_threads=1)
    fetched = fetch_pages(
        build_page_requests(*urls),
        single_thread_pool,
        RetryRule(first_wait_seconds=0.3),
    )
    by_task = fetched.selectExpr(
        "spark_partition_id() AS task", "double(html) AS time", "tries"
    )
    completion_order = [(task, n_attempts) for task, _, n_attempts in tuples(by_task)]
    assert completion_order == sorted(completion_order)
    assert (
        sorted(n_attempts for _, n_attempts in completion_order) == [1] * 40 + [3] * 40
    )


def test_circuit_breaker_limits_attempts_and_keeps_one_row_per_request():
    def fetch(request, attempt):
        return Reply(None if "down" in request["url"] else 404)

    urls = ["http://down.example/", "http://empty.example/"] * 500
    pool = Pooled.around(fetch, per_host=1, max_failures=5)
    fetched = fetch_pages(
        build_page_requests(*urls), pool, RetryRule(first_wait_seconds=1)
    )
    assert tuples(fetched.groupBy(host(), "tries", "outcome", "error").count()) == [
        ("down.example", 0, "gave_up", CIRCUIT_OPEN_ERROR, 495),
        ("down.example", 1, "gave_up", None, 5),
        ("empty.example", 1, "failed", None, 500),
    ]


def test_circuit_breaker_allows_one_probe_after_cooldown_and_closes_on_success():
    breakers = HostCircuitBreakers(max_failures=2, rest_seconds=0.5)
    for failed in (True, False, True):
        breakers.note("a", failed)
    assert breakers.admit("a")
    breakers.note("a", True)
    assert not breakers.admit("a") and breakers.admit("b")
    time.sleep(0.6)
    assert [breakers.admit("a"), breakers.admit("a")] == [True, False]
    breakers.note("a", False)
    assert [breakers.admit("a"), breakers.admit("a")] == [True, True]


def build_headers(name: str, value: str) -> Message:
    headers = Message()
    headers[name] = value
    return headers


def test_retry_after_header_is_respected_up_to_max_wait():
    def get_wait_seconds(retry_after: str) -> float:
        return RetryRule().wait_seconds(
            parse_http_reply(503, build_headers("Retry-After", retry_after)), 3
        )

    header_values = ["30", "1", "9" * 400, "-5", "soon", "", formatdate(0, usegmt=True)]
    assert list(map(get_wait_seconds, header_values)) == [30, 4, 300, 4, 4, 4, 4]
    assert get_wait_seconds(
        formatdate(time.time() + 100, usegmt=True)
    ) == pytest.approx(100, abs=5)

    def fetch(request, attempt):
        started_at = request.setdefault("first_at", time.monotonic())
        return (
            RetryAfterReply(503, None, 0.4)
            if attempt == 1
            else Reply(200, str(time.monotonic() - started_at))
        )

    fetched = fetch_pages(
        build_page_requests("http://busy.example/"),
        fetch,
        RetryRule(first_wait_seconds=0),
    )
    assert float(fetched.first().html) >= 0.4


@pytest.mark.parametrize(
    "declared, actual", [("windows-874", "cp874"), ("no-such", "utf-8")]
)
def test_decodes_page_with_aliased_or_unknown_charset(declared, actual):
    headers = build_headers("Content-Type", f"text/html; charset={declared}")
    assert parse_http_reply(200, headers, "ทอง".encode(actual)) == Reply(200, "ทอง")


def test_slow_channel_does_not_delay_other_channels():
    def sender(alert_id, channel, message):
        time.sleep(1.0 if channel == "hanging" else 0)
        return Reply(500, str(time.time()))

    channels = ["hanging", *map(str, range(99))]
    messages = table("alert_id long, channel string", enumerate(channels))
    sent = send_messages(
        messages.selectExpr("*", "'text' AS message"), sender, in_order=True
    )
    attempts = tuples(
        sent.selectExpr("spark_partition_id() AS task", "error", "channel")
    )
    (slow_task,) = [task for task, _, channel in attempts if channel == "hanging"]
    colocated_channels = [channel for task, _, channel in attempts if task == slow_task]
    assert len(colocated_channels) > 1 and colocated_channels[-1] == "hanging"


class FakeConnection:
    """Fake HTTP connection. `/to/<url>` redirects; other paths are echoed with a Thai prefix."""

    def __init__(self, connections: list, host: str, timeout: float):
        self.host = host
        self.targets = []
        self.is_open = True
        connections.append(self)

    def request(self, method: str, target: str, headers: dict) -> None:
        if not self.is_open:
            raise ConnectionResetError
        self.targets.append(target)

    def getresponse(self) -> SimpleNamespace:
        headers, target = Message(), self.targets[-1]
        headers["Content-Type"] = "text/html; charset=tis-620"
        if target.startswith("/to/"):
            headers["Location"] = target.removeprefix("/to/")
        status = 302 if "Location" in headers else 200
        content = f"ทอง {target}".encode("tis-620")
        return SimpleNamespace(status=status, headers=headers, read=lambda: content)

    def close(self) -> None:
        self.is_open = False


def test_session_reuses_replaces_and_closes_connections(monkeypatch):
    monkeypatch.setattr(http_session, "MAX_IDLE_CONNECTIONS", 2)
    connections = []
    with HttpSession(
        connection_types={"https": partial(FakeConnection, connections)}
    ) as session:

        def get(url: str) -> Reply:
            return session({"url": f"https://{url}"}, 1)

        assert get("a.example?q=1") == Reply(200, "ทอง /?q=1")
        assert get("A.example/to/https://b.example/moved") == Reply(200, "ทอง /moved")
        assert [len(connection.targets) for connection in connections] == [2, 1]
        assert get("a.example/ท%20 ?q=[1]").body == "ทอง /%E0%B8%97%20%20?q=[1]"

        connections[0].close()
        assert get("a.example/again").status == get("c.example/").status == 200
        assert [c.host for c in connections if c.is_open] == ["a.example", "c.example"]
        with pytest.raises(ConnectionError, match="redirects"):
            get("a.example/to/")
        with pytest.raises(ValueError, match="only http"):
            get("a.example/to/file:///etc/hostname")
    assert len(connections) == 4 and not any(
        connection.is_open for connection in connections
    )
