"""Tests for HTTP fetching and alert delivery with a mocked network and dummy URLs and tokens."""

import io
import urllib.request
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from quotemill import schemas
from quotemill.jobs.alerts import send_outbox
from quotemill.sinks.delivery import ChannelSender, TokenProvider, Webhook
from quotemill.sources import transport
from quotemill.sources.transport import HttpTransport, Reply, RetryRule
from tests.builders import at, polls, table
from tests.comparison import tuples


def test_fetch_pages_applies_retry_policy():
    cases = [
        ([200, 404], (1, 200, "ok", "page")),
        ([503, None, 304], (3, 304, "ok", "page")),
        ([500, 429, 200], (2, 429, "failed", None)),
        ([502] * 5 + [200], (6, 200, "ok", "page")),
        ([504] * 6 + [200], (6, 504, "gave_up", None)),
        ([], (6, None, "gave_up", None)),
    ]
    rows = [
        (n, "u", "A", at(), statuses, "page") for n, (statuses, _) in enumerate(cases)
    ]
    pages_df = table(schemas.PAGE_FETCHES, rows)
    policy = RetryRule(first_wait_seconds=0)
    fetched_df = transport.fetch_pages(pages_df, transport.recorded_page, policy)
    outcomes = tuples(fetched_df, "fetch_id", "tries", "status", "outcome", "html")
    assert outcomes == [(n, *outcome) for n, (_, outcome) in enumerate(cases)]


def test_transport_exception_does_not_fail_other_requests():
    def failing_transport(request, attempt):
        if request["feed_id"] == 1:
            raise OSError("no route")
        return Reply(200, "[]")

    responses_df = transport.fetch_feeds(
        polls((1, at(), None, None), (2, at(), None, None)), failing_transport
    )
    assert tuples(responses_df, "feed_id", "status", "body", "error") == [
        (1, None, None, "OSError('no route')"),
        (2, 200, "[]", None),
    ]


def test_real_transport_and_sender_are_serialized_without_secrets(
    warehouse, monkeypatch
):
    """Both run on executors and reject their dummy input before opening a connection."""
    requests_df = table(schemas.FEED_REQUESTS, [(1, 1, "file:///feed.json", at())])
    assert (
        "only http" in transport.fetch_feeds(requests_df, HttpTransport()).first().error
    )

    monkeypatch.setenv("SET_ONLY_IN_THIS_PROCESS", "made-up")
    alert_df = table(schemas.ALERT_OUTBOX, [(1, "A", at(), "desk", at(), "text")])
    warehouse.ensure_table("alert_outbox").append(alert_df)
    token_provider = TokenProvider(variable="SET_ONLY_IN_THIS_PROCESS")
    sender = ChannelSender(Webhook("https://push.example/"), token_provider)
    assert send_outbox(warehouse, sender, at()).first().error.startswith("KeyError")


@pytest.fixture
def opened(monkeypatch) -> list:
    """Mock urlopen and capture its requests. URLs ending in /gone return 404, all others 200."""
    requests = []

    def mock_urlopen(request, timeout):
        requests.append(request)
        url = getattr(request, "full_url", request)
        if url.endswith("/gone"):
            raise HTTPError(url, 404, "gone", Message(), io.BytesIO(b"no such channel"))
        headers = Message()
        headers["Content-Type"] = "text/html; charset=tis-620"
        return addinfourl(io.BytesIO("ทอง".encode("tis-620")), headers, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    return requests


def test_http_transport(opened):
    fetch = HttpTransport()
    assert fetch({"url": "https://board.example/"}, 1) == Reply(200, "ทอง")
    assert fetch({"url": "https://board.example/gone"}, 1) == Reply(404)
    with pytest.raises(ValueError):
        fetch({"url": "file:///etc/hostname"}, 1)
    assert len(opened) == 2


def test_sender_uses_per_channel_tokens(opened, monkeypatch, tmp_path):
    monkeypatch.setenv("PUSH_TOKEN", "made-up")
    (tmp_path / "team%2F1@x.token").write_text("also-made-up\n")
    send = ChannelSender(
        Webhook("https://push.example/"), TokenProvider(str(tmp_path), "PUSH_TOKEN")
    )
    assert [send(7, channel, "a b").status for channel in ("desk", "team/1@x")] == [
        200,
        200,
    ]
    assert opened[0].data == b"channel=desk&message=a+b"
    assert opened[0].get_header("Idempotency-key") == "7"
    auth_headers = [request.get_header("Authorization") for request in opened]
    assert auth_headers == ["Bearer made-up", "Bearer also-made-up"]
    assert Webhook("https://push.example/gone")(7, "desk", "", None) == (
        404,
        "no such channel",
    )
    with pytest.raises(FileNotFoundError):
        TokenProvider(str(tmp_path))("desk")
