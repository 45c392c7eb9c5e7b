"""Fetch a DataFrame of URLs on the executors through a pluggable transport.

Each host's requests are hashed into a fixed number of *lanes*. Spark assigns each lane to one task,
which runs one request per lane at a time. This enforces the per-host concurrency limit across the
cluster without coordination, while each task runs its lanes concurrently.

Every attempt against an unavailable host would wait for the full timeout, so tasks can use a
circuit breaker: while it is open, the host's requests fail fast, except for an occasional probe.
"""

import threading
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from email.message import Message
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.lanes import (
    DeferredCall,
    partition_by_lane,
    run_in_lanes,
    iter_rows_with_size,
)
from quotemill.session import register_pickle_by_value, estimate_num_partitions

FIRST_ERROR_STATUS = 400
CIRCUIT_OPEN_ERROR = "not tried: the host keeps failing"
_RESULT_SCHEMA = "tries int, status int, body string, error string"
_REPLIES_PER_BATCH = 256
_CHARACTERS_PER_BATCH = 1 << 20


class Reply(NamedTuple):
    """An HTTP response. A status of None indicates a timeout."""

    status: int | None
    body: str | None = None


class RetryAfterReply(NamedTuple):
    """An error response with a `Retry-After` delay."""

    status: int
    body: str | None
    wait_seconds: float


# Called with a request row and the 1-based attempt number. Exceptions are treated as timeouts.
Fetcher = Callable[[Mapping[str, Any], int], Reply | RetryAfterReply]


@dataclass(frozen=True)
class Pooled:
    """A transport that opens one session per task, shared by up to `n_threads` requests.

    Each host receives at most `per_host` concurrent requests across all tasks. If `max_failures` is
    set, that many consecutive failures within a task open the host's circuit breaker. The host is
    then probed once every `rest_seconds` until it recovers.
    """

    open_session: Callable[[], AbstractContextManager[Fetcher]]
    per_host: int = 4
    n_threads: int = 32
    max_failures: int = 0
    rest_seconds: float = 60.0

    def __post_init__(self) -> None:
        if min(self.per_host, self.n_threads) < 1:
            raise ValueError(
                "fetching needs at least one connection per host and one thread"
            )

    @classmethod
    def around(cls, fetcher: Fetcher, **limits: float) -> "Pooled":
        """Wrap a stateless fetcher in a pooled transport."""
        return cls(partial(nullcontext, fetcher), **limits)


Transport = Fetcher | Pooled


@dataclass(frozen=True)
class RetryRule:
    """Retry timeouts and `statuses` up to `retries` times with exponential backoff.

    A longer `Retry-After` delay is honored, up to `max_asked_seconds`.
    """

    retries: int = 5
    first_wait_seconds: float = 1.0
    statuses: tuple[int, ...] = (500, 502, 503, 504)
    max_asked_seconds: float = 300.0

    def is_failure(self, reply: Reply | RetryAfterReply) -> bool:
        return reply.status is None or reply.status in self.statuses

    def wait_seconds(self, reply: Reply | RetryAfterReply, try_no: int) -> float:
        retry_after = (
            min(reply.wait_seconds, self.max_asked_seconds)
            if isinstance(reply, RetryAfterReply)
            else 0
        )
        return max(self.first_wait_seconds * 2 ** (try_no - 1), retry_after)


class HostCircuitBreakers:
    """Per-host circuit breakers, shared by the threads of one task."""

    def __init__(self, max_failures: int, rest_seconds: float):
        self._max_failures = max_failures
        self._rest_seconds = rest_seconds
        self._n_failures: dict[str, int] = {}
        self._probe_at: dict[str, float] = {}
        self._lock = threading.Lock()

    def admit(self, host: str) -> bool:
        """Return whether to allow an attempt. Probing an open circuit restarts its cooldown."""
        with self._lock:
            if host in self._probe_at:
                if time.monotonic() < self._probe_at[host]:
                    return False
                self._probe_at[host] = time.monotonic() + self._rest_seconds
            return True

    def note(self, host: str, failed: bool) -> None:
        with self._lock:
            consecutive_failures = self._n_failures.pop(host, 0) + 1
            self._probe_at.pop(host, None)
            if failed and self._max_failures:
                self._n_failures[host] = consecutive_failures
                if consecutive_failures >= self._max_failures:
                    self._probe_at[host] = time.monotonic() + self._rest_seconds


@dataclass(frozen=True)
class HttpTransport:
    """GET each request's `url` on a new connection, using the environment's proxy settings."""

    timeout_seconds: float = 10.0

    def __call__(
        self, request: Mapping[str, Any], try_no: int
    ) -> Reply | RetryAfterReply:
        if urlsplit(request["url"]).scheme not in ("http", "https"):
            raise ValueError("only http and https URLs are fetched")
        try:
            with urllib.request.urlopen(
                request["url"], timeout=self.timeout_seconds
            ) as response:
                return parse_http_reply(
                    response.status, response.headers, response.read()
                )
        except HTTPError as error:
            return parse_http_reply(error.code, error.headers)


def parse_http_reply(
    status: int, headers: Message, content: bytes | None = None
) -> Reply | RetryAfterReply:
    """Build a reply with the decoded body and any `Retry-After` delay (seconds or HTTP date)."""
    body = (
        None
        if content is None
        else _decode_body(content, headers.get_content_charset("utf-8"))
    )
    retry_after = (
        str(headers.get("Retry-After", "")).strip()
        if status >= FIRST_ERROR_STATUS
        else ""
    )
    if retry_after.isdecimal():
        return RetryAfterReply(status, body, float(retry_after))
    if retry_date := parsedate_tz(retry_after):
        return RetryAfterReply(status, body, mktime_tz(retry_date) - time.time())
    return Reply(status, body)


def _decode_body(content: bytes, charset: str) -> str:
    """Decode a body, using UTF-8 for unknown charsets. Thai "windows-874" is "cp874" in Python."""
    try:
        return content.decode(charset.replace("windows-", "cp"), "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


def recorded_poll(request: Mapping[str, Any], try_no: int) -> Reply:
    """Replay a recorded feed poll from its `status` and `body`."""
    return Reply(request["status"], request["body"])


def recorded_page(request: Mapping[str, Any], try_no: int) -> Reply:
    """Replay a recorded page fetch from its `statuses` and `html`. Further attempts time out."""
    statuses = request["statuses"]
    return Reply(
        statuses[try_no - 1] if try_no <= len(statuses) else None, request["html"]
    )


def is_success_status() -> Column:
    """Return whether `status` indicates success, or null for a timeout."""
    return F.col("status") < FIRST_ERROR_STATUS


def host() -> Column:
    """Extract the lowercase host from `url`, or an empty string if there is none."""
    host_pattern = r"\A[A-Za-z]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.lower(F.regexp_extract("url", host_pattern, 1)).alias("host")


def fetch_feeds(polls_df: DataFrame, transport: Transport) -> DataFrame:
    """Fetch each poll's `status`, `body` and `error` without retries. Every action refetches."""
    passthrough_columns = ["poll_id", "feed_id", "url", "captured_at"]
    return _fetch(polls_df, transport, RetryRule(retries=0), passthrough_columns).drop(
        "tries", "lane"
    )


def fetch_pages(
    pages_df: DataFrame, transport: Transport, rule: RetryRule = RetryRule()
) -> DataFrame:
    """Fetch each page with retries. `outcome` is "ok" (with `html`), "gave_up" or "failed"."""
    passthrough_columns = ["fetch_id", "url", "instrument", "fetched_at"]
    is_retriable = F.col("status").isNull() | F.col("status").isin(*rule.statuses)
    outcome = (
        F.when(is_retriable, "gave_up")
        .when(is_success_status(), "ok")
        .otherwise("failed")
    )
    return _fetch(pages_df, transport, rule, passthrough_columns).select(
        *passthrough_columns,
        "tries",
        "status",
        outcome.alias("outcome"),
        F.when(outcome == "ok", F.col("body")).alias("html"),
        "error",
        "lane",
    )


def _fetch(
    requests_df: DataFrame,
    transport: Transport,
    rule: RetryRule,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return each request's `passthrough_columns` (ID first), `lane` and fetch result."""
    register_pickle_by_value()
    pooled = transport if isinstance(transport, Pooled) else Pooled.around(transport)
    lane = F.pmod(F.hash(passthrough_columns[0]), F.lit(pooled.per_host))
    keyed_df = requests_df.withColumns({"host": host(), "lane": lane})
    schema = StructType(
        [
            *keyed_df.select(*passthrough_columns, "lane").schema,
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with pooled.open_session() as session:
            breakers = HostCircuitBreakers(pooled.max_failures, pooled.rest_seconds)
            calls = (
                (
                    (row["host"], row["lane"]),
                    partial(_attempt_request, row, session, rule, breakers),
                    n_bytes,
                )
                for row, n_bytes in iter_rows_with_size(batches)
            )
            for replies in _batch_replies(run_in_lanes(calls, pooled.n_threads)):
                yield pa.RecordBatch.from_pylist(replies, to_arrow_schema(schema))

    n_partitions = estimate_num_partitions(requests_df)
    return partition_by_lane(
        keyed_df, n_partitions, ["host", "lane"], passthrough_columns[0]
    ).mapInArrow(fetch_partition, schema)


def _batch_replies(replies: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch replies, flushing when the reply count or total body length reaches its limit."""
    batch, n_characters = [], 0
    for reply in replies:
        batch.append(reply)
        n_characters += len(reply["body"] or "")
        if len(batch) == _REPLIES_PER_BATCH or n_characters >= _CHARACTERS_PER_BATCH:
            yield batch
            batch, n_characters = [], 0
    if batch:
        yield batch


def _attempt_request(
    request: dict[str, Any],
    fetcher: Fetcher,
    rule: RetryRule,
    hosts: HostCircuitBreakers,
    so_far: dict[str, Any] | None = None,
) -> dict | DeferredCall:
    """Run a request's next attempt, or return its last result if the host's circuit is open."""
    so_far = so_far or {
        "tries": 0,
        "status": None,
        "body": None,
        "error": CIRCUIT_OPEN_ERROR,
    }
    if not hosts.admit(request["host"]):
        return request | so_far
    try_no = so_far["tries"] + 1
    try:
        reply, error = fetcher(request, try_no), None
    except Exception as exc:
        reply, error = Reply(None), repr(exc)
    hosts.note(request["host"], rule.is_failure(reply))
    result = {
        "tries": try_no,
        "status": reply.status,
        "body": reply.body,
        "error": error,
    }
    if try_no <= rule.retries and rule.is_failure(reply):
        retry = partial(_attempt_request, request, fetcher, rule, hosts, result)
        return DeferredCall(rule.wait_seconds(reply, try_no), retry)
    return request | result
