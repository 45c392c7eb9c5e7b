"""An HTTP session with keep-alive connection pooling."""

import threading
from collections.abc import Callable, Mapping
from http.client import HTTPConnection, HTTPResponse, HTTPSConnection
from ssl import SSLError
from string import punctuation
from typing import Any, Self
from urllib.parse import quote, urljoin, urlsplit

from quotemill.sources.transport import RetryAfterReply, Reply, parse_http_reply

MAX_IDLE_CONNECTIONS = 256
MAX_REDIRECTS = 10
_REDIRECTS = (301, 302, 303, 307, 308)
_CONNECTION_TYPES = {"http": HTTPConnection, "https": HTTPSConnection}


class HttpSession:
    """GET each request's `url`, following redirects. The threads of a task share one session.

    A connection serves one request at a time, and a new one is opened only if the host has none
    idle. `connection_types` maps each scheme to a connection factory taking a host and a `timeout`.
    A redirected request still counts toward the original host's limit.
    """

    def __init__(
        self,
        timeout_seconds: float = 10.0,
        connection_types: Mapping[
            str, Callable[..., HTTPConnection]
        ] = _CONNECTION_TYPES,
    ):
        self._timeout = timeout_seconds
        self._connection_types = connection_types
        self._idle: list[tuple[tuple[str, str], HTTPConnection]] = []
        self._lock = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._idle:
            self._idle.pop()[1].close()

    def __call__(
        self, request: Mapping[str, Any], attempt: int
    ) -> Reply | RetryAfterReply:
        url = request["url"]
        for _ in range(MAX_REDIRECTS + 1):
            response, content = self._get(url)
            if response.status not in _REDIRECTS or "Location" not in response.headers:
                return parse_http_reply(response.status, response.headers, content)
            url = urljoin(url, response.headers["Location"])
        raise ConnectionError(f"more than {MAX_REDIRECTS} redirects")

    def _get(self, url: str) -> tuple[HTTPResponse, bytes]:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in self._connection_types:
            raise ValueError("only http and https URLs are fetched")
        origin = scheme, host.lower()
        target = quote((path or "/") + (query and f"?{query}"), safe=punctuation)
        if pooled_connection := self._take_idle(origin):
            try:
                return self._exchange(origin, pooled_connection, target)
            except (ConnectionError, SSLError):
                # Servers close idle connections without notice; this must not count as a retry.
                pass
        new_connection = self._connection_types[scheme](host, timeout=self._timeout)
        return self._exchange(origin, new_connection, target)

    def _take_idle(self, origin: tuple[str, str]) -> HTTPConnection | None:
        with self._lock:
            indices = [
                i
                for i, (idle_origin, _) in enumerate(self._idle)
                if idle_origin == origin
            ]
            return self._idle.pop(indices[-1])[1] if indices else None

    def _exchange(
        self, origin: tuple[str, str], connection: HTTPConnection, target: str
    ) -> tuple[HTTPResponse, bytes]:
        try:
            connection.request("GET", target, headers={"User-Agent": "quotemill"})
            response = connection.getresponse()
            content = response.read()
        except Exception:
            connection.close()
            raise
        with self._lock:
            self._idle.append((origin, connection))
            if len(self._idle) > MAX_IDLE_CONNECTIONS:
                self._idle.pop(0)[1].close()
        return response, content
