"""Queue alerts and send them from the executors through a caller-supplied sender.

Delivery is at-least-once: a task that fails after sending is retried. The sender therefore gets
the `alert_id`, which the receiver can use as an idempotency key. Credentials belong in the sender,
never in a table.

Alerts still pending after a run are stored in a separate table, labelled with the outbox and log
commit offsets it covers. Each run reads only that table and the commits after those offsets.
"""

import os
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched, count
from math import inf
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.times import timestamp_literal
from quotemill.lanes import partition_by_lane, run_in_lanes
from quotemill.operators.alerts import (
    DELIVERED_STATUS,
    NOTIFICATION_KEY,
    QUOTE_NOTIFICATION_KEY,
    summarize_notifications,
)
from quotemill.operators.incremental import loaded_keys
from quotemill.operators.rows import QUOTE_KEY, bloom_prefilter
from quotemill.session import register_pickle_by_value, estimate_num_partitions
from quotemill.sinks.numbered import with_surrogate_ids
from quotemill.sinks.table import Table
from quotemill.sources.transport import Reply

# Called with alert ID, channel and message; returns a `Reply` or just the HTTP status code.
Sender = Callable[[int, str, str], Reply | int]

MESSAGE_COLUMNS = ["alert_id", "channel", "message"]
# Maximum number of channels that a task sends to concurrently.
SENDING_THREADS = 16
# HTTP statuses that reject the message itself: malformed, too large, unprocessable.
REJECTION_STATUSES = (400, 413, 422)
_ATTEMPT_SCHEMA = "attempt_id long, alert_id long, channel string, status int, error string, set_aside boolean"
_ATTEMPTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChannelSender:
    """A sender that calls `post` with the message and the channel's token from `credentials`."""

    post: Callable[[int, str, str, str | None], Reply]
    credentials: Callable[[str], str | None]

    def __call__(self, alert_id: int, channel: str, message: str) -> Reply:
        return self.post(alert_id, channel, message, self.credentials(channel))


@dataclass(frozen=True)
class TokenProvider:
    """Reads channel tokens on the executors.

    A channel's token is read from `<percent-encoded address>.token` in `folder`. Channels without
    a token file fall back to the environment variable named by `variable`.
    """

    folder: str | None = None
    variable: str | None = None

    def __call__(self, channel: str) -> str | None:
        token_path = self.folder and Path(
            self.folder, f"{quote(channel, safe='@')}.token"
        )
        if token_path and (token_path.exists() or not self.variable):
            return token_path.read_text(encoding="utf-8").strip()
        return self.variable and os.environ[self.variable]


@dataclass(frozen=True)
class Webhook:
    """POSTs the channel and message as form data, with an optional bearer token."""

    url: str
    timeout_seconds: float = 10.0

    def __call__(
        self, alert_id: int, channel: str, message: str, token: str | None
    ) -> Reply:
        form_data = urlencode({"channel": channel, "message": message}).encode()
        request = urllib.request.Request(
            self.url, form_data, {"Idempotency-Key": str(alert_id)}
        )
        if token:
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as exc:
            response = exc
        with response:
            return Reply(response.status, response.read().decode(errors="replace"))


def _get_mock_token(channel: str) -> str:
    return "expired" if channel.endswith("@expired.example") else f"token of {channel}"


def _mock_post(
    alert_id: int,
    channel: str,
    message: str,
    token: str | None,
    reachable: str = "@push.example",
    max_length: float = inf,
) -> Reply:
    if token != f"token of {channel}":
        return Reply(401, "invalid access token")
    if channel.endswith(reachable):
        return (
            Reply(413, "message too long")
            if len(message) > max_length
            else Reply(DELIVERED_STATUS)
        )
    raise ConnectionError(f"cannot reach {channel}")


# Makes no network calls. Returns 200 for push.example addresses and 401 for expired.example.
mock_sender = ChannelSender(_mock_post, _get_mock_token)
# Like `mock_sender`, but simulates outage recovery: all other addresses are reachable.
recovered_mock_sender = ChannelSender(
    partial(_mock_post, reachable=""), _get_mock_token
)
# Like `mock_sender`, but rejects messages longer than 1,000 characters.
strict_mock_sender = ChannelSender(
    partial(_mock_post, max_length=1000), _get_mock_token
)


def queue_alerts(messages_df: DataFrame, outbox: Table, run_time: datetime) -> None:
    """Append messages whose `QUOTE_NOTIFICATION_KEY` is not yet in the outbox.

    `messages_df` is evaluated twice.
    """
    quote_keys_df = messages_df.select(
        *[F.col(name).cast(outbox.schema[name].dataType) for name in QUOTE_KEY]
    )
    candidates_df = bloom_prefilter(
        outbox.read_same_hours(messages_df), quote_keys_df, QUOTE_KEY
    )
    existing_keys_df = loaded_keys(candidates_df, QUOTE_NOTIFICATION_KEY)
    new_df = messages_df.join(existing_keys_df, QUOTE_NOTIFICATION_KEY, "left_anti")
    queued_df = new_df.select(
        *QUOTE_NOTIFICATION_KEY,
        "message",
        timestamp_literal(run_time).alias("queued_at"),
    )
    order_by = ["ts", "instrument", "channel", "quote_ref"]
    outbox.append(with_surrogate_ids(queued_df, outbox, "alert_id", order_by))


def deliver_alerts(
    outbox: Table, log: Table, pending_table: Table, sender: Sender, run_time: datetime
) -> DataFrame:
    """Send all undelivered notifications and return this run's attempts from the log."""
    outbox_commits = outbox.commits()
    pending_table_commits = pending_table.commits()
    outbox_offset, log_offset = (
        map(int, pending_table_commits[-1].label.split("-"))
        if pending_table_commits
        else (0, 0)
    )
    new_df = read_newly_queued(outbox, outbox_offset, len(outbox_commits))
    summary_df = summarize_notifications(
        pending_table.read().unionByName(new_df),
        log.read_commits(log.commits()[log_offset:]),
    )
    undelivered_df = with_surrogate_ids(
        summary_df.where(~F.col("delivered")), log, "attempt_id", ["alert_id"]
    )

    commit = log.append(
        send_messages(undelivered_df, sender).withColumn(
            "attempted_at", timestamp_literal(run_time)
        )
    )
    is_delivered = F.col("status").eqNullSafe(DELIVERED_STATUS)
    attempts_df = (
        log.read_commits([commit]).drop("channel").join(undelivered_df, "alert_id")
    )
    pending_table.replace(
        attempts_df.where(~is_delivered), f"{len(outbox_commits)}-{commit.number}"
    )
    return attempts_df.select(
        "alert_id", *NOTIFICATION_KEY, "status", is_delivered.alias("ok"), "error"
    )


def read_newly_queued(outbox: Table, start_offset: int, end_offset: int) -> DataFrame:
    """Read commits in `[start_offset, end_offset)`, excluding previously queued notifications.

    Rows from other writers have no `quote_ref` and are keyed by instrument, time and channel.
    """

    def to_notifications(queued_df: DataFrame) -> DataFrame:
        return queued_df.select("alert_id", *QUOTE_NOTIFICATION_KEY, "message").fillna(
            {"quote_ref": ""}
        )

    commits = outbox.commits()
    new_df = to_notifications(outbox.read_commits(commits[start_offset:end_offset]))
    if not 0 < start_offset < end_offset:
        return new_df
    existing_df = to_notifications(
        outbox.read_same_hours(new_df, without=commits[start_offset:])
    )
    return new_df.join(
        bloom_prefilter(existing_df, new_df, QUOTE_KEY),
        QUOTE_NOTIFICATION_KEY,
        "left_anti",
    )


def send_messages(
    messages_df: DataFrame,
    sender: Sender,
    in_order: bool = False,
    last_id: int = 0,
    max_rejections: int = 0,
) -> DataFrame:
    """Send messages and return one row per attempt, with its `status` and `error`.

    `attempt_id` is taken from the input if present, and otherwise generated above `last_id`.

    Each task sends to its channels concurrently. With `in_order`, a channel's messages stream
    through a single task by ascending `alert_id`, stopping at the channel's first failure.

    If `max_rejections` is positive, a message that gets one of the `REJECTION_STATUSES` is
    dead-lettered (`set_aside`) and its channel continues. With `in_order`, this applies to at most
    `max_rejections` consecutive rejections; the next one counts as a channel failure.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(_ATTEMPT_SCHEMA)
    parallelism = messages_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = estimate_num_partitions(messages_df)

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failed_channels = set()
        attempt_ids = count(last_id + 1 + TaskContext.get().partitionId(), n_partitions)
        consecutive_rejections = Counter()

        def send_alert(alert: dict) -> dict | None:
            if (channel := alert["channel"]) in failed_channels:
                return None
            status, error = _attempt_delivery(alert, sender)
            is_dead_letter = (
                status in REJECTION_STATUSES
                and consecutive_rejections[channel] < max_rejections
            )
            if in_order:
                consecutive_rejections[channel] = (
                    consecutive_rejections[channel] + 1 if is_dead_letter else 0
                )
                if status != DELIVERED_STATUS and not is_dead_letter:
                    failed_channels.add(channel)
            return alert | {
                "status": status,
                "error": error,
                "set_aside": is_dead_letter,
            }

        alerts = (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["channel"] not in failed_channels
        )
        calls = ((alert["channel"], partial(send_alert, alert)) for alert in alerts)
        attempts = filter(None, run_in_lanes(calls, SENDING_THREADS))
        attempts_with_ids = (
            {"attempt_id": attempt_id} | row
            for row, attempt_id in zip(attempts, attempt_ids)
        )
        for rows in batched(attempts_with_ids, _ATTEMPTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    lane = F.pmod(F.hash("alert_id"), F.lit(1 if in_order else parallelism))
    partitioned_df = partition_by_lane(
        messages_df.withColumn("lane", lane),
        n_partitions,
        ["channel", "lane"],
        "alert_id",
    )
    input_cols = [
        name
        for name in partitioned_df.columns
        if name in ("attempt_id", *MESSAGE_COLUMNS)
    ]
    return partitioned_df.select(*input_cols).mapInArrow(send_partition, schema)


def _attempt_delivery(alert: dict, sender: Sender) -> tuple[int | None, str | None]:
    """Send one alert and return its HTTP status and error message, either of which may be None."""
    try:
        response = sender(*(alert[name] for name in MESSAGE_COLUMNS))
    except Exception as exc:
        return None, repr(exc)
    status, body = (response, None) if isinstance(response, int) else response
    error = f"HTTP status {status}" + (f": {body}" if body else "")
    return status, None if status == DELIVERED_STATUS else error
