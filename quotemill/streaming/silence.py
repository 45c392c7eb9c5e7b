"""Raise an alert when an instrument stops quoting, using event-time state timeouts.

Stateful processing sends all rows for a key to one task, so the job chains two queries. The first
pre-aggregates each batch into active intervals (`quote_stretches`), splitting hot keys. An interval
covers an instrument's accepted quotes within one window of `silence_seconds`, so it cannot contain
a gap above that threshold. The second keeps each instrument's last quote in the state store. Its
watermark lags the maximum event time by `silence_seconds`, so a timeout set at that quote's
timestamp fires exactly when the instrument becomes overdue.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotemill.functions.times import DAY_SECONDS, DAYS_BEFORE_1970, format_local_time
from quotemill.operators.alerts import filter_in_order_quotes
from quotemill.operators.rows import SERIES_KEY
from quotemill.session import materialize, register_pickle_by_value
from quotemill.sinks.delivery import queue_alerts
from quotemill.sinks.warehouse import Warehouse
from quotemill.streaming.batches import for_each_batch

OPEN = "open"
ENDED = "ended"
WITHDRAWN = "withdrawn"
# Timeouts must be after 1970 and pandas timestamps overflow in 2262, so times are stored as ticks:
# seconds since an epoch before year 1. The watermark column encodes each tick as one millisecond.
_TICK_OFFSET = DAYS_BEFORE_1970 * DAY_SECONDS
_STATE_SCHEMA = "last_seq bigint, last_tick bigint, is_open boolean"
_ALERT_COLUMNS = ["instrument", "last_seq", "last_tick", "state", "next_tick"]
_ALERT_SCHEMA = (
    "instrument string, last_seq long, last_tick long, state string, next_tick long"
)


def stream_silence_alerts(
    quotes: DataFrame,
    warehouse: Warehouse,
    silence_seconds: int = DAY_SECONDS,
    channel: str = "",
) -> list[DataStreamWriter]:
    """Maintain one alert in `silence_alerts` for each period of inactivity of an instrument.

    The clock is the maximum event time across all quotes so far. An alert is "open" once the clock
    is more than `silence_seconds` past the instrument's last quote. The next quote moves it to
    "ended", or to "withdrawn" if that quote was only delayed and the gap is within the threshold.
    Out-of-order and duplicate quotes are ignored. If `channel` is set, each state transition is
    also queued in the outbox exactly once.
    """
    if silence_seconds < 1:
        raise ValueError("a silence lasts at least a second")
    register_pickle_by_value()
    intervals_table, alerts_table = map(
        warehouse.ensure_table, ("quote_stretches", "silence_alerts")
    )
    outbox_table = warehouse.ensure_table("alert_outbox")
    intervals_table.create()

    def write_intervals(batch_df: DataFrame, batch_label: str) -> None:
        max_tick = batch_df.agg(F.max(_timestamp_to_tick("ts"))).first()[0]
        if max_tick is not None:
            clock = F.lit(max(max_tick, intervals_table.last_id("clock")))
            intervals_table.append(
                _aggregate_active_intervals(batch_df, silence_seconds).withColumn(
                    "clock", clock
                ),
                batch_label,
            )

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        resumed_at = F.when(F.col("state") == ENDED, _tick_to_timestamp("next_tick"))
        transitions_df = materialize(
            batch_df.withColumns(
                {"last_ts": _tick_to_timestamp("last_tick"), "resumed_at": resumed_at}
            )
        )
        if not transitions_df.isEmpty():
            alerts_table.upsert(transitions_df, batch_label)
            if channel:
                now = datetime.now(UTC).replace(microsecond=0)
                queue_alerts(
                    _build_messages(transitions_df, channel), outbox_table, now
                )

    # Use the batch's clock as each interval's event time so that none falls behind the watermark.
    transitions_df = (
        intervals_table.read_stream()
        .withColumn("clock", F.timestamp_millis("clock"))
        .withWatermark("clock", f"{silence_seconds} milliseconds")
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            partial(_update_silence_state, silence_seconds),
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return [
        for_each_batch(quotes, warehouse, "quote_stretches", write_intervals),
        for_each_batch(transitions_df, warehouse, "silence_alerts", write_alerts),
    ]


def read_silence_alerts(warehouse: Warehouse) -> DataFrame:
    """Return open and ended alerts with their duration in `silent_seconds`.

    The duration runs until quotes resumed or, for open alerts, until the maximum event time.
    """
    clock = warehouse.ensure_table("quote_stretches").last_id("clock")
    silent_seconds = F.coalesce(
        _timestamp_to_tick("resumed_at"), F.lit(clock)
    ) - _timestamp_to_tick("last_ts")
    alerts_df = (
        warehouse.ensure_table("silence_alerts")
        .read()
        .where(F.col("state") != WITHDRAWN)
    )
    return alerts_df.drop("state").withColumn("silent_seconds", silent_seconds)


def _build_messages(transitions_df: DataFrame, channel: str) -> DataFrame:
    """Build outbox messages, keyed by alert and state so that replaying a batch is idempotent."""
    state = F.col("state")
    status_text = (
        F.when(state == OPEN, " has been silent since ")
        .when(state == ENDED, " quotes again after a silence since ")
        .otherwise(" was only delayed, not silent, since ")
    )
    return transitions_df.select(
        *SERIES_KEY,
        F.col("last_ts").alias("ts"),
        F.lit(channel).alias("channel"),
        F.concat_ws(":", F.lit("silence"), "last_seq", state).alias("quote_ref"),
        F.concat("instrument", status_text, format_local_time("last_ts")).alias(
            "message"
        ),
    )


def _timestamp_to_tick(timestamp_col: str) -> Column:
    return F.unix_seconds(timestamp_col) + _TICK_OFFSET


def _tick_to_timestamp(tick_col: str) -> Column:
    return F.timestamp_seconds(F.col(tick_col) - _TICK_OFFSET)


def _aggregate_active_intervals(quotes: DataFrame, silence_seconds: int) -> DataFrame:
    """Aggregate in-order quotes to at most one row per instrument and `silence_seconds` window."""
    return (
        filter_in_order_quotes(quotes)
        .groupBy(*SERIES_KEY, F.floor(_timestamp_to_tick("ts") / silence_seconds))
        .agg(
            F.min(_timestamp_to_tick("ts")).alias("first_tick"),
            F.max(_timestamp_to_tick("ts")).alias("last_tick"),
            F.max("seq").alias("last_seq"),
        )
    )


def _update_silence_state(
    silence_seconds: int, key: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update an instrument's state on new intervals or a timeout, yielding alert transitions."""
    columns = ["last_seq", "first_tick", "last_tick"]
    intervals = (
        []
        if state.hasTimedOut
        else [row for pdf in parts for row in pdf[columns].values.tolist()]
    )
    seq, tick, is_open = state.getOption or (None, None, False)
    transitions = []
    for last_seq, first_tick, last_tick in sorted(intervals):
        if tick is not None:
            if last_tick <= tick:
                continue
            if first_tick - tick > silence_seconds:
                transitions.append((*key, seq, tick, ENDED, first_tick))
            elif is_open:
                transitions.append((*key, seq, tick, WITHDRAWN, first_tick))
        seq, tick, is_open = last_seq, last_tick, False

    is_overdue = tick < state.getCurrentWatermarkMs()
    if is_overdue and not is_open:
        transitions.append((*key, seq, tick, OPEN, tick))
    state.update((seq, tick, is_overdue))
    if not is_overdue:
        state.setTimeoutTimestamp(tick)
    if transitions:
        yield pd.DataFrame(transitions, columns=_ALERT_COLUMNS)
